"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from salesstrata.llm import conversation_repair

BLANKS = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, piece long, audit string"
VALID = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(rows: list[tuple]) -> tuple:
    """Faults, neighbours, least cost with least letters, and digest, keeping every state's best edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    def insert(best):
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                due = "assistant" if state == "u" else "user"
                best[due[0]] = min(best.get(due[0], (10**9,)), (cost + 5, audit + "I", (*lines, f"{due}:")))
        return best

    best = insert({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        after: dict = {}
        for state, (cost, audit, lines) in best.items():
            options = [(state, (cost + 2, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra, due = 5 * (fault == "truncated"), "assistant" if state == "u" else "user"
                options.append((due[0], (cost + 1 + extra, audit + "R", (*lines, f"{due}:{text}"))))
                if role and role[0] in VALID[state]:
                    options.append((role[0], (cost + extra, audit + "K", (*lines, f"{role}:{text}"))))
            for to, found in options:
                after[to] = min(after.get(to, (10**9,)), found)
        best = insert(after)
    cost, audit, lines = min(found for state, found in best.items() if state in ("", "a"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int, conversations: int) -> list[tuple]:
    chance = random.Random(seed)
    texts = ["Hello.", "Why?", "cut off", " \n", "", "É!", "Yes.", None, "x" * 5000 + "."]
    return [
        (conv, chance.choice([turn, turn, turn, None, 2 * turn]), chance.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), chance.choice(texts))
        for conv in range(conversations)
        for turn in range(chance.randint(1, 9))
    ] + [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]


def test_repairs_are_the_cheapest(spark):
    rows = made_up(3, 150)
    rows += [(999, k, ("user", "assistant")[k % 2], f"Turn {k % 700}" + "." * (k % 5 > 0)) for k in range(1500)]  # one long conversation
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    for partitions in (2, 40):  # few large pieces, and conversations cut into many
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = {row[0]: tuple(row[1:]) for row in conversation_repair.repair(table).collect()}
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        for conv in {row[0] for row in rows}:
            own = [(turn, role or "", text or "") for c, turn, role, text in rows if c == conv]
            own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
            assert found.pop(conv) == searched(own)
        assert not found


def test_no_conversations(spark):
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
