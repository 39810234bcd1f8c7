"""The cheapest edits that turn damaged conversations into regular ones.

A regular conversation is empty or an optional system turn followed by pairs of user and assistant.
Each turn is kept (K), given the role that is due (R) or deleted (D), and empty turns can be
inserted (I). Dynamic programming from the end gives the least cost to go from every turn and
state. Of the cheapest sequences of edits the one with the least letters is taken: nodes on optimal
edits are ranked by the letters of the next 1, 2, 4, ... edits, and the ranks choose at each node.

Rows are sorted over range partitions, so a conversation of any length is spread over tasks. It
arrives in pieces of bounded size. Costs run backwards over the pieces as four numbers, then one
pass in order writes the edits and the digest of the repaired text without holding it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.storage import stored
from salesstrata.llm.texts import slices

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user, after an assistant; 4 cannot be reached.
DUE = (2, 2, 3, 2)
KEPT = {"s": (1, 4, 4, 4), "u": (2, 2, 4, 2), "a": (4, 4, 3, 4)}
NEVER = 2**60
EMPTY_SHA256 = hashlib.sha256().hexdigest()
ROLES = {2: "user", 3: "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
RESULT = "conv_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", audit string, repaired_sha256 string"
PIECE = "piece long, turns array<long>, roles array<string>, texts array<string>"


def with_inserts(costs: list[int]) -> list[int]:
    """Costs to go of the four states when empty turns may come first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return [*costs, NEVER]


AT_END = with_inserts([0, NEVER, NEVER, 0])


def faults_of(roles: list[str], texts: list[str], seen: set[str]) -> list[str]:
    """First fault of each turn; `seen` holds digests of the turns before and is added to."""
    found = []
    for role, text in zip(roles, texts):
        end = text.rstrip(BLANKS)[-1:]
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        found.append("blank" if not end else "duplicate" if digest in seen else "" if end in ".!?" else "truncated")
        seen.add(digest)
    return found


def edits_of(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of the edits that settle a turn."""
    extra = TRUNCATED if fault == "truncated" else 0
    if fault in ("blank", "duplicate"):
        return [("D", DELETE, state)]
    return [("D", DELETE, state), ("K", extra, KEPT.get(role[:1], (4,) * 4)[state]), ("R", REROLE + extra, DUE[state])]


def costs_to_go(roles: list[str], faults: list[str], after: list[int]) -> list[list[int]]:
    """Least cost from before each turn to the end, by state; `after` is that behind the last turn."""
    table = [after]
    for role, fault in zip(reversed(roles), reversed(faults)):
        later = table[-1]
        table.append(with_inserts([min(cost + later[to] for _, cost, to in edits_of(role, fault, state)) for state in range(4)]))
    return table[::-1]


def least_edits(roles: list[str], faults: list[str], after: list[int], state: int, last: bool) -> list[tuple[str, int, int]]:
    """Cheapest edits with the least letters, as (letter, turn, state after it)."""
    costs = costs_to_go(roles, faults, after)
    start, arcs = (0, state), {}
    waiting = [start]
    while waiting:  # nodes that cheapest edits reach, each with its optimal arcs
        node = at, state = waiting.pop()
        if node in arcs:
            continue
        options = [("I", INSERT, (at, DUE[state]))] if at < len(roles) or last else []
        if at < len(roles):
            options += [(letter, cost, (at + 1, to)) for letter, cost, to in edits_of(roles[at], faults[at], state)]
        arcs[node] = [(letter, to) for letter, cost, to in options if cost + costs[to[0]][to[1]] == costs[at][state] < NEVER]
        waiting += [to for _, to in arcs[node]]
    # An edit leads to one state, so letters at a node differ and the first one settles its pointer.
    first = {node: min(out, default=("", node)) for node, out in arcs.items()}
    rank, jump = ({node: pair[k] for node, pair in first.items()} for k in (0, 1))
    while arcs[jump[start]]:
        pairs = {node: (rank[node], rank[jump[node]]) for node in arcs}
        number = {pair: k for k, pair in enumerate(sorted(set(pairs.values())))}
        rank, jump = {node: number[pair] for node, pair in pairs.items()}, {node: jump[jump[node]] for node in arcs}
    path, node = [], start
    while arcs[node]:
        at = node[0]
        letter, node = min(arcs[node], key=lambda arc: (arc[0], rank[arc[1]]))
        path.append((letter, at, node[1]))
    return path


class Conversation:
    """What is known of a conversation after some of its pieces, in order."""

    def __init__(self):
        self.count = dict.fromkeys(COUNTS, 0)
        self.state, self.audit, self.digest, self.lines = 0, [], hashlib.sha256(), 0
        self.role = self.turn = None

    def add(self, turns: list, roles: list[str], texts: list[str], seen: set[str], after: list[int], last: bool) -> None:
        faults = faults_of(roles, texts, seen)
        for turn, role, fault in zip(turns, roles, faults):
            self.count["illegal"] += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
            if fault:
                self.count[fault] += 1
            if turn is not None:
                self.count["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
                self.turn = turn
        for letter, at, state in least_edits(roles, faults, after, self.state, last):
            self.audit.append(letter)
            self.state = state
            if letter == "I":
                self.count["cost"] += INSERT
            else:
                self.count["cost"] += next(cost for name, cost, _ in edits_of(roles[at], faults[at], state) if name == letter)
            if letter != "D":
                role, text = roles[at] if letter == "K" else ROLES[state], "" if letter == "I" else texts[at]
                self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
                self.lines += 1

    def row(self, conv_id) -> dict:
        return {"conv_id": conv_id, **self.count, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def pieces_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of each conversation in a sorted batch."""
    ids = batch.column("conv_id").to_pylist()
    edges = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
    return zip(edges, edges[1:])


def whole_or_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations inside a batch; those at its edges may go on elsewhere and stay pieces."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    for batch in slices(batches):
        rows, spans = [], list(pieces_of(batch)) if batch.num_rows else []
        for start, end in spans:
            part = batch.slice(start, end - start).to_pydict()
            conv_id, turns, roles, texts = part["conv_id"][0], part["turn"], part["role"], part["text"]
            if 0 < start and end < batch.num_rows:
                whole = Conversation()
                whole.add(turns, roles, texts, set(), AT_END, last=True)
                rows.append(whole.row(conv_id))
            else:
                rows.append({"conv_id": conv_id, "piece": number, "turns": turns, "roles": roles, "texts": texts})
                number += 1
        yield pa.RecordBatch.from_pylist(rows, WHOLE_OR_PIECE)


def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece and each state behind it, the least cost from before it (four lists in one)."""
    for batch in batches:
        costs = []
        for roles, texts, seen in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "seen"))):
            faults = faults_of(roles, texts, set(seen or ()))
            ends = ([0 if state == end else NEVER for state in range(5)] for end in range(4))
            costs.append([cost for end in ends for cost in costs_to_go(roles, faults, end)[0][:4]])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(costs, pa.list_(pa.int64()))], names=["conv_id", "piece", "costs"])


def costs_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost to go behind each piece, from the transfers in reverse order."""
    current, after = (), AT_END
    for batch in batches:
        behind, last = [], []
        for conv_id, costs in zip(batch.column("conv_id").to_pylist(), batch.column("costs").to_pylist()):
            last.append(current != (conv_id,))
            current, after = (conv_id,), AT_END if last[-1] else after
            behind.append(after)
            after = [*(min(NEVER, *(costs[4 * end + state] + after[end] for end in range(4))) for state in range(4)), NEVER]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(behind, pa.list_(pa.int64())), pa.array(last)], names=["conv_id", "piece", "after", "last"])


def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose pieces come one after the other."""
    going = Conversation()
    for batch in batches:
        rows = []
        for k in range(batch.num_rows):
            piece = batch.slice(k, 1).to_pylist()[0]
            going.add(piece["turns"], piece["roles"], piece["texts"], set(piece["seen"] or ()), piece["after"], piece["last"])
            if piece["last"]:
                rows.append(going.row(piece["conv_id"]))
                going = Conversation()
        yield pa.RecordBatch.from_pylist(rows, FINISHED)


FINISHED = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
WHOLE_OR_PIECE = pa.schema([*FINISHED, ("piece", pa.int64()), ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text; other columns are ignored).

    Turns are taken by number, those without a number first, then by role and text; a null role or text
    is an empty one. Rows without a conv_id are one conversation, and an empty table gives no rows.
    Returns the turn numbers missing in between (gaps), the turns whose first fault is to be blank, a
    duplicate of an earlier one or truncated, the neighbours whose roles do not follow each other
    (illegal), the cost and letters of the edits, and the SHA-256 of the repaired `role:text` lines.
    """
    order = ["conv_id", "turn", "role"]
    rows = turns.select(*(F.col(c).cast("long") for c in order[:2]), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Sorted in bytes, a conversation may cross partitions but never skips one.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    found = stored(rows.mapInArrow(whole_or_pieces, f"{RESULT}, {PIECE}"))
    pieces = found.where("piece IS NOT NULL").select("conv_id", "piece", "turns", "roles", "texts")

    texts = F.arrays_zip("roles", "texts")
    digest = F.transform(texts, lambda t: F.md5(F.concat(F.length(t["roles"]).cast("string"), F.lit(":"), t["roles"], t["texts"])))
    said = pieces.select("conv_id", "piece", F.explode(F.array_distinct(digest)).alias("said"))
    first = said.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("text")).agg(F.min("piece").alias("first"), F.max("piece").alias("final"))
    repeated = said.join(first.where("first < final"), F.expr("conv_id <=> of AND said = text")).where("piece > first")
    seen = repeated.groupBy("piece").agg(F.collect_list("said").alias("seen"))
    pieces = pieces.join(seen, "piece", "left")

    costs = pieces.mapInArrow(transfers, "conv_id long, piece long, costs array<long>")
    backwards = costs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
    behind = backwards.mapInArrow(costs_behind, "conv_id long, piece long, after array<long>, last boolean").drop("conv_id")
    forwards = pieces.join(behind, "piece").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    done = found.where("piece IS NULL").drop("piece", "turns", "roles", "texts")
    return done.unionByName(forwards.mapInArrow(in_order, RESULT))
