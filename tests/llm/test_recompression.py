"""Removed word sequences against every window. All texts are made up for the tests."""

from __future__ import annotations

import random

from salesstrata.llm import recompression

SCHEMA = "doc_id long, text string, block string, name string, first long"


def cut(docs: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Words left, words and removed words of each document, from all windows."""
    words = {doc: (text or "").encode().split() for doc, text in sorted(docs.items())}
    first: dict = {}
    for doc, own in words.items():
        for k in range(len(own) - length + 1):
            first.setdefault(tuple(own[k : k + length]), doc)
    found = {}
    for doc, own in words.items():
        gone = {j for k in range(len(own) - length + 1) if first[tuple(own[k : k + length])] < doc for j in range(k, k + length)}
        found[doc] = (b" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return found


def made_up() -> dict[int, str | None]:
    chance = random.Random(8)
    vocabulary = ["".join(chance.choices("abcé", k=chance.randint(1, 6))) for _ in range(60)]

    def prose(n: int) -> list[str]:
        return chance.choices(vocabulary, k=n)

    passages = [prose(n) for n in (49, 50, 51, 90, 400)]
    texts: list[str | None] = [None, "", " \n ", "one", " ".join(["ha"] * 300), " ".join(["ha"] * 170 + ["ho"] * 60), " ".join(["to", "fro"] * 120), " ".join(["fro", "to"] * 90)]
    texts += [" ".join(["x" * 5000, *prose(60)]), " ".join(passages[4]), " ".join(passages[4]).upper()]
    for k in range(60):  # a third of all documents shares the longest passage
        parts = [prose(chance.randint(0, 120)), passages[4] if k % 3 == 0 else chance.choice(passages), prose(chance.randint(0, 90)), chance.choice(passages)]
        texts.append(chance.choice([" ", "\n", " \t "]).join(word for part in parts for word in part))
    ids = list(range(-3, len(texts) - 3))
    chance.shuffle(ids)
    return dict(zip(ids, texts))


def test_left_words_equal_all_windows(spark):
    docs = made_up()
    table = spark.createDataFrame([(doc, text, "b", "n", 1) for doc, text in docs.items()] + [(None, docs[0], "b", "n", 1)], SCHEMA)
    for length, block_bytes in ((50, 2_000_000), (50, 3000), (8, 10_000)):
        left = recompression.remove_repeats(table, length, block_bytes).collect()
        assert {row["doc_id"]: (bytes(row["kept"]), row["n_words"], row["n_removed"]) for row in left} == cut(docs, length)


def test_no_documents(spark):
    assert recompression.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
