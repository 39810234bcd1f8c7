"""Removal of long word sequences that already occur in an earlier document, by recompression.

Each round gives runs of one symbol, then pairs of neighbours, a name that follows from their parts
alone. Which neighbours pair depends only on the two of them, so a passage gets the same symbols
wherever it occurs, but for a few at its edges. A window of words is filed under the last symbol
that its own words decide. Windows next to each other mostly share it and form a stretch.

Spark then compares the names of all blocks of documents. Equal stretches are settled as a whole;
only where a symbol occurs in unlike surroundings are single windows compared. Names are 64-bit
hashes, and two of them have to agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.llm.storage import stored
from salesstrata.llm.texts import SpanHashes, flat_bytes, mixed, word_spans

CHUNK = 2**17
FIRST, SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
ASKED = "block int, name long, rank long, doc long, shared boolean"


def pair_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(mixed(a * FIRST) + b * SECOND)


def word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash of every word, the number of words before each text (and in all), and where words lie."""
    data, offsets = flat_bytes(texts)
    starts, ends, counts = word_spans(data, offsets)
    names = SpanHashes(data).of(starts, ends)
    for k in np.flatnonzero(ends - starts > 255):  # sums of powers are weak on very long words
        names[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    return names, counts, [data, starts, ends]


def window_names(words: np.ndarray, length: int) -> np.ndarray:
    """Name of every `length` words in a row, put together from spans of doubling length."""
    spans, size, at, names = words, 1, 0, None
    while size <= length:
        if length & size:
            part = spans[at : len(words) - length + 1 + at]
            names, at = part if names is None else pair_names(names, part), at + size
        spans, size = pair_names(spans[:-size], spans[size:]), 2 * size
    return names


def last_symbols(words: np.ndarray, length: int, run_rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """For every window of `length` words, the name and first word of the last symbol it decides."""
    names, starts = words, np.arange(len(words))
    low = np.arange(len(words) - length + 1)
    high = low + length  # symbols low to high (exclusive) follow from the window alone
    name, place, left, step = names[low], low.copy(), np.arange(len(low)), 0
    while len(left):
        if step < 2 * run_rounds and step % 2 == 0:  # the outer runs may go on outside the window
            first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
            symbol = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(names))))
            repeats = np.diff(np.append(first, len(names))).astype(np.uint64)
            names, starts = np.where(repeats > 1, pair_names(names[first], repeats), names[first]), starts[first]
            low, high = symbol[low] + 1, symbol[high - 1]
        else:  # a symbol of the one half of all names pairs with a following one of the other half
            second = (mixed(names + np.uint64(step)) & np.uint64(1)).astype(bool)
            joins = np.concatenate(([False], second[1:] & ~second[:-1]))
            first = np.flatnonzero(~joins)
            symbol = np.cumsum(~joins) - 1
            pairs = np.append(joins[1:], False)[first]
            low, high = symbol[low] + second[low], symbol[high - 1] + second[high - 1]
            names = np.where(pairs, pair_names(names[first], names[np.minimum(first + 1, len(names) - 1)]), names[first])
            starts = starts[first]
        alive = low < high
        left, low, high, step = left[alive], low[alive], high[alive], step + 1
        name[left], place[left] = names[low], starts[low]
    return name, place


class Block:
    """The windows of one block of documents, in stretches that share their symbol."""

    def __init__(self, table: pa.Table, length: int):
        if not table.num_rows:
            table = pa.table({"doc": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        self.doc = table.column("doc").to_numpy()
        self.words, self.counts, self.spans = word_names(table.column("text").combine_chunks())
        text = np.repeat(np.arange(len(self.doc)), np.diff(self.counts))
        parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at in range(0, len(self.words) - length + 1, CHUNK):
            name, place = last_symbols(self.words[at : at + CHUNK + length - 1], length)
            inside = text[at : at + len(name)] == text[at + length - 1 : at + length - 1 + len(name)]
            new = np.concatenate(([True], (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | ~inside[:-1]))
            first = np.flatnonzero(new & inside)
            edges = np.append(np.flatnonzero(new | ~inside), len(name))
            for list_of, values in zip(parts, (at + first, edges[np.searchsorted(edges, first) + 1] - first, name[first])):
                list_of.append(values)
        self.start, self.size, self.name = map(np.concatenate, parts)
        self.window = window_names(self.words, length) if len(self.words) >= length else self.words[:0]
        self.owner = self.doc[text[self.start]] if len(self.start) else self.start
        # First and last window hold every word of a stretch, since it has no more than `length` of them.
        ends = pair_names(self.window[self.start], self.window[self.start + self.size - 1])
        self.rank = pair_names(ends, self.size.astype(np.uint64))


def questions(block: int, name: np.ndarray, rank: np.ndarray, doc: np.ndarray) -> pa.Table:
    """One row per name and rank: the smallest document of the block that has it, and whether others do."""
    order = np.lexsort((doc, rank, name))
    name, rank, doc = name[order], rank[order], doc[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (rank[1:] != rank[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(name)) - 1 if len(first) else first
    columns = {"block": np.full(len(first), block, np.int32), "name": name[first].view(np.int64), "rank": rank[first].view(np.int64), "doc": doc[first]}
    return pa.table(columns | {"shared": doc[first] != doc[last]})


class Answers:
    """First document of each name and rank that a block asked for."""

    def __init__(self, table: pa.Table, kind: str):
        table = table.filter(pa.compute.equal(table.column("kind"), kind)) if table.num_rows else pa.table({c: pa.array([], pa.int64()) for c in ("name", "rank", "first", "open")})
        key = pair_names(*(table.column(c).to_numpy().view(np.uint64) for c in ("name", "rank")))
        order = np.argsort(key)
        self.key, self.first, self.open = key[order], table.column("first").to_numpy()[order], table.column("open").to_numpy().astype(bool)[order]

    def of(self, name: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document (a very large number if none was told) and whether surroundings differ."""
        first, unlike = np.full(len(name), 2**63 - 1), np.zeros(len(name), bool)
        if len(self.key):
            key = pair_names(name, rank)
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            found = self.key[at] == key
            first[found], unlike[found] = self.first[at[found]], self.open[at[found]]
        return first, unlike


def each_window(block: Block, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches' windows: first word and stretch of each."""
    size = block.size[chosen]
    stretch = np.repeat(chosen, size)
    return block.start[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(size) - size, size), stretch


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 2_000_000) -> DataFrame:
    """What is left of each text of `docs` (doc_id, text; other columns are ignored).

    A word is a run of bytes other than blanks and line breaks. Every word goes that is covered by `length`
    words in a row which also start in a document with a smaller doc_id; all are judged on the texts as
    given. Returns doc_id, `kept` (the words left, joined by one space), n_words and n_removed. Null texts
    have no words; rows without a doc_id are left out, and rows with the same doc_id count as one
    document. An empty table gives no rows.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    doc = F.col("doc_id").cast("long")
    block_of = F.pmod(F.xxhash64(doc), F.lit(int(total // block_bytes) + 1)).cast("int")
    texts = docs.select(doc.alias("doc"), block_of.alias("block"), "text").where("doc IS NOT NULL")

    def answered(asked: DataFrame, kind: str) -> DataFrame:
        """First document of each name and rank; only what tells a block something new is returned."""
        same_name, same_rank = Window.partitionBy("name"), Window.partitionBy("name", "rank")
        unlike = F.min("rank").over(same_name) != F.max("rank").over(same_name)
        told = asked.select("*", F.min("doc").over(same_rank).alias("first"), unlike.alias("open"))
        return stored(told.where("open OR shared OR first < doc").select("block", F.lit(kind).alias("kind"), "name", "rank", "first", "open"))

    def ask_stretches(table: pa.Table) -> pa.Table:
        found = Block(table, length)
        return questions(table.column("block")[0].as_py(), found.name, found.rank, found.owner)

    def ask_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows:
            return questions(0, *np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
        found = Block(left, length)
        first, unlike = Answers(right, "stretch").of(found.name, found.rank)
        # Later copies of a stretch are settled; its first one stands for them.
        at, stretch = each_window(found, np.flatnonzero(unlike & (found.owner == first)))
        return questions(right.column("block")[0].as_py(), found.name[stretch], found.window[at], found.owner[stretch])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Block(left, length)
        first, unlike = Answers(right, "stretch").of(found.name, found.rank)
        settled = first < found.owner
        at, stretch = each_window(found, np.flatnonzero(unlike & ~settled))
        again = Answers(right, "window").of(found.name[stretch], found.window[at])[0] < found.owner[stretch]
        change = np.zeros(len(found.words) + 1, np.int64)
        for start, end in ((found.start[settled], (found.start + found.size)[settled] + length - 1), (at[again], at[again] + length)):
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
        stays = np.cumsum(change[:-1]) == 0
        data, starts, ends = found.spans
        kept = []
        for a, b in zip(found.counts, found.counts[1:]):
            some = np.flatnonzero(stays[a:b]) + a
            kept.append(b" ".join(data[x:y].tobytes() for x, y in zip(starts[some].tolist(), ends[some].tolist())))
        sums = np.concatenate(([0], np.cumsum(~stays)))[found.counts]
        return pa.table({"doc_id": found.doc, "kept": pa.array(kept, pa.binary()), "n_words": np.diff(found.counts), "n_removed": np.diff(sums)})

    stretches = answered(texts.groupBy("block").applyInArrow(ask_stretches, ASKED), "stretch")
    unsettled = stretches.where("open")
    windows = answered(texts.groupBy("block").cogroup(unsettled.groupBy("block")).applyInArrow(ask_windows, ASKED), "window")
    told = stretches.unionByName(windows)
    return texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, "doc_id long, kept binary, n_words long, n_removed long")
