"""Removal of long byte strings that already occur in an earlier document.

The work follows prefix doubling: a position keeps its rank by a short string, and only positions
that share it with another document go on to longer ones. Ranks are 64-bit hashes, so equal strings
have equal ranks anywhere. Of each `length`-byte window only one place is ranked by its first
`SHORT` bytes, the one with the smallest hash, which is the same place wherever the window occurs.
Runs of windows with the same place are compared as a whole, and only runs whose place is shared
but whose surroundings differ go on to the last round, window by window.

Data moves in blocks of arrays: by rank to compare, and by document to apply the findings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstrata.llm.arrays import blobs, joined, schema_of
from salesstrata.llm.storage import stored
from salesstrata.llm.texts import SpanHashes, distinct, flat_bytes, slices

SHORT = 20
RUNS = {"doc": np.int64, "start": np.uint32, "n": np.uint8}
RANKED = {"short": np.uint32, "rank": np.uint64, **RUNS}


def ranked_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their ranked place: text number, start, windows, both ranks."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = SpanHashes(data)
    place = np.arange(len(data) - SHORT + 1)
    least, ahead = hashes.of(place, place + SHORT), np.zeros(len(place), np.uint8)
    width, wanted = 1, length - SHORT + 1
    while width < wanted:  # the first minimum over windows of doubling width, and how far ahead it is
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        ahead = np.where(later, ahead[step:] + np.uint8(step), ahead[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    chosen = np.arange(len(least)) + ahead
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= offsets[text + 1]
    new = np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]))
    start = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.concatenate((new[1:] | ~inside[1:], [True]))) + 1
    at = chosen[start]
    return text[start], start, ends - start, hashes.of(at, at + SHORT), hashes.of(start, ends + length - 1)


def earlier_runs(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of runs by `rank`: which occur in a smaller document, and which number each rank has."""
    order = np.lexsort((found["doc"], found["rank"]))
    rank, doc = found["rank"][order], found["doc"][order]
    first = np.concatenate(([True], rank[1:] != rank[:-1])) if len(rank) else np.zeros(0, bool)
    number = np.cumsum(first) - 1
    repeated, kind = np.zeros(len(rank), bool), np.zeros(len(rank), np.int64)
    repeated[order], kind[order] = doc > doc[first][number] if len(rank) else False, number
    return repeated, kind


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 1_000_000, whole_characters: bool = False) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with what is left of each text.

    Every byte goes that is covered by a `length`-byte string which also starts in a document with a
    smaller doc_id; all strings are judged on the texts as given. Adds `kept` (binary), `n_bytes`,
    `n_removed` and `n_spans` (maximal removed stretches). Null texts count as empty; rows
    without a doc_id stay whole and are no one's earlier copy; rows with the same doc_id count as
    one document. Windows must be longer than `SHORT` bytes. With `whole_characters`, a UTF-8 character
    of which any byte goes is removed as a whole.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    tasks = blocks // 8 + 1
    block_of = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks)).cast("int")
    ids = F.col("doc_id").cast("long").alias("doc")

    def by_document(found: dict[str, np.ndarray], chosen: np.ndarray, pending: bool) -> pa.RecordBatch:
        """Runs keyed by block; those that are only pending get negative keys."""
        part = {name: found[name][chosen] for name in (*RUNS, "block")}
        key = part.pop("block")
        return blobs("block", -1 - key if pending else key, part)

    def rank(batches):
        for batch in slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            text, start, n, short, long = ranked_runs(data, offsets, length)
            columns = {"short": (short >> np.uint64(32)).astype(np.uint32), "rank": long, "doc": batch.column("doc").to_numpy()[text]}
            columns |= {"start": (start - offsets[text]).astype(np.uint32), "n": n.astype(np.uint8), "block": batch.column("block").to_numpy()[text]}
            yield blobs("bucket", (short % np.uint64(tasks)).astype(np.int64), columns)

    def compare(batches):
        found = joined(batches, RANKED | {"block": np.int32})
        short = np.sort(found["short"])
        again = distinct(short[1:][short[1:] == short[:-1]])
        if not len(again):
            return
        at = np.minimum(np.searchsorted(again, found["short"]), len(again) - 1)
        shared = again[at] == found["short"]
        found, group = {name: values[shared] for name, values in found.items()}, at[shared]
        repeated, kind = earlier_runs(found)
        yield by_document(found, repeated, pending=False)
        # A place with one kind of surroundings is settled; so is one that a single document holds.
        kinds = np.bincount(distinct(group.astype(np.uint64) << np.uint64(32) | kind.astype(np.uint64)) >> np.uint64(32), minlength=len(again))
        lowest, highest = np.full(len(again), 2**63 - 1), np.full(len(again), -(2**63))
        np.minimum.at(lowest, group, found["doc"])
        np.maximum.at(highest, group, found["doc"])
        yield by_document(found, ~repeated & ((kinds > 1) & (lowest < highest))[group], pending=True)

    def window_ranks(left: pa.Table, right: pa.Table) -> pa.Table:
        """Ranks of all windows in pending runs, keyed by bucket."""
        out = []
        runs = joined(right.to_batches(), RUNS)
        row = {doc: k for k, doc in enumerate(left.column("doc").to_pylist())}
        if len(row) and len(runs["doc"]):
            data, offsets = flat_bytes(left.column("text").combine_chunks())
            n = runs["n"].astype(np.int64)
            each = np.repeat(np.arange(len(n)), n)
            start = runs["start"][each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            at = start + offsets[np.array([row[d] for d in runs["doc"].tolist()])][each]
            ranks = SpanHashes(data).of(at, at + length)
            columns = {"rank": ranks, "doc": runs["doc"][each], "start": start.astype(np.uint32), "block": np.full(len(each), -1 - right.column("block")[0].as_py(), np.int32)}
            out.append(blobs("bucket", (ranks % np.uint64(tasks)).astype(np.int64), columns))
        return pa.Table.from_batches(out, blobs("bucket", np.zeros(0, int), {"rank": 0, "doc": 0, "start": 0, "block": 0}).schema)

    def compare_windows(batches):
        found = joined(batches, {"rank": np.uint64, "doc": np.int64, "start": np.uint32, "block": np.int32})
        found["n"] = np.ones(len(found["doc"]), np.uint8)
        yield by_document(found, earlier_runs(found)[0], pending=False)

    found_schema = schema_of("block", RUNS)
    texts = docs.select(ids, block_of.alias("block"), "text").where("doc IS NOT NULL")
    ranked = texts.mapInArrow(rank, schema_of("bucket", RANKED | {"block": 0}))
    runs = stored(ranked.repartition(tasks, "bucket").mapInArrow(compare, found_schema))
    pending = runs.where("block < 0")
    windows = texts.groupBy("block").cogroup(pending.groupBy((-1 - F.col("block")).alias("block"))).applyInArrow(window_ranks, "bucket int, rank binary, doc binary, start binary, block binary")
    more = stored(windows.repartition(tasks, "bucket").mapInArrow(compare_windows, found_schema))

    kept_fields = [f for f in docs.schema.fields if f.name not in ("kept", "n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([*kept_fields, T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.combine_chunks()
        data, offsets = flat_bytes(left.column("text").combine_chunks() if len(left) else pa.array([], pa.string()))
        runs = joined(right.to_batches(), RUNS)
        rows: dict[int, list[int]] = {}
        for k, doc in enumerate(left.column("_doc").to_pylist()):
            rows.setdefault(doc, []).append(k)
        change = np.zeros(len(data) + 1, np.int32)
        order = np.argsort(runs["doc"], kind="stable")
        docs_found, first = np.unique(runs["doc"][order], return_index=True)
        for doc, part in zip(docs_found.tolist(), np.split(order, first[1:])):
            for k in rows.get(doc, ()):
                start = offsets[k] + runs["start"][part]
                end = np.minimum(start + runs["n"][part] + length - 1, offsets[k + 1])
                np.add.at(change, start, 1)
                np.add.at(change, end, -1)
        gone = np.cumsum(change[:-1]) > 0
        if whole_characters and len(data):
            first = (data & 0xC0) != 0x80
            first[offsets[:-1][offsets[:-1] < len(data)]] = True
            character = np.cumsum(first) - 1
            gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[character]
        edges = np.concatenate(([0], np.cumsum(gone)))
        opens = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        spans = np.concatenate(([0], np.cumsum(opens)))
        left_over = data[~gone].tobytes()
        cuts = offsets - edges[offsets]
        kept = pa.array([left_over[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
        columns = [left.column(f.name) for f in kept_fields]
        counts = [np.diff(offsets), np.diff(edges[offsets]), np.diff(spans[offsets])]
        return pa.Table.from_arrays([*columns, kept, *(pa.array(c, pa.int64()) for c in counts)], names=schema.names)

    whole = docs.select(*(f.name for f in kept_fields), ids.alias("_doc"), block_of.alias("_block"))
    settled = runs.where("block >= 0").unionByName(more)
    return whole.groupBy("_block").cogroup(settled.groupBy("block")).applyInArrow(apply, schema)
