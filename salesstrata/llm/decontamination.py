"""Search for passages of benchmark items in documents.

An item is compared with every stretch of a document that is as long as the item. Stretches get
a SimHash fingerprint of their five-word shingles. The fingerprints are looked up in tables over eight
blocks of bits: two fingerprints within `RADIUS` bits differ in at most `RADIUS // 8` bits of some
block, so the tables miss none. A candidate counts if the shingles, weighted by how often they
occur, have a similarity (shared weight over joint weight) of at least the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.texts import distinct, shingles, slices, words

RADIUS = 23
BLOCKS = 8
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


def signs(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 values +1 or -1 per hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def fingerprint(sums: np.ndarray) -> np.ndarray:
    """Eight bytes per row of 64 summed signs."""
    return np.packbits(sums > 0, axis=1)


class Items:
    """Benchmark items by their number of shingles, with the block tables of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str], size: int):
        self.groups: dict[int, tuple] = {}
        hashes, counts = words(pa.array(texts, pa.string()))
        grams = [shingles(hashes[a:b], size) for a, b in zip(counts, counts[1:])]
        by_length: dict[int, list[int]] = {}
        for k, g in enumerate(grams):
            if len(g):
                by_length.setdefault(len(g), []).append(k)
        self.known = distinct(np.concatenate(grams)) if by_length else np.zeros(0, np.uint64)
        for length, members in by_length.items():
            prints = np.concatenate([fingerprint(signs(grams[k]).sum(axis=0)[None]) for k in members])
            close = ONES[np.arange(256, dtype=np.uint8)[:, None, None] ^ prints.T[None]] <= RADIUS // BLOCKS  # value, block, item
            self.groups[length] = ([ids[k] for k in members], [grams[k] for k in members], prints, close)

    def passages(self, grams: np.ndarray, known: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items found in one document, each with its best similarity.

        grams: the document's shingles; known: which of them occur in any item.
        """
        found = []
        shared = np.concatenate(([0], np.cumsum(known)))
        sums = None
        for length, (ids, item_grams, prints, close) in self.groups.items():
            span = min(length, len(grams))
            # A stretch without enough shingles of any item can't be similar to one.
            starts = np.flatnonzero(shared[span:] - shared[:-span] >= threshold * length)
            if not len(starts):
                continue
            if sums is None:
                sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(signs(grams), axis=0, dtype=np.int32)))
            seen = fingerprint(sums[starts + span] - sums[starts])
            candidates = close[seen, np.arange(BLOCKS)].any(axis=1)
            candidates &= ONES[seen[:, None, :] ^ prints].sum(axis=2) <= RADIUS
            for k in np.flatnonzero(candidates.any(axis=0)):
                at = starts[candidates[:, k]]
                kinds, weight = np.unique(item_grams[k], return_counts=True)
                part = grams[at[0] : at[-1] + span]
                match = np.concatenate((np.zeros((1, len(kinds)), np.int32), np.cumsum(part[:, None] == kinds, axis=0, dtype=np.int32)))
                common = np.minimum(match[at - at[0] + span] - match[at - at[0]], weight).sum(axis=1).max()
                similarity = common / (span + length - common)
                if similarity >= threshold:
                    found.append((ids[k], float(similarity)))
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75, size: int = 5, items_at_once: int = 50_000) -> DataFrame:
    """Pairs of a document and a benchmark item it holds a passage of: doc_id, item_id, similarity.

    docs: doc_id, text; benchmark: item_id, text. Null and empty texts match nothing. An item of
    fewer than `size` words matches only a document of exactly the same words. A repeated row gives
    repeated pairs. Tasks hold up to `items_at_once` items; of a larger benchmark, parts of about that
    size are searched for one after another.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    parts = -(-items.count() // items_at_once)
    schema = "doc_id long, item_id long, similarity double"

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        wanted = Items(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), size)

        def find(batches):
            for batch in slices(batches):
                hashes, counts = words(batch.column("text"))
                flat = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
                at = np.minimum(np.searchsorted(wanted.known, flat), len(wanted.known) - 1)
                known = wanted.known[at] == flat if len(wanted.known) else np.zeros(len(flat), bool)
                before = np.concatenate(([0], np.cumsum(known)))
                out = []
                for row, (a, b) in enumerate(zip(counts, counts[1:])):
                    last = min(b - size + 1, len(flat))
                    if b - a >= size and before[last] > before[a]:
                        grams, here = flat[a:last], known[a:last]
                    elif 0 < b - a < size:
                        grams = shingles(hashes[a:b], size)
                        here = np.isin(grams, wanted.known)
                    else:
                        continue
                    out += [(row, *match) for match in wanted.passages(grams, here, threshold)]
                if out:
                    row, item, similarity = zip(*out)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(similarity)], names=["doc_id", "item_id", "similarity"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        found = search(part) if part == 0 else found.unionByName(search(part))
    return found
