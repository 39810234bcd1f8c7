"""Many texts at once as flat numpy arrays of bytes, words and word shingles.

Words are runs of bytes other than blanks (0x20, 0x09-0x0D), with A-Z in lower case. They are
named by 64-bit hashes, so nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUES = np.random.RandomState(7).randint(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, so that arrays per byte stay small.

    A text longer than that is a batch of its own and stays whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text starts (and the last ends).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class LocalCache(dict):
    """A dictionary that stays where it is: functions that use it travel without its content."""

    def __reduce__(self):
        return LocalCache, ()


POWERS: dict[int, np.ndarray] = LocalCache()


def powers_of(base: int, n: int) -> np.ndarray:
    """At least the first `n` powers of `base` modulo 2**64, kept for the next call."""
    if len(POWERS.get(base, ())) < n:
        factors = np.full(max(n, 2**20), base, np.uint64)
        factors[0] = 1
        POWERS[base] = np.cumprod(factors)
    return POWERS[base]


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values (for 64-bit integers several times faster than `np.unique`)."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


class SpanHashes:
    """Hashes of any byte spans of one array, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = (powers_of(x, len(data) + 1) for x in (BASE, pow(BASE, -1, 2**64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and in all)."""
    solid = ~BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never spans two texts
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text (and in all)."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, counts = word_spans(data, offsets)
    return SpanHashes(data).of(starts, ends), counts


def shingles(word_hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of each `size` consecutive words; fewer words make one shingle, none make none."""
    if not len(word_hashes):
        return word_hashes
    n = max(1, len(word_hashes) - size + 1)
    total = np.full(n, min(size, len(word_hashes)), np.uint64)
    for k in range(min(size, len(word_hashes))):
        total = total * np.uint64(BASE) + word_hashes[k : k + n]
    return mixed(total)
