"""Packing of tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths decides the packing, so its plan has the same small size for
any corpus. Non-negative least squares fits how often each pattern of up to three lengths
that fills a sequence is needed; the counts are rounded, and what is left over is packed best-fit,
longest first. Spark then numbers the pieces of each length and deals them to the planned places.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.llm.storage import stored

#: Blank runs of this length are left to the tokenizer library: splitting them takes a stack that grows with them.
LONG_BLANKS = re.compile(r"\s{50000}")
#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encoder(definition: str):
    """Function from text to token ids (uint32) for the JSON of a byte-level BPE tokenizer.

    Where ids follow the order of the merges, ranks alone give the same ids, several times faster.
    """
    parts = json.loads(definition)
    vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ids = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    step = parts["pre_tokenizer"] or {}
    from tokenizers import Tokenizer

    whole = cache(lambda: Tokenizer.from_str(definition))

    def by_library(text: str) -> np.ndarray:
        return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)

    if ids == sorted(ids) and parts["normalizer"] is None and step.get("type") == "ByteLevel" and step.get("use_regex") and not step["add_prefix_space"]:
        import tiktoken

        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        ranked = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: by_library(text) if len(text) >= 50_000 and LONG_BLANKS.search(text) else ranked.encode_to_numpy(text, allowed_special="all")
    return by_library


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each row of `docs` (doc_id, text) and `end_id`, cut into pieces of `capacity`.

    Only the first piece of a longer document may be shorter. Null and empty texts give `end_id` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches):
        encode = encoder(definition)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                starts = [0, *stops][:-1]
                found += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, stops))]
            if found:
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def fitted_patterns(counts: np.ndarray, capacity: int, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of three lengths (0: unused) that fill a sequence, and how often to use each.

    Solves min |A x - counts| over x >= 0 by multiplicative steps, which keep x non-negative.
    """
    a, b = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    c = capacity - a - b
    chosen = (a >= b) & (b >= c) & (c >= 0)
    patterns = np.stack((a[chosen], b[chosen], c[chosen]), axis=1)
    usable = ((counts[patterns] > 0) | (patterns == 0)).all(axis=1)
    patterns = patterns[usable]
    wanted = counts.astype(float)
    wanted[0] = 0
    x = np.ones(len(patterns))
    towards = wanted[patterns].sum(axis=1)
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=capacity + 1)
        made[0] = 0
        x *= towards / np.maximum(made[patterns].sum(axis=1), 1e-12)
    return patterns, x


def plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with repeat counts that use up `counts` (pieces by length) exactly."""
    left = counts.astype(np.int64).copy()
    patterns, x = fitted_patterns(counts, capacity)
    whole = np.diff(np.floor(np.cumsum(x) + 0.5), prepend=0).astype(np.int64)  # rounding errors do not add up
    planned = []
    for k in np.argsort(-whole, kind="stable"):
        if whole[k] <= 0:
            break
        lengths, need = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        times = int(min(whole[k], (left[lengths] // need).min()))
        if times > 0:
            left[lengths] -= need * times
            planned.append((tuple(int(n) for n in patterns[k] if n), times))
    # Best fit, longest first, for all pieces of one length at a time.
    room: dict[int, list] = defaultdict(list)  # free tokens -> [(pattern, repeats)]
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            free = next((f for f in range(length, capacity) if room[f]), None)
            pattern, times = room[free].pop() if free is not None else ((), n)
            free = capacity if free is None else free
            used = min(n, times)
            if used < times:
                room[free].append((pattern, times - used))
            room[free - length].append(((*pattern, length), used))
            n -= used
    return planned + [group for groups in room.values() for group in groups]


def places(planned: list[tuple[tuple[int, ...], int]], capacity: int) -> list[np.ndarray]:
    """Per length: rows of (first piece number, first sequence, offset), by piece number."""
    rows, taken, sequence = [[] for _ in range(capacity + 1)], [0] * (capacity + 1), 0
    for pattern, times in planned:
        offset = 0
        for length in pattern:
            rows[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return [np.array(r, np.int64).reshape(-1, 3) for r in rows]


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, rows_per_bucket: int = 5_000) -> DataFrame:
    """Every piece of `docs` with its place: the columns of `pieces`, sequence_id and offset.

    Sequences hold at most `capacity` tokens without gaps. An empty table gives an empty result.
    """
    cut = stored(pieces(docs, tokenizer_file, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for row in cut.groupBy("length").count().collect():  # at most `capacity` rows
        counts[row["length"]] = row["count"]
    where = places(plan(counts, capacity), capacity)
    # Number the pieces of each length: within buckets first, then on top of all earlier buckets.
    buckets = int(counts.sum()) // rows_per_bucket + 1
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    numbered = cut.withColumn("inside", inside).join(before, ["length", "bucket"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("inside") + F.col("before")).alias("number"))

    def deal(batches):
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros((2, len(length)), np.int64)
            for n in np.unique(length):
                here = length == n
                row = where[n][np.searchsorted(where[n][:, 0], number[here], side="right") - 1]
                sequence[here], offset[here] = row[:, 1] + number[here] - row[:, 0], row[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(deal, f"{PIECE}, sequence_id long, offset long")
