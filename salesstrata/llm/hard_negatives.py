"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

Anchors and candidates are dealt to the cells of a grid, so that every anchor meets every candidate
in one task that holds a bounded number of both. Inside a cell, tiles of whole numbers are multiplied
by Strassen's recursion. Only the best few of each tile are kept, in heaps that merge by sorting:
first the best rows of the anchor's label, then the best ones inside each positive's score window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.llm.storage import stored

TILE = 1024
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): v holds floor(scale * x) of each component of `embedding`.

    Rows without an id, a label or a vector, or with a null, NaN or infinite component, are left out.
    """
    v = F.col("embedding")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v"))


def multiply(a: np.ndarray, b: np.ndarray, smallest: int = 32) -> np.ndarray:
    """Product of int64 matrices by Strassen's recursion, odd sides padded with zeros.

    Blocks with a side of `smallest` or less are multiplied as floats where that is exact.
    """
    if min(*a.shape, b.shape[1]) <= smallest:
        reach = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if reach < 2**53 else a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = multiply(a11 + a22, b11 + b22, smallest)
    m2 = multiply(a21 + a22, b11, smallest)
    m3 = multiply(a11, b12 - b22, smallest)
    m4 = multiply(a22, b21 - b11, smallest)
    m5 = multiply(a11 + a12, b22, smallest)
    m6 = multiply(a21 - a11, b11 + b12, smallest)
    m7 = multiply(a12 - a22, b21 + b22, smallest)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def merged(heaps: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The `k` best (owner, vec_id, score) of each owner: higher scores first, then smaller ids."""
    owner, ids, scores = (np.concatenate(parts) for parts in zip(*heaps))
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    order = order[place < k]
    return owner[place < k], ids[order], scores[order]


def best_of(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, id and score of at least the `k` best allowed entries of each row, ties included."""
    least = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, least)
    bar = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), least)
    row, column = np.nonzero((scores >= bar[:, None]) & allowed)
    return row, ids[column], scores[row, column]


def arrays_of(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a table, shorter vectors padded with zeros."""
    if not table.num_rows:  # an empty side of a cell comes without columns
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width), np.int64)
    v = table.column("v").combine_chunks()
    matrix = np.zeros((len(v), width), np.int64)
    matrix[np.arange(width) < np.diff(v.offsets.to_numpy())[:, None]] = v.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), table.column("label").to_numpy(), matrix


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), cell: int = 32768) -> DataFrame:
    """Up to `negatives` rows of another label for each anchor and each of its best `positives`.

    vectors, anchors: as `whole_vectors` gives them. Positives are the other rows of the anchor's label
    with the highest inner products. A negative's score lies within `window` percent of the positive's;
    higher ones come first. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score. An anchor without positives, or a positive without a
    row in its window, gives no rows; so does an empty table. Anchors are taken once per vec_id;
    candidates repeated under one id each take a place. Inner products must fit into 64 bits.
    """
    spark = vectors.sparkSession
    total, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    width, low, high = width or 0, *window
    anchors = anchors.dropDuplicates(["vec_id"])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows of the grid take anchors, columns take candidates; each side is copied along the other.
    down, across = anchors.count() // cell + 1, max(total // cell + 1, tasks)
    number = F.xxhash64("vec_id")

    def placed(rows: DataFrame, own: str, size: int, copied: str, copies: int) -> DataFrame:
        columns = (F.col(c).alias(c) for c in rows.columns)  # both sides may come from one table
        return rows.select(*columns, F.pmod(number, F.lit(size)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(copied))

    dealt = placed(vectors, "column", across, "row", down)

    def in_cells(anchors: DataFrame, compare) -> DataFrame:
        left = placed(anchors, "row", down, "column", across)
        return left.groupBy("row", "column").cogroup(dealt.groupBy("row", "column")).applyInArrow(compare, FOUND)

    def result(anchor_id, positive_id, positive_score, vec_id, score) -> pa.Table:
        return pa.table({"anchor_id": anchor_id, "positive_id": positive_id, "positive_score": positive_score, "vec_id": vec_id, "score": score})

    def tiles(ids, matrix):
        for start in range(0, len(ids), TILE):
            yield slice(start, start + TILE), matrix[start : start + TILE]

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        (anchor_ids, anchor_labels, a), (ids, labels, b) = arrays_of(left, width), arrays_of(right, width)
        best = (np.zeros(0, np.int64),) * 3
        for label in np.unique(anchor_labels):
            mine, theirs = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for some, part in tiles(mine, a[mine]):
                for others, candidates in tiles(theirs, b[theirs]):
                    other_ids = ids[theirs[others]]
                    row, vec_id, score = best_of(multiply(part, candidates.T), anchor_ids[mine[some], None] != other_ids, other_ids, positives)
                    best = merged([best, (mine[some][row], vec_id, score)], positives)
        nothing = np.zeros(len(best[0]), np.int64)
        return result(anchor_ids[best[0]], nothing, nothing, *best[1:])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        (anchor_ids, anchor_labels, a), (ids, labels, b) = arrays_of(left, width), arrays_of(right, width)
        found = left.column("positives").to_pylist() if len(left) else []
        size = max(map(len, found), default=0)
        known = np.array([[(p["vec_id"], p["score"], 1) for p in row] + [(0, 0, 0)] * (size - len(row)) for row in found], np.int64).reshape(len(found), size, 3)
        best = (np.zeros(0, np.int64),) * 3  # an owner is an anchor and one of its positives
        for some, part in tiles(anchor_ids, a):
            for others, candidates in tiles(ids, b):
                scores = multiply(part, candidates.T)
                differs = anchor_labels[some, None] != labels[others]
                heaps = [best]
                for k in range(size):
                    _, goal, real = known[some, k, :, None].transpose(1, 0, 2)
                    allowed = differs & (real > 0) & (low * goal <= 100 * scores) & (100 * scores <= high * goal)
                    row, vec_id, score = best_of(scores, allowed, ids[others], negatives)
                    heaps.append(((some.start + row) * size + k, vec_id, score))
                best = merged(heaps, negatives)
        owner, k = np.divmod(best[0], max(size, 1))
        return result(anchor_ids[owner], known[owner, k, 0] if size else owner, known[owner, k, 1] if size else owner, *best[1:])

    def ranked(found: DataFrame, k: int, *owner: str) -> DataFrame:
        best_first = Window.partitionBy(*owner).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    nearest = ranked(in_cells(anchors, find_positives), positives, "anchor_id")
    nearest = nearest.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    with_positives = anchors.join(nearest.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = ranked(in_cells(stored(with_positives), find_negatives), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
