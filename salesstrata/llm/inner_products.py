"""Exact top-k search by inner product over vectors sorted by length.

Vectors are cut into blocks of falling length. Each query first meets the longest block, which
gives it a score to beat. Another block matters only if |query| * |longest in block| reaches that
score; inside it, the leading coordinates of an SVD rotation give a partial product, and by the
Cauchy-Schwarz inequality the rest adds at most the product of the remaining lengths. Only pairs
that could still win are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """floor(scale * x) of each component, as (vec_id, v, length).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    v = F.col("embedding")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), whole.alias("v")).where("vec_id IS NOT NULL")
    return rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))


def matrix_of(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Vectors of a batch as rows, padded with zeros to `width`."""
    v = batch.column("v")
    matrix = np.zeros((batch.num_rows, width))
    matrix[np.arange(width) < np.diff(v.offsets.to_numpy())[:, None]] = v.flatten().to_numpy()
    return matrix


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from their summed outer products."""

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            matrix = matrix_of(batch, width)
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "row": list(total)})

    each = rows.select("v").mapInArrow(products, "i long, row array<double>")
    sums = each.groupBy("i").agg(*(F.sum(F.col("row")[k]).alias(str(k)) for k in range(width))).orderBy("i").toPandas()
    return np.linalg.eigh(sums.drop(columns="i").to_numpy())[1][:, ::-1]


def best_of_block(query_ids, q, ids, v, to_beat, turn, k: int, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of up to `k` vectors per query that reach its score to beat."""
    q_turned, v_turned = q @ turn, v @ turn
    rest_q, rest_v = (np.sqrt((x[:, lead:] ** 2).sum(axis=1)) for x in (q_turned, v_turned))
    bound = q_turned[:, :lead] @ v_turned[:, :lead].T + np.outer(rest_q, rest_v)
    slack = 1e-6 * (1 + np.abs(to_beat))  # the rotation rounds; the final scores do not
    hopeful = bound >= (to_beat - slack)[:, None]
    rows, columns = np.flatnonzero(hopeful.any(axis=1)), np.flatnonzero(hopeful.any(axis=0))
    columns = columns[np.argsort(ids[columns], kind="stable")]  # of equal scores, the smaller id first
    scores = np.rint(q[rows] @ v[columns].T)
    allowed = (scores >= to_beat[rows, None]) & (query_ids[rows, None] != ids[columns])
    scores = np.where(allowed, scores, -np.inf)
    top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(scores, top, axis=1)
    at, _ = real = np.nonzero(np.isfinite(found))
    return query_ids[rows[at]], ids[columns[top[real]]], found[real].astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_size: int = 2048, query_block: int = 512, lead: int = 16) -> DataFrame:
    """The `k` largest inner products of each query with all vectors but its own.

    vectors, queries: as `whole_numbers` gives them. Returns query_id, rank, vec_id and score; ties
    go to the smaller vec_id. Shorter vectors count as padded with zeros, and a query with fewer than
    `k` others gets them all. Scores are exact while products of two lengths stay below 2**53.
    """
    spark = vectors.sparkSession
    total, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    turn = rotation(vectors, width)
    parts = -(-total // block_size)
    by_length = [F.desc("length"), F.col("vec_id")]
    first = vectors.orderBy(*by_length).limit(block_size).select("vec_id", "v").toArrow().combine_chunks().to_batches()[0]
    first_ids, first_matrix = first.column("vec_id").to_numpy(), matrix_of(first, width)

    def pack_vectors(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() % parts
        for batch in batches:
            for at in range(0, batch.num_rows, block_size):
                part = batch.slice(at, block_size)
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "ids": [ids.tobytes()], "vectors": [matrix_of(part, width).tobytes()]})

    def pack_queries(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, query_block):
                part = batch.slice(at, query_block)
                ids, matrix = part.column("vec_id").to_numpy(), matrix_of(part, width)
                scores = np.where(ids[:, None] == first_ids, -np.inf, np.rint(matrix @ first_matrix.T))
                to_beat = np.sort(scores, axis=1)[:, -k] if len(first_ids) >= k else np.full(len(ids), -np.inf)
                to_beat = np.maximum(to_beat, -1e300)
                yield pa.RecordBatch.from_pydict({"query_ids": [ids.tobytes()], "queries": [matrix.tobytes()], "to_beat": [to_beat.tobytes()]})

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                q, v = (np.frombuffer(row[c]).reshape(-1, width) for c in ("queries", "vectors"))
                to_beat = np.frombuffer(row["to_beat"])
                reach = np.sqrt((q**2).sum(axis=1)) * np.sqrt((v**2).sum(axis=1).max())
                alive = reach * (1 + 1e-9) >= to_beat
                if alive.any():
                    found = best_of_block(query_ids[alive], q[alive], ids, v, to_beat[alive], turn, k, lead)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    falling = vectors.repartitionByRange(parts, *by_length).sortWithinPartitions(*by_length)
    blocks = falling.select("vec_id", "v").mapInArrow(pack_vectors, "block int, ids binary, vectors binary")
    asked = queries.select("vec_id", "v").mapInArrow(pack_queries, "query_ids binary, queries binary, to_beat binary")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = asked.join(blocks, "block").drop("block").mapInArrow(compare, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
