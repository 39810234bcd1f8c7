"""Consecutive pairs within ordered groups, safe for very large groups.

A window partitioned by the group key would put a whole group into one task;
a group holding a third of all rows would then stall the job. Instead the rows
are range-partitioned on (key, order...) so a large group is split across
partitions, pairs are formed inside each partition in Arrow batches, and the
one pair that can straddle each partition boundary is stitched from two
boundary rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_OUT = StructType(
    [
        StructField("kind", StringType()),
        StructField("pid", LongType()),
        StructField("group_key", StringType()),
        StructField("from_value", StringType()),
        StructField("to_value", StringType()),
        StructField("n", LongType()),
    ]
)


def _pair_counter():
    """Build the per-partition function inside a factory so it is shipped to
    Python workers by value: workers need only numpy and pandas, not this package."""

    def _pairs_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Aggregate adjacent same-key pairs of one sorted partition, batch by batch."""
        counts: dict[tuple, int] = {}
        pid = first = last = None
        for b in batches:
            if b.empty:
                continue
            keys = b["group_key"].to_numpy(dtype=object)
            vals = b["value"].to_numpy(dtype=object)
            if pid is None:
                pid = int(b["pid"].iloc[0])
                first = (keys[0], vals[0])
            if last is not None:
                keys = np.concatenate([np.array([last[0]], dtype=object), keys])
                vals = np.concatenate([np.array([last[1]], dtype=object), vals])
            same = keys[1:] == keys[:-1]
            if same.any():
                pairs = pd.DataFrame({"f": vals[:-1][same], "t": vals[1:][same]})
                for (f, t), n in pairs.groupby(["f", "t"], dropna=False).size().items():
                    f = None if pd.isna(f) else f
                    t = None if pd.isna(t) else t
                    counts[(f, t)] = counts.get((f, t), 0) + int(n)
            last = (keys[-1], vals[-1])
        if pid is None:
            return
        rows = [("pair", pid, None, f, t, n) for (f, t), n in counts.items()]
        rows.append(("first", pid, first[0], first[1], None, 0))
        rows.append(("last", pid, last[0], last[1], None, 0))
        yield pd.DataFrame(rows, columns=[f.name for f in _OUT.fields])

    return _pairs_in_partition


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count (from_value, to_value) over consecutive rows of each key group.

    Rows of one `key` are ordered by `order` (ascending, assumed unique within
    a key); each adjacent pair contributes one transition. NULL values are
    values of their own. Result: from_value, to_value, transitions.
    """
    src = df.select(
        F.col(key).cast("string").alias("group_key"),
        *[F.col(c) for c in order],
        F.col(value).cast("string").alias("value"),
    )
    sort_cols = ["group_key", *order]
    ranged = (
        src.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else src.repartitionByRange(*sort_cols)
    )
    ranged = ranged.sortWithinPartitions(*sort_cols).select(
        F.spark_partition_id().cast("long").alias("pid"), "group_key", "value"
    )
    parts = ranged.mapInPandas(_pair_counter(), _OUT)
    # Pairs are summed over all partitions first, so the window below meets each
    # distinct pair once, plus two boundary rows per partition. It pairs each
    # partition's last row with the next non-empty partition's first row.
    is_edge = F.col("kind") != "pair"
    edge_of = F.when(is_edge, F.col("pid")).alias("pid")
    parts = parts.groupBy("kind", edge_of, "group_key", "from_value", "to_value").agg(F.sum("n").alias("n"))
    rank = F.when(F.col("kind") == "first", 0).when(F.col("kind") == "last", 1).otherwise(2)
    w = Window.partitionBy(is_edge).orderBy("pid", rank)
    stitch = (
        (F.col("kind") == "last")
        & (F.lead("kind").over(w) == "first")
        & (F.col("group_key") == F.lead("group_key").over(w))
    )
    pairs = parts.select(
        "kind",
        "from_value",
        F.when(F.col("kind") == "pair", F.col("to_value"))
        .otherwise(F.lead("from_value").over(w))
        .alias("to_value"),
        F.when(F.col("kind") == "pair", F.col("n")).otherwise(F.lit(1).cast("long")).alias("n"),
        stitch.alias("stitch"),
    ).where((F.col("kind") == "pair") | F.col("stitch"))
    return (
        pairs.groupBy("from_value", "to_value")
        .agg(F.sum("n").alias("transitions"))
    )
