"""Every state an order has had, from the records that were delivered for it.

An order's records are cut into chunks: its lines in one stretch of one file. Within a chunk, equal
neighbours become one run, which is what is kept. All runs of an order, in order of delivery, give its states.
Both steps take `by`: columns that follow from the order id and by which rows are dealt already, so that
whole records are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata import schema as S

STATE = [c for c in S.SILVER_COLUMNS if c not in ("order_id", S.SOURCE_PATH, S.INGESTED_AT)]
CHUNK = ["order_id", "_delivered_at", "source_file", "stretch"]


def state_runs(silver_delivered: DataFrame, stretch_lines: int = 100_000, by: Sequence[str] = ()) -> DataFrame:
    """Runs of equal neighbouring records of one order in one chunk: the chunk, run (from 0), state and records.

    `silver_delivered`: silver rows with `_delivered_at`, `source_file` and `line_no`. Rows without an order id
    take no part. Runs depend on their own file only.
    """
    stretch = F.floor(F.col("line_no") / stretch_lines).cast("long")
    rows = silver_delivered.where("order_id IS NOT NULL").select("*", stretch.alias("stretch"), F.struct(*STATE).alias("state"))
    chunk = [*by, *CHUNK]
    lines = Window.partitionBy(*chunk).orderBy("line_no")
    rows = rows.withColumns({"before": F.lag("state").over(lines), "place": F.row_number().over(lines)})
    changed = (F.col("place") > 1) & ~F.col("state").eqNullSafe(F.col("before"))
    rows = rows.select(*chunk, "state", F.sum(changed.cast("int")).over(lines.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    return rows.groupBy(*chunk, "run").agg(F.first("state").alias("state"), F.count("*").alias("records"))


def order_states(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per state of each order, numbered from 1, with the time it was valid.

    `runs`: all runs of the orders concerned, as `state_runs` gives them. A state ends when the next one is
    delivered; the last one is current. Both times are equal where one file holds both states.
    """
    order = [*by, "order_id"]
    delivered = Window.partitionBy(*order).orderBy(*CHUNK[1:], "run")
    # A run that begins as the one before it ended goes on with the same state.
    rows = runs.withColumns({"before": F.lag("state").over(delivered), "place": F.row_number().over(delivered)})
    new = (F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before"))
    version = F.sum(new.cast("int")).over(delivered.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    states = rows.withColumn("version", version).groupBy(*order, "version").agg(
        F.first("state").alias("state"), F.min("_delivered_at").alias("valid_from"), F.sum("records").alias("record_count")
    )
    versions = Window.partitionBy(*order).orderBy("version")
    return states.select(
        *order, "version", "state.*", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"),
        F.lead("version").over(versions).isNull().alias("is_current"), "record_count",
    )
