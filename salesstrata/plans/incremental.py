"""Incremental jobs on stored layer tables: merge new deliveries, backfill a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.audit import latest_by_order
from salesstrata.operators.history import order_states, state_runs
from salesstrata.operators.incremental import backfill_range, refresh_touched_groups
from salesstrata.operators.layers import silver
from salesstrata.plans.pipeline import Comments
from salesstrata.sources.buckets import BucketedTable
from salesstrata.sources.tables import (
    Namespace,
    append_segment,
    read_table,
    replace_table,
)

LATEST_TABLE = "silver_latest_by_order"
NULL_ORDER_ID_TABLE = "silver_null_order_id"
HISTORY_TABLE = "order_history"
RUNS_TABLE = "order_history_runs"


def merge_new_records(
    spark: SparkSession, ns: Namespace, new_bronze: DataFrame, delivery_key: str, comments: Comments | None = None
) -> DataFrame:
    """Append a delivery's rows to bronze and silver and merge the grains they touch into gold.

    `delivery_key` names the delivery (for example its cutoff or file set);
    bronze and silver take each key once, and gold is recomputed for the touched
    grains only, so running the same delivery again leaves all tables as they are.
    Resume an interrupted refresh before merging into its tables.
    """
    comments = comments or Comments()
    landed = append_segment(
        spark, new_bronze.select(*S.BRONZE_SCHEMA.fieldNames()), ns, S.BRONZE_TABLE, delivery_key,
        comments.tables.get(S.BRONZE_TABLE), comments.columns.get(S.BRONZE_TABLE, {}),
    )
    segment = append_segment(
        spark, silver(spark.table(landed)), ns, S.SILVER_TABLE, delivery_key,
        comments.tables.get(S.SILVER_TABLE), comments.columns.get(S.SILVER_TABLE, {}),
    )
    # The delivery's silver rows are read back from their segment, not typed again.
    merged = refresh_touched_groups(
        read_table(spark, ns, S.GOLD_TABLE), read_table(spark, ns, S.SILVER_TABLE), spark.table(segment)
    )
    replace_table(
        spark, merged, ns, S.GOLD_TABLE,
        comments.tables.get(S.GOLD_TABLE), comments.columns.get(S.GOLD_TABLE, {}),
    )
    return read_table(spark, ns, S.GOLD_TABLE)


def backfill_gold(
    spark: SparkSession,
    ns: Namespace,
    start: dt.date | str,
    end: dt.date | str,
    comments: Comments | None = None,
) -> DataFrame:
    """Rebuild the stored gold rows of one inclusive date range from stored silver."""
    comments = comments or Comments()
    rebuilt = backfill_range(read_table(spark, ns, S.GOLD_TABLE), read_table(spark, ns, S.SILVER_TABLE), start, end)
    replace_table(
        spark, rebuilt, ns, S.GOLD_TABLE,
        comments.tables.get(S.GOLD_TABLE), comments.columns.get(S.GOLD_TABLE, {}),
    )
    return read_table(spark, ns, S.GOLD_TABLE)


def merge_latest_delivery(
    spark: SparkSession, ns: Namespace, delivered_silver: DataFrame, delivery_key: str, buckets: int = 64
) -> DataFrame:
    """Upsert one delivery's silver rows into the latest-record-per-order table.

    `delivered_silver` holds silver rows with `_delivered_at`, `source_file`
    and `line_no`. Rows without an order id are appended (once per
    delivery) to a separate table instead of taking part in the merge. The
    winner per order id is chosen by delivery key alone, so merging a
    delivery twice, or deliveries in any order, gives the same table. Only
    the buckets that hold orders of the delivery are written.
    """
    append_segment(
        spark, delivered_silver.where(F.col("order_id").isNull()), ns, NULL_ORDER_ID_TABLE, delivery_key
    )
    incoming = delivered_silver.where(F.col("order_id").isNotNull())
    latest = BucketedTable(spark, ns, LATEST_TABLE, "order_id", buckets)
    touched = latest.touched_by(incoming)
    rows = latest.placed(latest.read(touched, like=incoming).unionByName(incoming))
    return latest.replace(latest_by_order(rows, by=["bucket"]), touched)


def merge_order_history(spark: SparkSession, ns: Namespace, delivered_silver: DataFrame, buckets: int = 64) -> DataFrame:
    """Add one delivery to the stored history of orders and return the history.

    `delivered_silver` is as for `merge_latest_delivery`. The records are kept as runs of equal states, each once,
    so a delivery that comes again changes nothing, and one that comes late takes its place in time. Only the
    buckets that hold orders of the delivery are written; after a failure, run the same delivery again.
    """
    runs, history = (BucketedTable(spark, ns, name, "order_id", buckets) for name in (RUNS_TABLE, HISTORY_TABLE))
    delivered = delivered_silver.where("order_id IS NOT NULL")
    touched = runs.touched_by(delivered)
    incoming = state_runs(runs.placed(delivered), by=["bucket"])
    if runs.builds:
        stored = runs.read(touched, like=incoming)
        runs.replace(runs.placed(stored.unionByName(incoming)).distinct(), touched)
    else:
        runs.replace(incoming, touched)
    return history.replace(order_states(runs.placed(runs.read(touched, like=incoming)), by=["bucket"]), touched)
