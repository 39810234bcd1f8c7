"""Stored tables under corrections: every state of an order, and deliveries taken back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.incremental import refresh_touched_groups
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import gold, silver
from salesstrata.operators.repair import changed, repaired_silver
from salesstrata.plans.batch import invalid_rows, schema_drift_files, silver_delivered
from salesstrata.plans.incremental import backfill_gold, merge_latest_delivery, merge_order_history
from salesstrata.plans.pipeline import QUARANTINE_TABLE, WITHDRAWN_TABLE, Comments, from_files
from salesstrata.sources import records as R
from salesstrata.sources.tables import Namespace, read_table, replace_table, table_exists


REPAIRS_TABLE = "silver_repairs"


def new_namespace(spark: SparkSession, catalog: str) -> Namespace:
    """An empty namespace of its own for one run."""
    ns = Namespace(catalog, uuid.uuid4().hex[:12])
    ns.create(spark)
    return ns


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each order has had, with the time it was valid, as a stored table."""
    return merge_order_history(spark, new_namespace(spark, "orders"), silver_delivered(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of each order's most recently delivered record; rows without an order id are kept apart."""
    delivered = silver_delivered(spark, tables_dir)
    return merge_latest_delivery(spark, new_namespace(spark, "orders"), delivered, "all files").select(*S.SILVER_COLUMNS)


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of silver rows that fail a gate or range check, traced to file and line."""
    ns = new_namespace(spark, "quarantine")
    replace_table(spark, invalid_rows(spark, tables_dir), ns, QUARANTINE_TABLE)
    return read_table(spark, ns, QUARANTINE_TABLE)


def store_layers(spark: SparkSession, tables_dir: str, ns: Namespace) -> None:
    """Write bronze, silver and gold of every record."""
    records = R.read_table(spark, tables_dir, R.RECORDS)
    replace_table(spark, R.records_as_bronze(records, keep=("source_file", "line_no")), ns, S.BRONZE_TABLE)
    replace_table(spark, silver(read_table(spark, ns, S.BRONZE_TABLE)), ns, S.SILVER_TABLE)
    replace_table(spark, gold(read_table(spark, ns, S.SILVER_TABLE)), ns, S.GOLD_TABLE)


def backfilled_range(spark: SparkSession, tables_dir: str, start_date: str = "2024-01-01", end_date: str = "2024-03-31") -> DataFrame:
    """Gold rows of one inclusive range of order dates, after the stored gold table was rebuilt for that range only."""
    ns = new_namespace(spark, "backfill")
    store_layers(spark, tables_dir, ns)
    return backfill_gold(spark, ns, start_date, end_date).where(F.col("order_date").between(start_date, end_date))


def repair_stored_sales(spark: SparkSession, ns: Namespace, domains: DataFrame) -> DataFrame:
    """Repair the notation of stored sales; returns the repaired silver rows.

    Silver is written again from bronze, which stays as delivered, and gold is corrected for the groups
    that the repaired rows left or joined. Running it again gives the same tables.
    """
    bronze = read_table(spark, ns, S.BRONZE_TABLE)
    keep = [c for c in ("source_file", "line_no") if c in bronze.columns]
    replace_table(spark, repaired_silver(bronze, domains, keep).withColumn("repaired", changed()), ns, REPAIRS_TABLE)
    rows = read_table(spark, ns, REPAIRS_TABLE)
    repaired = rows.where("repaired")
    moved = repaired.select(*S.SILVER_COLUMNS).unionByName(repaired.select("before.*"))
    corrected = refresh_touched_groups(read_table(spark, ns, S.GOLD_TABLE), rows.select(*S.SILVER_COLUMNS), moved)
    replace_table(spark, corrected, ns, S.GOLD_TABLE)
    replace_table(spark, rows.select(*S.SILVER_COLUMNS), ns, S.SILVER_TABLE)
    return repaired.select(*keep, *S.SILVER_COLUMNS)


def sales_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose dates, numbers or listed values arrived in another notation, as they were meant."""
    ns = new_namespace(spark, "repair")
    store_layers(spark, tables_dir, ns)
    repaired = repair_stored_sales(spark, ns, R.read_table(spark, tables_dir, R.DOMAINS))
    return repaired.drop(S.SOURCE_PATH, S.INGESTED_AT)


def withdraw_files(spark: SparkSession, ns: Namespace, names: DataFrame, comments: Comments | None = None) -> DataFrame:
    """Take the files `names` (file_name) out of a namespace's bronze, silver and gold; returns gold.

    Only gold groups that hold rows of these files are computed again. The names are kept, so that a later
    refresh passes over the files. Names that bronze does not hold change nothing. Bronze is written last:
    after a failure, the same call does what is left.
    """
    comments = comments or Comments()
    bronze = read_table(spark, ns, S.BRONZE_TABLE)
    paths = bronze.select(S.SOURCE_PATH).distinct()
    known = names.join(paths, from_files(names), "left_semi").select("file_name").distinct()
    if known.isEmpty():
        return read_table(spark, ns, S.GOLD_TABLE)
    if table_exists(spark, ns.table(spark, WITHDRAWN_TABLE)):
        known = known.union(read_table(spark, ns, WITHDRAWN_TABLE)).distinct()
    replace_table(spark, known, ns, WITHDRAWN_TABLE)
    withdrawn = broadcast_if_small(read_table(spark, ns, WITHDRAWN_TABLE))

    def rows(name: str, how: str) -> DataFrame:
        return read_table(spark, ns, name).join(withdrawn, from_files(withdrawn), how)

    left = {name: rows(name, "left_anti") for name in (S.SILVER_TABLE, S.BRONZE_TABLE)}
    corrected = refresh_touched_groups(read_table(spark, ns, S.GOLD_TABLE), left[S.SILVER_TABLE], rows(S.SILVER_TABLE, "left_semi"))
    for name, df in {S.GOLD_TABLE: corrected, **left}.items():
        replace_table(spark, df, ns, name, comments.tables.get(name), comments.columns.get(name, {}))
    return read_table(spark, ns, S.GOLD_TABLE)


def delivery_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after all files with an unexpected header were withdrawn from the stored layers."""
    ns = new_namespace(spark, "withdrawal")
    store_layers(spark, tables_dir, ns)
    return withdraw_files(spark, ns, schema_drift_files(spark, tables_dir).select("file_name"))
