"""Batch jobs over the parsed records table and its delivery metadata.

Every job reads the tables it needs from `tables_dir`, treats each records
row as one bronze row, builds silver and gold lazily with the layer
operators, and returns the report as a lazy DataFrame. Nothing is collected
to the driver except the five gate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators import audit, layers, profile, reconcile
from salesstrata.operators.gate import GateFailure, check_layers, enforce
from salesstrata.sources import records as R


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_table(spark, tables_dir, R.RECORDS)


def _bronze(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return R.records_as_bronze(_records(spark, tables_dir), keep=keep)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.silver(_bronze(spark, tables_dir))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.gold(_silver(spark, tables_dir))


# --- layers -----------------------------------------------------------------


def silver_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every record: typed, trimmed and priced; none dropped."""
    return _silver(spark, tables_dir)


def gold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per order date, region and category."""
    return _gold(spark, tables_dir)


def completed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose normalized status is exactly COMPLETED."""
    return layers.by_status(_silver(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Five-check gate report over records as bronze and the silver and gold built from them.

    With fail=True a failed check raises GateFailure; otherwise the report
    is returned either way so the failing metric can be inspected.
    """
    bronze = _bronze(spark, tables_dir)
    silver = layers.silver(bronze)
    report = check_layers(bronze, silver, layers.gold(silver))
    rows = report.collect()
    out = spark.createDataFrame(rows, schema=report.schema).orderBy("check_id")
    if fail:
        try:
            enforce(out)
        except GateFailure as e:
            e.report = out
            raise
    return out


# --- bronze inspection ------------------------------------------------------


def bronze_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bronze rows (every record, repeats and NULL fields included)."""
    return profile.row_count(_records(spark, tables_dir))


def bronze_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any n bronze rows, text unchanged (a quick look, not a statistical sample)."""
    bronze = _bronze(spark, tables_dir).drop(S.RESCUED)
    return profile.sample_rows(bronze, n)


def bronze_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw status text, largest first, to see the spellings that arrive."""
    return profile.value_counts(_records(spark, tables_dir).select("order_status"), "order_status")


# --- silver inspection ------------------------------------------------------

SILVER_PROFILE = [
    "order_id",
    "order_date",
    "customer_id",
    "quantity",
    "unit_price",
    "gross_amount",
    "net_amount",
]
GATE_NULL_COLUMNS = ["order_id", "order_date", "net_amount"]


def silver_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of seven key silver columns in one pass; NULLs come from empty or uncastable text."""
    return profile.null_profile(_silver(spark, tables_dir), SILVER_PROFILE)


def gate_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells in order_id, order_date and net_amount and their total, as the gate's third check counts them."""
    return profile.null_profile(_silver(spark, tables_dir), GATE_NULL_COLUMNS, total=True)


def silver_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalized status, largest first."""
    return profile.value_counts(_silver(spark, tables_dir).select("order_status"), "order_status")


def amount_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row's stored amounts beside independently recomputed ones."""
    return reconcile.recheck_amounts(_silver(spark, tables_dir))


def invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with quantity or price <= 0, discount outside 0-100 or negative net; reported, never removed."""
    flags = audit.invalid_flags()
    names = ["invalid_quantity", "invalid_unit_price", "invalid_discount", "negative_net_amount"]
    return profile.violation_counts(_silver(spark, tables_dir), {n: flags[n] for n in names})


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bronze, silver and gold stacked by layer."""
    bronze = _bronze(spark, tables_dir)
    silver = layers.silver(bronze)
    return profile.layer_counts({"bronze": bronze, "silver": silver, "gold": layers.gold(silver)})


# --- gold reports -----------------------------------------------------------


def gold_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows and the distinct dates, regions and categories they cover."""
    c = profile.cardinality(_gold(spark, tables_dir), S.GRAIN, rows_name="gold_rows")
    return c.select(
        "gold_rows",
        F.col("distinct_order_date").alias("distinct_dates"),
        F.col("distinct_region").alias("distinct_regions"),
        F.col("distinct_category").alias("distinct_categories"),
    )


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rolled up to region, highest net revenue first."""
    return reconcile.revenue_by(_gold(spark, tables_dir), "region")


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rolled up to category, highest net revenue first."""
    return reconcile.revenue_by(_gold(spark, tables_dir), "category")


def revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rolled up to order date (late records count on their own date), by date."""
    return reconcile.revenue_by_date(_gold(spark, tables_dir))


def excluded_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows left out of gold per status, largest first (NULL status is in neither)."""
    return reconcile.excluded_statuses(_silver(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-silver totals beside gold totals, so the layers can be seen to agree."""
    s = _silver(spark, tables_dir)
    return reconcile.reconcile(s, layers.gold(s))


def revenue_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|completed silver net - gold net|, the figure the gate requires to be zero."""
    s = _silver(spark, tables_dir)
    return reconcile.revenue_diff(s, layers.gold(s))


def per_grain_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold net and counts for every grain, so errors that cancel out still show."""
    s = _silver(spark, tables_dir)
    return reconcile.per_grain_reconciliation(s, layers.gold(s))


def gold_backfill_range(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str = "2024-01-01",
    end_date: dt.date | str = "2024-03-31",
) -> DataFrame:
    """Gold rows of one inclusive order-date range, from the silver rows of that range.

    The range filter sits below the aggregation, so with a date-partitioned
    silver table only the range's files are read.
    """
    s = _silver(spark, tables_dir).where(
        F.col("order_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    )
    return layers.gold(s)


# --- audits -----------------------------------------------------------------


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date, quantity, price and discount texts that become NULL in silver, with counts."""
    return audit.cast_failures(_records(spark, tables_dir))


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row failing a gate or range check, one flag per check, traced to file and line."""
    keyed = layers.silver(_bronze(spark, tables_dir, keep=("source_file", "line_no")), keep=("source_file", "line_no"))
    return audit.invalid_rows(keyed)


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, payment, region and status values outside the documented lists, with counts."""
    return audit.domain_violations(_silver(spark, tables_dir), R.read_table(spark, tables_dir, R.DOMAINS))


def schema_drift_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files whose header is missing, adding or reordering the expected columns."""
    return audit.schema_drift(R.read_table(spark, tables_dir, R.FILES))


def delivery_lateness(spark: SparkSession, tables_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Per file: span of order dates, unparsed dates and records older than the lag at delivery."""
    return audit.delivery_lateness(
        _records(spark, tables_dir), R.read_table(spark, tables_dir, R.FILES), max_lag_days
    )


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and malformed lines contributed by each delivered file, zeros included."""
    return audit.rows_per_source_file(
        _records(spark, tables_dir),
        R.read_table(spark, tables_dir, R.MALFORMED),
        R.read_table(spark, tables_dir, R.FILES),
    )


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered more than once, with their versions and files (ids are documented unique)."""
    return audit.duplicate_order_ids(_records(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with all eleven fields equal, with copies and files."""
    return audit.exact_duplicate_records(_records(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between successive deliveries of each order id, to audit corrections."""
    delivered = audit.with_delivery(_records(spark, tables_dir), R.read_table(spark, tables_dir, R.FILES))
    return audit.status_transitions(delivered)


def silver_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every record with its file, line and time of delivery."""
    keep = ("source_file", "line_no", "_delivered_at")
    recs = audit.with_delivery(_records(spark, tables_dir), R.read_table(spark, tables_dir, R.FILES))
    recs = recs.withColumnRenamed("delivered_at", "_delivered_at")
    return layers.silver(R.records_as_bronze(recs, keep=keep), keep=keep)


def silver_latest_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered silver row of every non-NULL order id."""
    return audit.latest_by_order(silver_delivered(spark, tables_dir)).select(*S.SILVER_COLUMNS)


def gold_from_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the latest record of each order, so corrections count once."""
    inputs = ["order_id", *S.GRAIN, "order_status", "quantity", "gross_amount", "net_amount", *audit.LATEST_ORDER]
    return layers.gold(audit.latest_by_order(silver_delivered(spark, tables_dir).select(*inputs)))


def approx_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count beside sketch estimates of distinct order ids, customers and products."""
    return audit.approx_key_cardinality(_silver(spark, tables_dir))


def transaction_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed net amounts per category."""
    return audit.net_amount_quantiles(_silver(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k customers with the highest completed net revenue, walk-in sales included."""
    return audit.top_customers(_silver(spark, tables_dir), k)


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed net and gross revenue, transactions and units per payment method."""
    return reconcile.revenue_by_payment_method(_silver(spark, tables_dir))


def invalid_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each gate or range check, per delivered file."""
    keyed = layers.silver(_bronze(spark, tables_dir, keep=("source_file",)), keep=("source_file",))
    return audit.invalid_rows_per_file(keyed, R.read_table(spark, tables_dir, R.FILES))


def null_order_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without an order id, with the file and line they came from.

    These rows cannot take part in any per-order merge; this is their
    quarantine list.
    """
    keep = ("source_file", "line_no")
    keyed = layers.silver(_bronze(spark, tables_dir, keep=keep), keep=keep)
    return keyed.where(F.col("order_id").isNull()).select(
        "source_file", "line_no", *[c for c in S.SILVER_COLUMNS if c not in (S.SOURCE_PATH, S.INGESTED_AT)]
    )
