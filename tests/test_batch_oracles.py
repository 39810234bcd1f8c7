"""Every batch job against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstrata.plans import batch
from salesstrata.plans import batch_sql as Q
from tests.conftest import assert_same_bag, duck

CASES = {
    "gold_summary": (batch.gold_summary, Q.GOLD_SUMMARY_SQL),
    "silver_transform": (batch.silver_transform, Q.SILVER_TRANSFORM_SQL),
    "completed_sales": (batch.completed_sales, Q.COMPLETED_SALES_SQL),
    "quality_gate": (batch.quality_gate, Q.QUALITY_GATE_SQL),
    "bronze_row_count": (batch.bronze_row_count, Q.BRONZE_ROW_COUNT_SQL),
    "bronze_status_distribution": (batch.bronze_status_distribution, Q.BRONZE_STATUS_DISTRIBUTION_SQL),
    "silver_null_profile": (batch.silver_null_profile, Q.SILVER_NULL_PROFILE_SQL),
    "silver_status_distribution": (batch.silver_status_distribution, Q.SILVER_STATUS_DISTRIBUTION_SQL),
    "gate_null_count": (batch.gate_null_count, Q.GATE_NULL_COUNT_SQL),
    "amount_recheck": (batch.amount_recheck, Q.AMOUNT_RECHECK_SQL),
    "invalid_values": (batch.invalid_values, Q.INVALID_VALUES_SQL),
    "layer_row_counts": (batch.layer_row_counts, Q.LAYER_ROW_COUNTS_SQL),
    "gold_cardinality": (batch.gold_cardinality, Q.GOLD_CARDINALITY_SQL),
    "revenue_by_region": (batch.revenue_by_region, Q.REVENUE_BY_REGION_SQL),
    "revenue_by_category": (batch.revenue_by_category, Q.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_date": (batch.revenue_by_date, Q.REVENUE_BY_DATE_SQL),
    "excluded_statuses": (batch.excluded_statuses, Q.EXCLUDED_STATUSES_SQL),
    "revenue_reconciliation": (batch.revenue_reconciliation, Q.REVENUE_RECONCILIATION_SQL),
    "revenue_diff": (batch.revenue_diff, Q.REVENUE_DIFF_SQL),
    "per_grain_reconciliation": (batch.per_grain_reconciliation, Q.PER_GRAIN_RECONCILIATION_SQL),
    "gold_backfill_range": (batch.gold_backfill_range, Q.GOLD_BACKFILL_RANGE_SQL),
    "cast_failures": (batch.cast_failures, Q.CAST_FAILURES_SQL),
    "invalid_rows": (batch.invalid_rows, Q.INVALID_ROWS_SQL),
    "domain_violations": (batch.domain_violations, Q.DOMAIN_VIOLATIONS_SQL),
    "schema_drift_files": (batch.schema_drift_files, Q.SCHEMA_DRIFT_FILES_SQL),
    "delivery_lateness": (batch.delivery_lateness, Q.DELIVERY_LATENESS_SQL),
    "rows_per_source_file": (batch.rows_per_source_file, Q.ROWS_PER_SOURCE_FILE_SQL),
    "duplicate_order_ids": (batch.duplicate_order_ids, Q.DUPLICATE_ORDER_IDS_SQL),
    "exact_duplicate_records": (batch.exact_duplicate_records, Q.EXACT_DUPLICATE_RECORDS_SQL),
    "status_transitions": (batch.status_transitions, Q.STATUS_TRANSITIONS_SQL),
    "silver_latest_by_order": (batch.silver_latest_by_order, Q.SILVER_LATEST_BY_ORDER_SQL),
    "gold_from_latest_orders": (batch.gold_from_latest_orders, Q.GOLD_FROM_LATEST_ORDERS_SQL),
    "top_customers_by_revenue": (batch.top_customers_by_revenue, Q.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "revenue_by_payment_method": (batch.revenue_by_payment_method, Q.REVENUE_BY_PAYMENT_METHOD_SQL),
    "invalid_rows_per_file": (batch.invalid_rows_per_file, Q.INVALID_ROWS_PER_FILE_SQL),
    "null_order_id_rows": (batch.null_order_id_rows, Q.NULL_ORDER_ID_ROWS_SQL),
}

# Columns whose value is the load time of the run, not a function of the input.
LOAD_TIME = ("_ingested_at",)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, tables_dir), duck(tables_dir), sql, drop=LOAD_TIME)


@pytest.mark.parametrize(
    "name",
    ["gold_summary", "silver_transform", "duplicate_order_ids", "exact_duplicate_records",
     "status_transitions", "silver_latest_by_order", "per_grain_reconciliation", "cast_failures",
     "domain_violations", "rows_per_source_file", "delivery_lateness", "invalid_rows",
     "invalid_rows_per_file", "revenue_by_payment_method", "null_order_id_rows"],
)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, odd_dir), duck(odd_dir), sql, drop=LOAD_TIME)


@pytest.mark.parametrize(
    "name,measure",
    [
        ("bronze_status_distribution", "row_count"),
        ("silver_status_distribution", "row_count"),
        ("excluded_statuses", "excluded_count"),
        ("revenue_by_region", "net_revenue"),
        ("revenue_by_category", "net_revenue"),
        ("revenue_by_payment_method", "net_revenue"),
    ],
)
def test_largest_first(spark, tables_dir, name, measure):
    job, _ = CASES[name]
    values = [r[measure] for r in job(spark, tables_dir).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert values[: len(present)] == present  # NULL measures come last


def test_revenue_by_date_ascending(spark, tables_dir):
    dates = [r["order_date"] for r in batch.revenue_by_date(spark, tables_dir).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present) and dates[: len(present)] == present


def test_bronze_sample_rows_come_from_bronze(spark, tables_dir):
    sample = batch.bronze_sample(spark, tables_dir)
    assert sample.count() == 10
    bronze = batch._bronze(spark, tables_dir).drop("_rescued_data", "_ingested_at")
    cols = [c for c in sample.columns if c != "_ingested_at"]
    missing = sample.select(*cols).exceptAll(bronze.select(*cols))
    assert missing.count() == 0
    assert sample.select("_ingested_at").distinct().count() == 1


def test_approx_key_cardinality_within_tolerance(spark, tables_dir):
    con = duck(tables_dir)
    exact = con.execute(
        "SELECT count(*), count(DISTINCT order_id), count(DISTINCT customer_id), "
        "count(DISTINCT trim(product_name, ' ')) FROM sales_transactions"
    ).fetchone()
    got = batch.approx_key_cardinality(spark, tables_dir).collect()[0]
    assert got["silver_rows"] == exact[0]
    for est, true in zip(got[1:], exact[1:]):
        assert abs(est - true) <= 0.05 * true


def test_quantiles_within_rank_tolerance(spark, tables_dir):
    got = {r["category"]: r for r in batch.transaction_value_quantiles(spark, tables_dir).collect()}
    silver = batch.completed_sales(spark, tables_dir).where(F.col("net_amount").isNotNull())
    amounts: dict = {}
    for r in silver.select("category", "net_amount").collect():
        amounts.setdefault(r["category"], []).append(float(r["net_amount"]))
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[cat][col]
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{cat} {col} is not one of the amounts"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
