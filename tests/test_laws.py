"""Identities between the reports, and independence from partitioning, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesstrata.operators.layers import gold, silver
from salesstrata.plans import batch
from salesstrata.sources.records import read_table, records_as_bronze
from tests.conftest import normalized


def _one(df):
    return df.collect()[0]


def test_status_partition_of_silver(spark, tables_dir):
    s = batch.silver_transform(spark, tables_dir)
    completed = batch.completed_sales(spark, tables_dir).count()
    excluded = sum(r["excluded_count"] for r in batch.excluded_statuses(spark, tables_dir).collect())
    null_status = s.where(F.col("order_status").isNull()).count()
    assert completed + excluded + null_status == s.count()
    gold_tx = _one(batch.gold_summary(spark, tables_dir).agg(F.sum("total_transactions")))[0]
    assert gold_tx == completed


def test_rollups_sum_to_gold(spark, tables_dir):
    g = _one(batch.gold_summary(spark, tables_dir).agg(
        F.sum("total_net_revenue"), F.sum("total_transactions"), F.sum("total_units_sold")))
    for job in (batch.revenue_by_region, batch.revenue_by_category, batch.revenue_by_date):
        r = _one(job(spark, tables_dir).agg(F.sum("net_revenue"), F.sum("transactions"), F.sum("units_sold")))
        assert tuple(r) == tuple(g)


def test_per_grain_and_total_reconciliation(spark, tables_dir):
    rows = batch.per_grain_reconciliation(spark, tables_dir).collect()
    assert all(r["net_diff"] == 0 and r["silver_transactions"] == r["gold_transactions"] for r in rows)
    rec = {r["source"]: tuple(r[1:]) for r in batch.revenue_reconciliation(spark, tables_dir).collect()}
    assert rec["silver_completed"] == rec["gold_aggregated"]
    assert _one(batch.revenue_diff(spark, tables_dir))["diff"] == 0


def test_audit_counts_agree(spark, tables_dir):
    records = read_table(spark, tables_dir, "sales_transactions")
    per_file = batch.rows_per_source_file(spark, tables_dir)
    assert _one(per_file.agg(F.sum("record_count")))[0] == records.count()
    nulls = _one(batch.gate_null_count(spark, tables_dir))
    invalid = _one(batch.invalid_values(spark, tables_dir))
    flags = batch.invalid_rows(spark, tables_dir)
    for col in ("null_order_id", "null_order_date", "null_net_amount"):
        assert flags.where(F.col(col)).count() == nulls[col]
    for col in ("invalid_quantity", "invalid_unit_price", "invalid_discount", "negative_net_amount"):
        assert flags.where(F.col(col)).count() == invalid[col]
    per_file_flags = _one(batch.invalid_rows_per_file(spark, tables_dir).agg(F.sum("flagged_rows")))[0]
    assert per_file_flags == flags.count()


def test_cast_failures_explain_silver_nulls(spark, tables_dir):
    records = read_table(spark, tables_dir, "sales_transactions")
    s = batch.silver_transform(spark, tables_dir)
    failures = {r[0]: r[1] for r in batch.cast_failures(spark, tables_dir).groupBy("column_name")
                .agg(F.sum("failure_count")).collect()}
    for col in ("order_date", "quantity", "unit_price", "discount_pct"):
        raw_nulls = records.where(F.col(col).isNull()).count()
        assert failures.get(col, 0) == s.where(F.col(col).isNull()).count() - raw_nulls


def test_duplicates_and_transitions(spark, tables_dir):
    records = read_table(spark, tables_dir, "sales_transactions")
    with_id = records.where(F.col("order_id").isNotNull())
    ids = with_id.select("order_id").distinct().count()
    transitions = _one(batch.status_transitions(spark, tables_dir).agg(F.sum("transitions")))[0]
    assert transitions == with_id.count() - ids
    copies = _one(batch.exact_duplicate_records(spark, tables_dir).agg(F.sum(F.col("copies") - 1)))[0]
    assert copies == records.count() - records.select(*records.columns[:11]).distinct().count()
    assert batch.silver_latest_by_order(spark, tables_dir).count() == ids
    latest_completed = batch.silver_latest_by_order(spark, tables_dir).where(F.col("order_status") == "COMPLETED")
    gold_latest_tx = _one(batch.gold_from_latest_orders(spark, tables_dir).agg(F.sum("total_transactions")))[0]
    assert gold_latest_tx == latest_completed.count()


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    records = read_table(spark, tables_dir, "sales_transactions")
    results = []
    for parts in (1, 5, 23):
        g = gold(silver(records_as_bronze(records.repartition(parts))))
        results.append(normalized(g.collect()))
    assert results[0] == results[1] == results[2]
