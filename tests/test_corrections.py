"""Order history and withdrawn deliveries against their reference SQL, and what repeated or late files change."""

from __future__ import annotations

import glob
import uuid

import pytest
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.audit import exact_duplicate_records, latest_by_order
from salesstrata.operators.history import order_states, state_runs
from salesstrata.operators.repair import changed, repaired_silver
from salesstrata.plans import batch_sql, corrections, history_sql, pipeline
from salesstrata.plans.batch import silver_delivered
from salesstrata.plans.incremental import merge_order_history
from salesstrata.sources.buckets import BucketedTable
from salesstrata.sources.records import read_table as read_records
from salesstrata.sources.records import records_as_bronze
from salesstrata.sources.tables import Namespace, read_table
from tests import golden
from tests.conftest import assert_same_bag, duck, normalized

REPORTS = {
    "order_history": (corrections.order_history, history_sql.ORDER_HISTORY_SQL),
    "latest_orders": (corrections.latest_orders, batch_sql.SILVER_LATEST_BY_ORDER_SQL),
    "quarantined_rows": (corrections.quarantined_rows, batch_sql.INVALID_ROWS_SQL),
    "backfilled_range": (corrections.backfilled_range, batch_sql.GOLD_BACKFILL_RANGE_SQL),
    "delivery_withdrawal": (corrections.delivery_withdrawal, history_sql.DELIVERY_WITHDRAWAL_SQL),
}


def test_repaired_sales_match_reference_sql(spark, tables_dir):
    assert_same_bag(corrections.sales_repair(spark, tables_dir), duck(tables_dir), history_sql.SALES_REPAIR_SQL)


def test_notations(spark):
    # Made up for the test: the first sale can be read after a change of notation, the second can't.
    fields = "order_id, order_date, quantity, unit_price, discount_pct, category, order_status"
    sales = [("A1", "04/30/2024", "1,200.0", "$1,234.50", "\u00a05% ", "\u00a0bOOks ", "completed"), ("A2", "30/04/2024", "1.5", "$$5", "5%%", "Toys", "Completed")]
    given = spark.createDataFrame(sales, fields.replace(",", " string,") + " string")
    missing = {c: F.lit(None).cast("string") for c in (*S.RECORD_FIELDS, "source_file") if c not in given.columns}
    domains = spark.createDataFrame([("category", 2, "BOOKS"), ("category", 1, "Books")], "column_name string, ordinal int, allowed_value string")
    rows = repaired_silver(records_as_bronze(given.withColumns(missing)), domains).withColumn("changed", changed()).collect()
    found = {r["order_id"]: [str(r[c]) for c in ("order_date", "quantity", "unit_price", "discount_pct", "category", "net_amount", "changed")] for r in rows}
    assert found["A1"] == ["2024-04-30", "1200", "1234.50", "5.00", "Books", "1407330.00", "True"]
    assert found["A2"] == ["None", "None", "None", "None", "Toys", "None", "False"]


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    job, sql = REPORTS[name]
    assert_same_bag(job(spark, tables), duck(tables), sql, drop=("_ingested_at",))


def test_history_does_not_depend_on_chunks(spark, small_dir):
    rows = silver_delivered(spark, small_dir)
    one = rows.withColumn("order_id", F.lit("the same order"))  # all records in one order, cut into many chunks
    assert normalized(order_states(state_runs(one, stretch_lines=3)).collect()) == normalized(order_states(state_runs(one)).collect())


def test_late_and_repeated_files(spark, small_dir):
    ns = Namespace("orders", uuid.uuid4().hex[:8])
    ns.create(spark)
    rows = silver_delivered(spark, small_dir).cache()
    files = [r[0] for r in rows.select("source_file").distinct().orderBy(F.desc("source_file")).collect()]
    late, rest = F.col("source_file") == files[0], F.col("source_file") != files[0]
    merge_order_history(spark, ns, rows.where(rest), buckets=16)
    merge_order_history(spark, ns, rows.where(late), buckets=16)
    whole = normalized(merge_order_history(spark, ns, rows.where(late), buckets=16).collect())
    assert whole == normalized(order_states(state_runs(rows)).collect())


def test_a_change_leaves_other_buckets_alone(spark):
    ns = Namespace("buckets", uuid.uuid4().hex[:8])
    ns.create(spark)
    table = BucketedTable(spark, ns, "t", "k", buckets=8)
    first = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.replace(first, table.touched_by(first))
    change = first.where("k = 7").withColumn("v", F.lit("new"))
    again = BucketedTable(spark, ns, "t", "k")
    touched = again.touched_by(change)
    before = set(spark.table(again.view).inputFiles())
    again.replace(again.read(touched, like=first).where("k != 7").unionByName(change), touched)
    after = spark.table(again.view)
    assert len(touched) == 1 and again.buckets == 8
    assert len(set(after.inputFiles()) & before) == len(before) - 1 == 7
    assert {r["k"]: r["v"] for r in after.collect()} == {k: "new" if k == 7 else "old" for k in range(100)}


def test_withdrawn_files_stay_away(spark, tmp_path):
    landing, ns = str(tmp_path / "landing"), Namespace("withdrawn", uuid.uuid4().hex[:8])
    golden.write_csv(landing, "good.csv")
    golden.write_csv(landing, "bad.csv", lines=golden.LINES[:3])
    pipeline.refresh_environment(spark, landing, ns, pipeline.Comments())
    names = spark.createDataFrame([("bad.csv",), ("unknown.csv",)], "file_name string")
    gold = normalized(corrections.withdraw_files(spark, ns, names).collect())
    assert normalized(corrections.withdraw_files(spark, ns, names).collect()) == gold
    assert len(glob.glob(f"{landing}/*.csv")) == 2
    pipeline.refresh_environment(spark, landing, ns, pipeline.Comments())
    assert read_table(spark, ns, S.BRONZE_TABLE).count() == len(golden.LINES)
    assert normalized(read_table(spark, ns, S.GOLD_TABLE).collect()) == gold


def shuffles(df):
    """Exchanges in the plan of `df`."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_order_states_shuffle_records_once(spark, small_dir):
    table = BucketedTable(spark, corrections.new_namespace(spark, "orders"), "t", "order_id")
    rows = silver_delivered(spark, small_dir).where("order_id IS NOT NULL")
    dealt = table.placed(rows)
    once = shuffles(dealt)
    states = order_states(state_runs(dealt, by=["bucket"]), by=["bucket"])
    assert shuffles(states) == once
    assert normalized(states.drop("bucket").collect()) == normalized(order_states(state_runs(rows)).collect())


def test_latest_orders_shuffle_records_once(spark, small_dir):
    table = BucketedTable(spark, corrections.new_namespace(spark, "orders"), "t", "order_id")
    rows = silver_delivered(spark, small_dir).drop(S.INGESTED_AT)
    dealt = table.placed(rows)
    latest = latest_by_order(dealt, by=["bucket"])
    assert shuffles(latest) == shuffles(dealt)
    assert normalized(latest.drop("bucket").collect()) == normalized(latest_by_order(rows).collect())


def test_duplicate_records_shuffle_texts_once(spark, small_dir):
    records = read_records(spark, small_dir, "sales_transactions")
    assert shuffles(exact_duplicate_records(records)) == shuffles(records.repartition("order_id"))
