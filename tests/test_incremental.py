"""Incremental gold maintenance and latest-record merges equal full recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators import audit
from salesstrata.operators.incremental import backfill_range, refresh_touched_groups
from salesstrata.operators.layers import gold, silver
from salesstrata.plans import batch
from salesstrata.plans import incremental as I
from salesstrata.sources.records import read_table, records_as_bronze
from salesstrata.sources.tables import Namespace, read_table as read_layer, replace_table
from tests.conftest import normalized


def _silver(spark, tables_dir):
    return silver(records_as_bronze(read_table(spark, tables_dir, "sales_transactions")))


def test_merge_each_file_equals_full_gold(spark, small_dir):
    recs = read_table(spark, small_dir, "sales_transactions")
    files = sorted(r[0] for r in recs.select("source_file").distinct().collect())
    stored = spark.createDataFrame([], S.GOLD_SCHEMA)
    seen = None
    for name in files:
        new = silver(records_as_bronze(recs.where(F.col("source_file") == name)))
        seen = new if seen is None else seen.unionByName(new)
        stored = refresh_touched_groups(stored, seen, new)
        stored = spark.createDataFrame(stored.collect(), S.GOLD_SCHEMA)
    # merging the last file again changes nothing
    again = refresh_touched_groups(stored, seen, new)
    full = gold(_silver(spark, small_dir))
    assert normalized(stored.collect()) == normalized(full.collect()) == normalized(again.collect())


def test_merge_into_stored_tables(spark, small_dir, tmp_path):
    ns = Namespace("inc", "m" + uuid.uuid4().hex[:8])
    ns.create(spark, str(tmp_path / "wh"))
    recs = read_table(spark, small_dir, "sales_transactions")
    first = sorted(r[0] for r in recs.select("source_file").distinct().collect())[:2]
    old = records_as_bronze(recs.where(F.col("source_file").isin(first)))
    new = records_as_bronze(recs.where(~F.col("source_file").isin(first)))
    replace_table(spark, old.select(*S.BRONZE_SCHEMA.fieldNames()), ns, S.BRONZE_TABLE)
    replace_table(spark, silver(old), ns, S.SILVER_TABLE)
    replace_table(spark, gold(silver(old)), ns, S.GOLD_TABLE)
    I.merge_new_records(spark, ns, new, "day=1,rest")
    merged = I.merge_new_records(spark, ns, new, "day=1,rest")  # the same delivery again
    assert read_layer(spark, ns, S.BRONZE_TABLE).count() == recs.count()
    assert read_layer(spark, ns, S.SILVER_TABLE).count() == recs.count()
    assert normalized(merged.collect()) == normalized(gold(_silver(spark, small_dir)).collect())


def test_backfill_range_leaves_other_dates(spark, small_dir):
    s = _silver(spark, small_dir)
    full = gold(s)
    stale = full.withColumn("total_transactions", F.col("total_transactions") + 100)
    rebuilt = backfill_range(stale, s, "2024-01-01", "2024-06-30")
    in_range = F.col("order_date").between(F.lit("2024-01-01").cast("date"), F.lit("2024-06-30").cast("date"))
    assert normalized(rebuilt.where(in_range).collect()) == normalized(full.where(in_range).collect())
    outside = ~F.coalesce(in_range, F.lit(False))
    assert normalized(rebuilt.where(outside).collect()) == normalized(stale.where(outside).collect())


def test_latest_merge_is_order_independent(spark, small_dir):
    delivered = batch.silver_delivered(spark, small_dir)
    files = sorted(r[0] for r in delivered.select("source_file").distinct().collect())
    one_shot = audit.latest_by_order(delivered)
    stored = audit.latest_by_order(delivered.where(F.col("source_file") == files[-1]))
    for name in reversed(files[:-1]):
        stored = audit.merge_latest(stored, delivered.where(F.col("source_file") == name))
    stored = audit.merge_latest(stored, delivered.where(F.col("source_file") == files[0]))
    cols = [c for c in one_shot.columns if c != "_ingested_at"]
    assert normalized(stored.select(*cols).collect()) == normalized(one_shot.select(*cols).collect())
    ids = delivered.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert one_shot.count() == ids


def test_latest_table_merged_per_delivery(spark, small_dir, tmp_path):
    ns = Namespace("inc", "l" + uuid.uuid4().hex[:8])
    ns.create(spark, str(tmp_path / "wh"))
    delivered = batch.silver_delivered(spark, small_dir)
    files = sorted(r[0] for r in delivered.select("source_file").distinct().collect())
    for name in reversed(files):
        I.merge_latest_delivery(spark, ns, delivered.where(F.col("source_file") == name), name)
    stored = I.merge_latest_delivery(spark, ns, delivered.where(F.col("source_file") == files[0]), files[0])
    one_shot = audit.latest_by_order(delivered)
    cols = [c for c in one_shot.columns if c != "_ingested_at"]
    assert normalized(stored.select(*cols).collect()) == normalized(one_shot.select(*cols).collect())
    nulls = read_layer(spark, ns, I.NULL_ORDER_ID_TABLE)
    assert nulls.count() == delivered.where(F.col("order_id").isNull()).count()


def test_state_merge_equals_full_gold(spark, small_dir):
    from salesstrata.operators.incremental import gold_from_state, gold_state, merge_state

    recs = read_table(spark, small_dir, "sales_transactions")
    files = sorted(r[0] for r in recs.select("source_file").distinct().collect())
    state = spark.createDataFrame([], S.GOLD_STATE_SCHEMA)
    for name in files:
        delta = gold_state(silver(records_as_bronze(recs.where(F.col("source_file") == name))))
        state = spark.createDataFrame(merge_state(state, delta).collect(), S.GOLD_STATE_SCHEMA)
    full = gold(_silver(spark, small_dir))
    assert normalized(gold_from_state(state).collect()) == normalized(full.collect())


def test_merge_reads_only_touched_dates_of_partitioned_silver(spark, small_dir, tmp_path):
    import contextlib
    import io

    recs = read_table(spark, small_dir, "sales_transactions")
    silver(records_as_bronze(recs)).write.partitionBy("order_date").parquet(str(tmp_path / "silver"))
    s_all = spark.read.parquet(str(tmp_path / "silver"))
    one_file = sorted(r[0] for r in recs.select("source_file").distinct().collect())[0]
    silver(records_as_bronze(recs.where(F.col("source_file") == one_file))).write.parquet(str(tmp_path / "new"))
    new = spark.read.parquet(str(tmp_path / "new"))
    merged = refresh_touched_groups(gold(s_all), s_all, new)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merged.explain(mode="formatted")
    import re

    assert re.search(r"PartitionFilters: \[\(?order_date#\d+ INSET", out.getvalue())
    assert normalized(merged.collect()) == normalized(gold(s_all).collect())
