"""Physical plans: what must hold at any scale, checked with explain()."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from salesstrata.operators.layers import by_status, gold, silver
from salesstrata.plans import batch
from salesstrata.sources.records import records_as_bronze


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, tables_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("stored")
    bronze = records_as_bronze(spark.read.parquet(f"{tables_dir}/sales_transactions.parquet"))
    bronze.write.parquet(str(root / "bronze"))
    silver(spark.read.parquet(str(root / "bronze"))).write.parquet(str(root / "silver"))
    return {k: spark.read.parquet(str(root / k)) for k in ("bronze", "silver")}


def test_silver_is_one_stage_without_python(stored):
    p = plan(silver(stored["bronze"]))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p
    assert set(re.findall(r"\[codegen id : (\d+)\]", p)) == {"1"}


def test_gold_shuffles_once_after_partial_aggregation(stored):
    p = plan(gold(stored["silver"]))
    assert len(re.findall(r"hashpartitioning\(", p)) == 1
    assert re.search(r"hashpartitioning\(order_date#\d+, region#\d+, category#\d+", p)
    assert "partial_sum" in p and "partial_count" in p
    assert "Python" not in p


def test_gold_scan_reads_only_needed_columns_and_pushes_status(stored):
    p = plan(gold(stored["silver"]))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    cols = sorted(re.findall(r"(\w+):", schema))
    assert cols == sorted(["order_date", "region", "category", "quantity", "gross_amount", "net_amount", "order_status"])
    assert "EqualTo(order_status,COMPLETED)" in p


def test_completed_sales_filter_reaches_the_scan(stored):
    assert "EqualTo(order_status,COMPLETED)" in plan(by_status(stored["silver"]))


def test_reports_prune_columns(spark, tables_dir):
    p = plan(batch.bronze_status_distribution(spark, tables_dir))
    assert re.search(r"ReadSchema: struct<order_status:string>", p)


def test_status_transitions_split_hot_orders(spark, tables_dir):
    p = plan(batch.status_transitions(spark, tables_dir))
    assert re.search(r"rangepartitioning\(group_key#\d+", p)
    assert not re.search(r"hashpartitioning\((order_id|group_key)#", p)
    assert "BroadcastHashJoin" in p  # per-file delivery times, counted before broadcast


def test_gate_scans_each_layer_once(stored, spark):
    from salesstrata.operators.gate import check_layers

    s = stored["silver"]
    p = plan(check_layers(stored["bronze"], s, gold(s)))
    tree = p.split("\n\n")[0]
    scans = re.findall(r"Scan parquet", tree)
    assert len(scans) == 3  # bronze count, silver metrics in one pass, silver again for gold
