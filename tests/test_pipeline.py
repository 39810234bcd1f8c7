"""Environment refresh: gate outcome, reruns, resume after a stop, isolation of environments."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.gate import GateFailure
from salesstrata.operators.layers import silver
from salesstrata.plans import pipeline as P
from salesstrata.sources.tables import Namespace, read_table
from tests import golden
from tests.conftest import normalized

COMMENTS = P.Comments(
    tables={S.BRONZE_TABLE: "raw", S.SILVER_TABLE: "typed", S.GOLD_TABLE: "summary"},
    columns={S.SILVER_TABLE: {"net_amount": "net in cents"}},
)


@pytest.fixture()
def env(spark, tmp_path):
    landing = str(tmp_path / "landing")
    golden.write_csv(landing)
    ns = Namespace("pipe", "e" + uuid.uuid4().hex[:8])
    return landing, ns, str(tmp_path / "wh")


def _rows(df):
    return normalized(df.drop("_ingested_at").collect())


def test_refresh_writes_layers_and_passes(spark, env):
    landing, ns, wh = env
    report = P.refresh_environment(spark, landing, ns, COMMENTS, wh)
    assert [r["passed"] for r in report.collect()] == [True] * 5
    assert read_table(spark, ns, S.GOLD_TABLE).count() == 4
    first = _rows(read_table(spark, ns, S.SILVER_TABLE))
    P.refresh_environment(spark, landing, ns, COMMENTS, wh)
    assert _rows(read_table(spark, ns, S.SILVER_TABLE)) == first
    dictionary = {(r["table_name"], r["column_name"]): r for r in P.table_dictionary(spark, ns).collect()}
    assert dictionary[(S.SILVER_TABLE, "net_amount")]["comment"] == "net in cents"
    assert dictionary[(S.SILVER_TABLE, "net_amount")]["data_type"] == "decimal(27,2)"
    assert dictionary[(S.GOLD_TABLE, None)]["comment"] == "summary"


def test_failed_gate_raises_after_writes(spark, tmp_path):
    landing = str(tmp_path / "landing")
    golden.write_csv(landing, lines=golden.LINES + ["broken,line"])
    ns = Namespace("pipe", "f" + uuid.uuid4().hex[:8])
    with pytest.raises(GateFailure) as e:
        P.refresh_environment(spark, landing, ns, COMMENTS, str(tmp_path / "wh"))
    assert e.value.check_id == 3 and e.value.failed == [3]
    assert read_table(spark, ns, S.BRONZE_TABLE).count() == 10


@pytest.mark.parametrize("stop", ["before", "after_bronze", "during_silver", "after_silver", "during_gold", "done"])
def test_resume_equals_uninterrupted(spark, env, stop):
    landing, ns, wh = env
    ns.create(spark, wh)
    if stop != "before":
        P.ingest_bronze(spark, landing, ns, COMMENTS, wh)
    if stop == "during_silver":
        part = silver(read_table(spark, ns, S.BRONZE_TABLE)).limit(2)
        part.write.format("parquet").saveAsTable(ns.table(spark, f"{S.SILVER_TABLE}__vstopped"))
    if stop in ("after_silver", "during_gold", "done"):
        P.refresh_environment(spark, landing, ns, COMMENTS, wh)
    resumed = P.refresh_environment(spark, landing, ns, COMMENTS, wh, resume=True)
    again = P.refresh_environment(spark, landing, ns, COMMENTS, wh, resume=True)
    expected_ns = Namespace("pipe", "ref" + uuid.uuid4().hex[:8])
    expected = P.refresh_environment(spark, landing, expected_ns, COMMENTS, wh + "_ref")
    assert resumed.collect() == expected.collect() == again.collect()
    for t in S.LAYER_TABLES:
        assert _rows(read_table(spark, ns, t)) == _rows(read_table(spark, expected_ns, t))


def test_all_environments_are_isolated(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    golden.write_csv(good)
    golden.write_csv(bad, lines=golden.LINES[3:6])  # no completed sale: check 4 fails
    envs = spark.createDataFrame(
        [("dev", "iso_dev", "s1", bad), ("prd", "iso_prd", "s1", good)],
        "env_name string, catalog_name string, schema_name string, landing_path string",
    )
    report = P.refresh_all_environments(
        spark, envs, lambda e: e["landing_path"], COMMENTS, lambda e: str(tmp_path / e["env_name"])
    )
    passed = {(r["env_name"], r["check_id"]): r["passed"] for r in report.collect()}
    assert len(passed) == 10
    assert [passed[("dev", i)] for i in range(1, 6)] == [True, True, True, False, True]
    assert all(passed[("prd", i)] for i in range(1, 6))
    assert read_table(spark, Namespace("iso_prd", "s1"), S.GOLD_TABLE).count() == 4
    assert read_table(spark, Namespace("iso_dev", "s1"), S.BRONZE_TABLE).where(F.col("order_id") == "A4").count() == 1


def test_missing_folder_stops_only_its_own_environment(spark, tmp_path):
    golden.write_csv(str(tmp_path / "good"))
    envs = spark.createDataFrame(
        [("dev", "miss_dev", "s1", "nowhere"), ("prd", "miss_prd", "s1", "good")],
        "env_name string, catalog_name string, schema_name string, landing_path string",
    )
    report = P.refresh_all_environments(
        spark, envs, lambda e: str(tmp_path / e["landing_path"]), COMMENTS, lambda e: str(tmp_path / e["env_name"])
    ).collect()
    assert [(r["check_id"], r["passed"]) for r in report if r["env_name"] == "dev"] == [(0, False)]
    assert all(r["passed"] for r in report if r["env_name"] == "prd")
    assert len(report) == 6


def test_quarantine_beside_silver(spark, tmp_path):
    landing = str(tmp_path / "landing")
    golden.write_csv(landing, lines=golden.LINES + ["broken,line"])
    ns = Namespace("pipe", "q" + uuid.uuid4().hex[:8])
    P.refresh_environment(spark, landing, ns, COMMENTS, str(tmp_path / "wh"), fail=False)
    q = {(r["order_id"], r["null_order_id"], r["invalid_quantity"], r["negative_net_amount"])
         for r in read_table(spark, ns, P.QUARANTINE_TABLE).collect()}
    assert q == {("A9", False, True, True), (None, True, False, False)}
    assert read_table(spark, ns, S.SILVER_TABLE).count() == 10


def test_backfill_on_date_partitioned_silver_prunes(spark, tmp_path):
    import contextlib
    import io

    from salesstrata.plans import incremental as I

    landing = str(tmp_path / "landing")
    golden.write_csv(landing)
    ns = Namespace("pipe", "p" + uuid.uuid4().hex[:8])
    P.refresh_environment(spark, landing, ns, COMMENTS, str(tmp_path / "wh"), silver_partition_by=["order_date"])
    silver_tbl = read_table(spark, ns, S.SILVER_TABLE)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        silver_tbl.where(F.col("order_date").between("2024-01-06", "2024-01-06")).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(order_date" in out.getvalue()
    before = {tuple(r[:3]): r for r in read_table(spark, ns, S.GOLD_TABLE).collect()}
    after = {tuple(r[:3]): r for r in I.backfill_gold(spark, ns, "2024-01-05", "2024-01-05").collect()}
    assert after == before


def test_fingerprint_changes_with_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    golden.write_csv(landing, "a.csv")
    first = P.input_fingerprint(spark, landing)
    assert P.input_fingerprint(spark, landing) == first
    golden.write_csv(landing, "b.csv")
    assert P.input_fingerprint(spark, landing) != first


def test_empty_landing_folder_fails_check_one(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    ns = Namespace("pipe", "z" + uuid.uuid4().hex[:8])
    with pytest.raises(GateFailure) as e:
        P.refresh_environment(spark, str(landing), ns, COMMENTS, str(tmp_path / "wh"))
    assert e.value.check_id == 1 and e.value.failed == [1, 3, 4]
    assert read_table(spark, ns, S.BRONZE_TABLE).count() == 0


def test_resume_keeps_merged_rows(spark, tmp_path):
    from salesstrata.plans import incremental as I

    landing, late = str(tmp_path / "landing"), str(tmp_path / "late")
    golden.write_csv(landing)
    golden.write_csv(late, "late.csv", lines=golden.LINES[:1])
    ns = Namespace("pipe", "k" + uuid.uuid4().hex[:8])
    P.refresh_environment(spark, landing, ns, COMMENTS, str(tmp_path / "wh"))
    rows = read_table(spark, ns, S.SILVER_TABLE).count()
    I.merge_new_records(spark, ns, P.bronze_from_csv(spark, late, P.load_time()), "late.csv")
    assert all(r["passed"] for r in P.gate_report(spark, ns).collect())
    assert all(r["passed"] for r in P.refresh_environment(spark, landing, ns, COMMENTS, resume=True).collect())
    assert read_table(spark, ns, S.SILVER_TABLE).count() == rows + 1


def test_environment_by_name(spark, tmp_path):
    golden.write_csv(str(tmp_path / "in"))
    schema = "n" + uuid.uuid4().hex[:8]
    envs = spark.createDataFrame(
        [("dev", "byname", schema, "/missing"), ("prd", "byname", schema, "/in"), ("twice", "a", "b", "/in"), ("twice", "a", "b", "/in")],
        "env_name string, catalog_name string, schema_name string, landing_path string",
    )
    report = P.refresh_named_environment(spark, "prd", envs, COMMENTS, str(tmp_path), location=str(tmp_path / "wh"))
    assert all(r["passed"] for r in report.collect())
    for name in ("PRD", "", "twice"):
        with pytest.raises(ValueError):
            P.refresh_named_environment(spark, name, envs, COMMENTS, str(tmp_path))
