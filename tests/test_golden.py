"""Layers, reports and the gate on the invented golden delivery."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators import audit, layers, profile, reconcile
from salesstrata.operators.gate import GateFailure, check_layers, enforce
from salesstrata.sources import csv_files as C
from tests import golden


@pytest.fixture()
def bronze(spark, tmp_path):
    golden.write_csv(str(tmp_path / "landing"))
    return C.bronze_from_csv(spark, str(tmp_path / "landing"))


def test_silver_amounts_and_statuses(bronze):
    rows = {r["order_id"]: r for r in layers.silver(bronze).collect()}
    assert set(rows) == set(golden.SILVER)
    for oid, (gross, net, status) in golden.SILVER.items():
        assert (rows[oid]["gross_amount"], rows[oid]["net_amount"], rows[oid]["order_status"]) == (gross, net, status)
    assert rows["A1"]["product_name"] == "Desk Lamp"
    assert rows["A2"]["product_name"] == 'Pan, 12" wide'
    assert rows["A2"]["payment_method"] == "PayPal" and rows["A2"]["region"] == "North"
    assert rows["A5"]["unit_price"] == D("1.01")
    assert rows["A9"]["customer_id"] is None and rows["A7"]["region"] is None


def test_silver_schema(bronze):
    got = [(f.name, f.dataType) for f in layers.silver(bronze).schema.fields]
    assert got == [(f.name, f.dataType) for f in S.SILVER_SCHEMA.fields]


def test_gold_rows(bronze):
    g = layers.gold(layers.silver(bronze))
    assert [(f.name, f.dataType) for f in g.schema.fields] == [(f.name, f.dataType) for f in S.GOLD_SCHEMA.fields]
    got = {tuple(r[:3]): tuple(r[3:]) for r in g.collect()}
    assert got == golden.GOLD


def test_reports(bronze):
    s = layers.silver(bronze)
    g = layers.gold(s)
    counts = {r["layer"]: r["row_count"] for r in profile.layer_counts({"bronze": bronze, "silver": s, "gold": g}).collect()}
    assert counts == {"bronze": 9, "silver": 9, "gold": 4}
    excl = {r["order_status"]: r["excluded_count"] for r in reconcile.excluded_statuses(s).collect()}
    assert excl == {"CANCELLED": 1, "RETURNED": 1, "PENDING": 1}
    card = profile.cardinality(g, S.GRAIN).collect()[0]
    assert tuple(card) == (4, 2, 2, 3)
    by_region = [tuple(r) for r in reconcile.revenue_by(g, "region").collect()]
    assert by_region == [("South", D("37.50"), 1, 3), ("North", D("33.01"), 3, 2), (None, D("12.50"), 1, 1)]
    by_cat = [tuple(r) for r in reconcile.revenue_by(g, "category").collect()]
    assert by_cat == [("Books", D("50.00"), 2, 4), ("Home & Kitchen", D("36.11"), 2, 3), ("Electronics", D("-3.10"), 1, -1)]
    rec = {r["source"]: tuple(r[1:]) for r in reconcile.reconcile(s, g).collect()}
    assert rec["silver_completed"] == rec["gold_aggregated"] == (D("83.01"), D("87.13"), 5)
    nulls = profile.null_profile(s, ["order_id", "order_date", "customer_id", "quantity"]).collect()[0]
    assert tuple(nulls) == (0, 0, 1, 0)
    flags = audit.invalid_flags()
    inv = profile.violation_counts(
        s, {n: flags[n] for n in ["invalid_quantity", "invalid_unit_price", "invalid_discount", "negative_net_amount"]}
    ).collect()[0]
    assert tuple(inv) == (1, 0, 0, 1)


def test_gate_passes(bronze):
    s = layers.silver(bronze)
    rows = enforce(check_layers(bronze, s, layers.gold(s)))
    assert [r["passed"] for r in rows] == [True] * 5


def _failed(bronze, silver, gold):
    rows = check_layers(bronze, silver, gold).orderBy("check_id").collect()
    return [r["check_id"] for r in rows if not r["passed"]], rows


def test_gate_header_only(spark, tmp_path):
    golden.write_csv(str(tmp_path / "l"), lines=[])
    b = C.bronze_from_csv(spark, str(tmp_path / "l"))
    s = layers.silver(b)
    failed, rows = _failed(b, s, layers.gold(s))
    assert failed == [1, 3, 4]
    assert rows[2]["observed"] is None  # NULL metric on empty silver fails
    with pytest.raises(GateFailure) as e:
        enforce(check_layers(b, s, layers.gold(s)))
    assert e.value.check_id == 1


def test_gate_silver_row_missing(bronze):
    s = layers.silver(bronze)
    s2 = s.where(F.col("order_id") != "A4")
    assert _failed(bronze, s2, layers.gold(s))[0] == [2]


@pytest.mark.parametrize(
    "change,nulls",
    [
        ({"A1": "A1,2024-01-05,C1,Lamp,Home & Kitchen,2,19.99,,Cash,North,Completed"}, 1),
        ({"A4": ",,C3,Racket,Sports,1,80.00,30,Debit Card,East,Cancelled"}, 2),
        ({"A1": "A1,2024-01-05,C1,Lamp,Home & Kitchen,two,19.99,10,Cash,North,Completed"}, 1),
    ],
)
def test_gate_null_cells(spark, tmp_path, change, nulls):
    lines = [change.get(line.split(",", 1)[0], line) for line in golden.LINES]
    golden.write_csv(str(tmp_path / "l"), lines=lines)
    b = C.bronze_from_csv(spark, str(tmp_path / "l"))
    s = layers.silver(b)
    failed, rows = _failed(b, s, layers.gold(s))
    assert failed == [3]
    assert rows[2]["observed"] == nulls


def test_gate_no_completed_sale(spark, tmp_path):
    golden.write_csv(str(tmp_path / "l"), lines=golden.LINES[3:6])
    b = C.bronze_from_csv(spark, str(tmp_path / "l"))
    s = layers.silver(b)
    assert _failed(b, s, layers.gold(s))[0] == [4]


def test_gate_revenue_difference(bronze):
    s = layers.silver(bronze)
    g = layers.gold(s)
    first = g.orderBy(*S.GRAIN).limit(1)
    bumped = g.exceptAll(first).unionByName(
        first.withColumn("total_net_revenue", (F.col("total_net_revenue") + F.lit(D("0.01"))).cast("decimal(37,2)"))
    )
    failed, rows = _failed(bronze, s, bumped)
    assert failed == [5] and rows[4]["observed"] == D("0.01")


def test_malformed_lines_are_rescued(spark, tmp_path):
    bad = ["A10,2024-01-07,C8,Lamp", 'A11,2024-01-07,C8,"Lamp, big,Books,1,2.00,0,Cash,North,Completed',
           "A12;2024-01-07;C8;Lamp;Books;1;2.00;0;Cash;North;Completed", golden.LINES[0] + ",junk"]
    golden.write_csv(str(tmp_path / "l"), lines=golden.LINES + bad)
    raw = C.read_raw_csv(spark, str(tmp_path / "l"))
    assert sorted(r["raw_line"] for r in C.rescued_lines(raw).collect()) == sorted(bad)
    assert C.raw_records(raw).count() == 9
    b = C.bronze_from_raw(raw)
    rescued = b.where(F.col("_rescued_data").isNotNull()).collect()
    assert len(rescued) == 4
    assert all(all(r[c] is None for c in S.RECORD_FIELDS) for r in rescued)
    s = layers.silver(b)
    failed, rows = _failed(b, s, layers.gold(s))
    assert failed == [3] and rows[2]["observed"] == 12


def test_header_order_and_extra_columns(spark, tmp_path):
    folder = str(tmp_path / "l")
    golden.write_csv(folder, "a.csv")
    names = golden.HEADER.split(",")
    reordered = [names[i] for i in [10, 0, 1, 2, 3, 4, 5, 6, 7, 9, 8]]
    lines = []
    for line in ["A20,2024-02-01,C9,Mug,Home & Kitchen,1,5.00,0,Cash,West,Completed"]:
        f = line.split(",")
        lines.append(",".join(f[i] for i in [10, 0, 1, 2, 3, 4, 5, 6, 7, 9, 8]))
    golden.write_csv(folder, "b.csv", lines=lines, header=",".join(reordered))
    golden.write_csv(folder, "c.csv", lines=[golden.LINES[2] + ",SPRING", golden.LINES[3] + ","],
                     header=golden.HEADER + ",promo_code")
    b = C.bronze_from_csv(spark, folder)
    rows = {r["order_id"]: r for r in b.collect() if r["order_id"] in ("A20", "A3", "A4")}
    assert rows["A20"]["region"] == "West" and rows["A20"]["payment_method"] == "Cash"
    assert rows["A20"]["order_status"] == "Completed" and rows["A20"]["_rescued_data"] is None
    extra = {r["order_id"]: r["_rescued_data"] for r in b.collect() if r["_source_file_path"].endswith("c.csv")}
    assert extra == {"A3": '{"promo_code":"SPRING"}', "A4": '{"promo_code":null}'}
    assert all(p.endswith(("/a.csv", "/b.csv", "/c.csv")) for p in [r["_source_file_path"] for r in b.collect()])
    assert b.select("_ingested_at").distinct().count() == 1


def test_quoted_empty_is_not_null(spark, tmp_path):
    golden.write_csv(str(tmp_path / "l"), lines=['A30,2024-01-05,C1,"",Books,1,1.00,0,Cash,"",Completed'])
    r = C.read_raw_csv(spark, str(tmp_path / "l")).collect()[0]
    assert r["product_name"] == "" and r["region"] == ""


def test_header_methods_agree(spark, tmp_path):
    folder = str(tmp_path / "l")
    golden.write_csv(folder, "a.csv")
    golden.write_csv(folder, "c.csv", lines=[golden.LINES[2] + ",X"], header=golden.HEADER + ",promo_code")
    peek = {(r["path"], r["header_line"]) for r in C.file_headers(spark, folder, "peek").collect()}
    scan = {(r["path"], r["header_line"]) for r in C.file_headers(spark, folder, "scan").collect()}
    assert peek == scan and len(peek) == 2


@pytest.mark.parametrize("method", ["peek", "scan"])
def test_file_names_with_special_characters(spark, tmp_path, method):
    folder = str(tmp_path / "l")
    name = "sales 2024+#1 ä.csv"
    golden.write_csv(folder, name)
    b = C.bronze_from_csv(spark, folder, header_method=method)
    paths = {r["_source_file_path"] for r in b.collect()}
    assert len(paths) == 1 and paths.pop().endswith("/" + name)
    assert b.count() == 9


def test_empty_file_adds_no_rows(spark, tmp_path):
    folder = tmp_path / "l"
    golden.write_csv(str(folder))
    (folder / "empty.csv").write_bytes(b"")
    assert C.bronze_from_csv(spark, str(folder)).count() == 9


def test_load_time_is_the_instant_of_the_load(spark, tmp_path):
    import datetime as dt

    golden.write_csv(str(tmp_path / "l"))
    at = dt.datetime(2024, 5, 1, 12, 30, tzinfo=dt.timezone.utc)
    got = C.bronze_from_csv(spark, str(tmp_path / "l"), ingested_at=at).select(
        F.unix_seconds("_ingested_at")).distinct().collect()
    assert [r[0] for r in got] == [int(at.timestamp())]


@pytest.mark.parametrize("method", ["peek", "scan"])
def test_crlf_line_endings(spark, tmp_path, method):
    folder = tmp_path / "l"
    folder.mkdir()
    with open(folder / "win.csv", "w", newline="") as fh:
        fh.write("\r\n".join([golden.HEADER, *golden.LINES, "bad,line"]) + "\r\n")
    rows = C.bronze_from_csv(spark, str(folder), header_method=method).collect()
    assert len(rows) == 10
    assert not any(r["order_status"] and r["order_status"].endswith("\r") for r in rows)
    assert [r["_rescued_data"] for r in rows if r["_rescued_data"]] == ["bad,line"]


@pytest.mark.parametrize("method", ["peek", "scan"])
def test_byte_order_mark_is_not_part_of_the_first_name(spark, tmp_path, method):
    folder = tmp_path / "l"
    folder.mkdir()
    with open(folder / "bom.csv", "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("\n".join([golden.HEADER, *golden.LINES]) + "\n")
    rows = C.bronze_from_csv(spark, str(folder), header_method=method).collect()
    assert sorted(r["order_id"] for r in rows) == [f"A{i}" for i in range(1, 10)]
    assert all(r["_rescued_data"] is None for r in rows)


def test_quoted_header_names_bind(spark, tmp_path):
    folder = str(tmp_path / "l")
    quoted = ",".join(f'"{n}"' for n in golden.HEADER.split(","))
    golden.write_csv(folder, "q.csv", header=quoted)
    rows = C.bronze_from_csv(spark, folder).collect()
    assert sorted(r["order_id"] for r in rows) == [f"A{i}" for i in range(1, 10)]
    assert C.header_names('"a", b ,"c,d"') == ["a", "b", "c,d"]


def test_only_encoded_paths_are_decoded(spark):
    paths = {"file:/in/a.csv": "file:/in/a.csv", "file:/in/a+b.csv": "file:/in/a+b.csv", "file:/in/a%20b+c.csv": "file:/in/a b+c.csv", "file:/in/100%": "file:/in/100%"}
    rows = spark.createDataFrame([(p,) for p in paths], "raw string").select("raw", C.file_path("raw").alias("path"))
    assert {r["raw"]: r["path"] for r in rows.collect()} == paths
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN contains(raw" in plan.replace("Contains", "contains")


def test_small_files_share_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    folder = str(tmp_path / "l")
    for i in range(most + 5):
        golden.write_csv(folder, f"{i}.csv", lines=golden.LINES[:2])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # one small file to a task
    try:
        raw = C.read_raw_csv(spark, folder)
        assert C.list_csv_files(spark, folder).rdd.getNumPartitions() <= most
        assert raw.rdd.getNumPartitions() <= most
        assert raw.count() == 2 * (most + 5)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
