"""The safe table replace: reruns replace, failures keep the old version, namespaces stay apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstrata.sources.tables import Namespace, append_segment, describe, read_table, replace_table


@pytest.fixture()
def ns(spark, tmp_path):
    n = Namespace("testcat", "t" + tmp_path.name.replace("-", "_").lower())
    n.create(spark, str(tmp_path / "wh"))
    return n


def test_rerun_replaces_not_appends(spark, ns):
    df = spark.range(5).withColumn("x", F.lit("a"))
    replace_table(spark, df, ns, "layer")
    replace_table(spark, df, ns, "layer")
    assert read_table(spark, ns, "layer").count() == 5


def test_failed_write_keeps_previous(spark, ns):
    replace_table(spark, spark.range(3), ns, "layer")
    bad = spark.range(4).select(F.raise_error(F.lit("stopped mid-write")).cast("long").alias("id"))
    with pytest.raises(Exception):
        replace_table(spark, bad, ns, "layer")
    assert sorted(r["id"] for r in read_table(spark, ns, "layer").collect()) == [0, 1, 2]


def test_namespaces_are_separate(spark, tmp_path):
    a, b = Namespace("cat_a", "s"), Namespace("cat_b", "s")
    a.create(spark, str(tmp_path / "a"))
    b.create(spark, str(tmp_path / "b"))
    replace_table(spark, spark.range(2), a, "layer")
    replace_table(spark, spark.range(7), b, "layer")
    assert read_table(spark, a, "layer").count() == 2 and read_table(spark, b, "layer").count() == 7


def test_comments_are_written(spark, ns):
    replace_table(spark, spark.range(1), ns, "layer", comment="the table", column_comments={"id": "the id"})
    assert describe(spark, ns, "layer") == [(0, None, None, "the table"), (1, "id", "bigint", "the id")]


def test_append_segment_once_per_key(spark, ns):
    replace_table(spark, spark.range(3), ns, "layer")
    first = append_segment(spark, spark.range(10, 12), ns, "layer", "d1")
    assert append_segment(spark, spark.range(10, 12), ns, "layer", "d1") == first
    assert sorted(r["id"] for r in spark.table(first).collect()) == [10, 11]
    assert append_segment(spark, spark.range(20, 21), ns, "layer", "d2") != first
    assert sorted(r["id"] for r in read_table(spark, ns, "layer").collect()) == [0, 1, 2, 10, 11, 20]
