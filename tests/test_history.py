"""Reports over time and over table versions against their reference SQL, and versions that fail midway."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.plans import history_sql as Q
from salesstrata.plans import trends, versions
from salesstrata.sources.tables import Namespace
from salesstrata.sources.versions import VersionedTables
from tests.conftest import assert_same_bag, duck, normalized

REPORTS = {
    "monthly_sales_trend": (trends.monthly_sales_trend, Q.MONTHLY_SALES_TREND_SQL),
    "customer_cohort_retention": (trends.customer_cohort_retention, Q.CUSTOMER_COHORT_RETENTION_SQL),
    "product_recommendations": (trends.product_recommendations, Q.PRODUCT_RECOMMENDATIONS_SQL),
    "revenue_restatements": (trends.revenue_restatements, Q.REVENUE_RESTATEMENTS_SQL),
    "gold_version_history": (versions.gold_version_history, Q.GOLD_VERSION_HISTORY_SQL),
    "environment_rollback": (versions.environment_rollback, Q.ENVIRONMENT_ROLLBACK_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    job, sql = REPORTS[name]
    assert_same_bag(job(spark, tables), duck(tables), sql)


def test_a_missing_month_is_not_bridged(spark):
    rows = [("North", "2023-01-05", 10), ("North", "2023-03-01", 30), ("North", "2023-03-31", 5), ("North", "2024-01-01", 7), (None, "2023-02-01", 1)]
    gold = spark.createDataFrame(rows, "region string, day string, net int").select(
        "region", F.to_date("day").alias("order_date"), F.col("net").cast("decimal(37,2)").alias("total_net_revenue")
    )
    found = {(r["region"], str(r["month"])): r for r in trends.monthly_trend(gold).collect()}
    march, january = found["North", "2023-03-01"], found["North", "2024-01-01"]
    assert (march["previous_month_net"], march["change_pct"], march["year_to_date_net"]) == (None, None, 45)
    assert (january["previous_month_net"], january["previous_year_net"], january["year_to_date_net"]) == (None, 10, 7)


@pytest.fixture
def store(spark):
    ns = Namespace("versions", uuid.uuid4().hex)
    ns.create(spark)
    return VersionedTables(spark, ns)


def add(store, value, keep=None, fail=False):
    def second(stored):
        if fail:
            raise OSError("the cluster went away")
        return stored("a").select((F.col("x") + 1).alias("y"))

    files = store.spark.createDataFrame([(f"{value}.csv",)], "file_name string").withColumn("delivered_at", F.current_timestamp())
    return store.add({"a": lambda _: store.spark.range(value).select(F.lit(value).alias("x")), "b": second}, files, F.current_timestamp(), keep)


def shown(store):
    return [store.spark.table(store.ns.table(store.spark, name)).first()[0] for name in ("a", "b")]


def test_tables_switch_together(store):
    assert [add(store, 5), add(store, 6)] == [1, 2]
    with pytest.raises(OSError):
        add(store, 7, fail=True)  # the first table is written, the second is not
    assert shown(store) == [6, 7] and list(store.builds()) == [1, 2]
    assert versions.roll_back(store)
    assert shown(store) == [5, 6] and list(store.builds()) == [1, 2]
    with pytest.warns(UserWarning, match="no rollback"):
        assert not versions.roll_back(store)
    assert shown(store) == [5, 6]
    assert add(store, 8) == 3 and shown(store) == [8, 9]  # the version rolled back from keeps its number


def test_old_versions_go_after_the_new_one(store):
    for value in (5, 6, 7):
        add(store, value, keep=2)
    assert list(store.builds()) == [2, 3]
    sizes = {store.read("a", build).count() for build in store.builds().values()}
    assert sizes == {6, 7}
    assert store.spark.table(store.ns.table(store.spark, "a__builds")).select("build").distinct().count() == 2
    assert [r["file_name"] for r in store.inputs(store.builds()[3]).collect()] == ["7.csv"]


def test_every_listed_version_can_be_read(spark, small_dir):
    store = versions.replay_refreshes(spark, small_dir, "prd")
    for row in store.stored().collect():
        assert store.read(row["table_name"], row["build"]).count() == row["row_count"]
        assert store.inputs(row["build"]).count() == row["input_files"]
    assert normalized(spark.table(store.ns.table(spark, S.GOLD_TABLE)).collect()) == normalized(store.read(S.GOLD_TABLE, store.current()).collect())


def test_versions_are_stored_in_small_files(store):
    add(store, 5)
    stored = [path for name in ("a", "b") for path in store.read(name, store.current()).inputFiles()]
    assert stored and all(path.endswith(".zstd.parquet") for path in stored)


def test_product_pairs_are_counted_after_the_last_join(spark, small_dir):
    plan = trends.product_recommendations(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counted = next(i for i, line in enumerate(plan) if "Aggregate [product_name" in line and "other_product" in line)
    assert not any("Join " in line for line in plan[:counted]) and any("Join " in line for line in plan[counted:])
