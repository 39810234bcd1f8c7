"""Reports that follow revenue and customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import by_status, gold, silver
from salesstrata.sources import records as R

MONEY = "decimal(38,2)"


def _silver(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return silver(R.records_as_bronze(R.read_table(spark, tables_dir, R.RECORDS), keep=keep), keep)


def month_number(date: Column | str) -> Column:
    """Calendar months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date)


def monthly_trend(gold_df: DataFrame) -> DataFrame:
    """Net revenue of each region and month beside the month before, the year before and the year to date.

    A month without sales has no row and is NULL in the rows that refer to it; it is never replaced by an
    older one. Rows without a date take no part.
    """
    months = (
        gold_df.where(F.col("order_date").isNotNull())
        .groupBy("region", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_net_revenue").cast(MONEY).alias("net_revenue"))
    )
    region = Window.partitionBy("region").orderBy(month_number("month"))
    this_year = Window.partitionBy("region", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    before, net = F.col("previous_month_net"), F.col("net_revenue")
    # A range of exactly one month holds that month's row or nothing.
    rows = months.withColumns(
        {
            "previous_month_net": F.max("net_revenue").over(region.rangeBetween(-1, -1)),
            "previous_year_net": F.max("net_revenue").over(region.rangeBetween(-12, -12)),
            "year_to_date_net": F.sum("net_revenue").over(this_year).cast(MONEY),
        }
    )
    change = F.when(before != 0, 100 * (net.cast("double") - before.cast("double")) / before.cast("double"))
    return rows.select("region", "month", "net_revenue", "previous_month_net", "previous_year_net", change.alias("change_pct"), "year_to_date_net")


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net revenue per region against the month before, the same month last year and the year to date."""
    return monthly_trend(gold(_silver(spark, tables_dir)))


def cohort_retention(silver_df: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and what they spend.

    Sales are summed per customer and month first, so a customer with many sales is a few rows from then on.
    """
    sales = by_status(silver_df).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = sales.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_amount").alias("net"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (month_number("month") - month_number("cohort_month")).cast("int")
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("net").cast(MONEY).alias("net_revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "net_revenue")


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention and revenue of customers by the month of their first completed sale."""
    return cohort_retention(_silver(spark, tables_dir))


def first_versions(files: DataFrame, runs: DataFrame) -> DataFrame:
    """(file_name, env_name, version): the first version of an environment's tables that holds each file.

    A refresh adds a version once its environment has received any file. Files that landed after the last
    refresh are in none.
    """
    arrived = files.select("file_name", F.col("environment").alias("env_name"), "delivered_at")
    opened = arrived.groupBy("env_name").agg(F.min("delivered_at").alias("opened"))
    number = F.row_number().over(Window.partitionBy("env_name").orderBy("started_at"))
    versions = runs.join(opened, "env_name").where("started_at >= opened").withColumn("version", number).drop("opened")
    later = arrived.join(versions, "env_name").where("started_at >= delivered_at")
    return later.groupBy("file_name", "env_name").agg(F.min("version").alias("version"))


def restatements(silver_df: DataFrame, held: DataFrame) -> DataFrame:
    """Daily revenue that a version changed after the version before it had published the day.

    silver_df: silver rows with `source_file`; held: as `first_versions` gives it. Each sale is counted in the
    first version that holds it, and running totals per day give every later version.
    """
    sales = by_status(silver_df).join(broadcast_if_small(held), F.col("source_file") == F.col("file_name"))
    added = sales.groupBy("env_name", "order_date", "version").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("net"), F.count("*").alias("transactions_added")
    )
    day = Window.partitionBy("env_name", "order_date").orderBy("version")
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    totals = added.withColumns(
        {
            "previous_net": F.sum("net").over(before).cast(MONEY),
            "previous_transactions": F.sum("transactions_added").over(before),
        }
    ).where("previous_transactions IS NOT NULL")
    return totals.select(
        "env_name", "version", "order_date", "previous_net",
        (F.col("previous_net") + F.col("net")).cast(MONEY).alias("net_revenue"),
        "previous_transactions",
        (F.col("previous_transactions") + F.col("transactions_added")).alias("transactions"),
    )


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each logged refresh changed daily revenue that the refresh before it had already published."""
    held = first_versions(R.read_table(spark, tables_dir, R.FILES), R.read_table(spark, tables_dir, R.RUNS))
    return restatements(_silver(spark, tables_dir, keep=("source_file",)), held)


#: Customer id that all walk-in sales share.
WALK_IN = "C000000000"


def shared_buyers(silver_df: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the `k` products that most of its buyers also bought.

    Similarity is the share of the buyers of either product who bought both. Ties go to the smaller name. A
    customer counts once for a product, so pairs grow with the products that one customer bought, not with sales.
    """
    sales = by_status(silver_df).where((F.col("customer_id") != WALK_IN) & F.col("product_name").isNotNull())
    bought = sales.select("customer_id", "product_name").distinct()
    # There are far more pairs than purchases: each purchase brings its product's buyers along, so no pair is joined to them.
    bought = bought.join(bought.groupBy("product_name").agg(F.count("*").alias("buyers")), "product_name")
    others = bought.select("customer_id", F.col("product_name").alias("other_product"), F.col("buyers").alias("other_buyers"))
    pairs = bought.join(others, "customer_id").where("product_name < other_product").groupBy("product_name", "other_product")
    pairs = pairs.agg(F.count("*").alias("shared_buyers"), F.max(F.col("buyers") + F.col("other_buyers")).alias("both"))
    similarity = F.col("shared_buyers") / (F.col("both") - F.col("shared_buyers"))
    pairs = pairs.select("product_name", "other_product", "shared_buyers", similarity.alias("similarity"))
    pairs = pairs.unionByName(pairs.select(F.col("other_product").alias("product_name"), F.col("product_name").alias("other_product"), "shared_buyers", "similarity"))
    best = Window.partitionBy("product_name").orderBy(F.desc("similarity"), "other_product")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("product_name", "rank", "other_product", "shared_buyers", "similarity")


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the other products that most of its buyers share, to offer them together."""
    return shared_buyers(_silver(spark, tables_dir))
