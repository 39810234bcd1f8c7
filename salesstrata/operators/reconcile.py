"""Reports over gold and reconciliations of gold against completed silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.functions.money import gross_amount
from salesstrata.operators.layers import by_status
from salesstrata.operators.profile import order_by_measure, value_counts

MONEY = "decimal(38,2)"


def revenue_by(gold_df: DataFrame, dim: str) -> DataFrame:
    """Roll gold up to one dimension, highest net revenue first."""
    rolled = gold_df.groupBy(dim).agg(
        F.sum("total_net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum("total_transactions").alias("transactions"),
        F.sum("total_units_sold").alias("units_sold"),
    )
    return order_by_measure(rolled, "net_revenue")


def revenue_by_date(gold_df: DataFrame) -> DataFrame:
    """Daily totals across regions and categories, by date ascending, NULL last."""
    return (
        gold_df.groupBy("order_date")
        .agg(
            F.sum("total_net_revenue").cast(MONEY).alias("net_revenue"),
            F.sum("total_gross_revenue").cast(MONEY).alias("gross_revenue"),
            F.sum("total_transactions").alias("transactions"),
            F.sum("total_units_sold").alias("units_sold"),
        )
        .orderBy(F.col("order_date").asc_nulls_last())
    )


def excluded_statuses(silver_df: DataFrame) -> DataFrame:
    """Silver rows left out of gold per status (NULL status excluded), largest first."""
    return value_counts(by_status(silver_df, exclude=True), "order_status", "excluded_count")


def reconcile(silver_df: DataFrame, gold_df: DataFrame, gross: bool = True) -> DataFrame:
    """Completed-silver totals stacked over gold totals, labelled by source."""
    completed = by_status(silver_df).agg(
        F.lit("silver_completed").alias("source"),
        F.sum("net_amount").cast(MONEY).alias("total_net_revenue"),
        F.sum("gross_amount").cast(MONEY).alias("total_gross_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    aggregated = gold_df.agg(
        F.lit("gold_aggregated").alias("source"),
        F.sum("total_net_revenue").cast(MONEY).alias("total_net_revenue"),
        F.sum("total_gross_revenue").cast(MONEY).alias("total_gross_revenue"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("bigint").alias("transaction_count"),
    )
    out = completed.unionByName(aggregated)
    if not gross:
        out = out.drop("total_gross_revenue")
    return out


def revenue_diff(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """|completed silver net - gold net|, each side 0 when empty; one row."""
    s = by_status(silver_df).agg(F.sum("net_amount").alias("s"))
    g = gold_df.agg(F.sum("total_net_revenue").alias("g"))
    zero = F.lit(0).cast(MONEY)
    return s.crossJoin(g).select(
        F.abs(F.coalesce(F.col("s"), zero) - F.coalesce(F.col("g"), zero)).cast(MONEY).alias("diff")
    )


def per_grain_reconciliation(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Completed-silver and gold net and counts side by side for every grain.

    Both sides are aggregated to the grain before the join, so the join sees
    at most one row per grain per side; keys match NULL to NULL.
    """
    s = by_status(silver_df).groupBy(*S.GRAIN).agg(
        F.sum("net_amount").alias("silver_net"),
        F.count(F.lit(1)).alias("silver_transactions"),
    )
    g = gold_df.select(
        *[F.col(k).alias(f"g_{k}") for k in S.GRAIN],
        F.col("total_net_revenue").alias("gold_net"),
        F.col("total_transactions").alias("gold_transactions"),
    )
    cond = [s[k].eqNullSafe(g[f"g_{k}"]) for k in S.GRAIN]
    j = s.join(g, on=cond, how="full_outer")
    zero = F.lit(0).cast(MONEY)
    silver_net = F.coalesce(F.col("silver_net").cast(MONEY), zero)
    gold_net = F.coalesce(F.col("gold_net").cast(MONEY), zero)
    return j.select(
        *[F.when(F.col("silver_transactions").isNotNull(), F.col(k)).otherwise(F.col(f"g_{k}")).alias(k) for k in S.GRAIN],
        silver_net.alias("silver_net"),
        gold_net.alias("gold_net"),
        F.coalesce(F.col("silver_transactions"), F.lit(0)).cast("bigint").alias("silver_transactions"),
        F.coalesce(F.col("gold_transactions"), F.lit(0)).cast("bigint").alias("gold_transactions"),
        (silver_net - gold_net).cast(MONEY).alias("net_diff"),
    )


def revenue_by_payment_method(silver_df: DataFrame) -> DataFrame:
    """Completed sales per payment method (gold has no such column), highest net revenue first."""
    rolled = by_status(silver_df).groupBy("payment_method").agg(
        F.sum("net_amount").cast(MONEY).alias("net_revenue"),
        F.sum("gross_amount").cast(MONEY).alias("gross_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units_sold"),
    )
    return order_by_measure(rolled, "net_revenue")


def recheck_amounts(silver_df: DataFrame, n: int | None = None) -> DataFrame:
    """Stored amounts beside amounts recomputed by an independent formula.

    expected_net multiplies by (100 - discount) and divides by 100, where the
    stored net multiplies by (1 - discount / 100); both are exact decimals, so
    any difference is a defect. n limits the output to any n rows.
    """
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    out = silver_df.select(
        "order_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "gross_amount",
        "net_amount",
        gross_amount(q, p).cast(S.GROSS_TYPE).alias("expected_gross"),
        F.round(q * p * (F.lit(100) - d) / F.lit(100), 2).cast(S.NET_TYPE).alias("expected_net"),
    )
    return out.limit(n) if n is not None else out
