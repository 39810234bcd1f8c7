"""The silver and gold layers of the sales tables.

Silver is a pure projection of bronze, so it runs in one pipelined stage with
no shuffle. Gold is one hash aggregation whose partial (map-side) step
collapses every hot grain before the exchange, so a skewed date, region or
category cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.functions.money import gross_amount, net_amount
from salesstrata.operators.clean import cast_columns, normalize_codes, trim_columns

SILVER_CASTS = {
    "order_date": "date",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount_pct": "decimal(5,2)",
}
SILVER_TRIMMED = ["product_name", "category", "payment_method", "region"]
SILVER_CODES = ["order_status"]


def silver(bronze: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Type, trim and price every bronze row; one silver row per bronze row.

    order_id and customer_id pass unchanged; names and dimensions lose
    surrounding spaces; the status is also upper-cased. Amounts are exact
    decimals and NULL when any operand is NULL. Rescued text and columns
    outside the record are dropped; columns named in `keep` (for example a
    file name and line number) are carried after the silver columns.
    Text that cannot be typed becomes NULL, or stops the job with `strict`.
    """
    typed = cast_columns(bronze, SILVER_CASTS, strict)
    typed = trim_columns(typed, SILVER_TRIMMED)
    typed = normalize_codes(typed, SILVER_CODES)
    priced = typed.withColumns(
        {
            "gross_amount": gross_amount("quantity", "unit_price"),
            "net_amount": net_amount("quantity", "unit_price", "discount_pct"),
        }
    )
    return priced.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.SILVER_SCHEMA.fields],
        *keep,
    )


def by_status(
    df: DataFrame, status: str = S.COMPLETED, exclude: bool = False, col: str = "order_status"
) -> DataFrame:
    """Rows whose status equals `status`, or (exclude=True) differs from it.

    Three-valued logic: a NULL status is in neither result.
    """
    cond: Column = F.col(col) != status if exclude else F.col(col) == status
    return df.where(cond)


def gold_measures() -> list[Column]:
    """The five gold measures over silver rows of one grain."""
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("gross_amount").alias("total_gross_revenue"),
        F.sum("net_amount").alias("total_net_revenue"),
        # avg of DECIMAL(27,2) is DECIMAL(31,6), rounded half up; then to cents.
        F.round(F.avg("net_amount"), 2).alias("avg_transaction_value"),
    ]


def gold(silver_df: DataFrame) -> DataFrame:
    """Completed sales per order date, region and category.

    NULL keys form their own groups; NULL measures are counted as
    transactions but skipped by the sums and the mean.
    """
    return (
        by_status(silver_df)
        .groupBy(*S.GRAIN)
        .agg(*gold_measures())
        .select(*[F.col(f.name).cast(f.dataType) for f in S.GOLD_SCHEMA.fields])
    )
