"""Sales whose dates, numbers or listed values arrived in another notation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.audit import DOMAIN_COLUMNS
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import SILVER_CASTS, silver

#: White space around a value, no-break spaces included.
AROUND = r"^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$"
THOUSANDS = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?$"


def bare(c: str) -> Column:
    """Text without white space around it."""
    return F.regexp_replace(c, AROUND, "")


def without_thousands(c: Column) -> Column:
    """Text without the commas that part its digits into thousands."""
    return F.when(c.rlike(THOUSANDS), F.replace(c, F.lit(","), F.lit(""))).otherwise(c)


def other_notations() -> dict[str, Column]:
    """The raw text of dates and numbers in the notation that casts take."""
    date = F.regexp_replace(bare("order_date"), r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
    return {
        "order_date": F.regexp_replace(date, r"^(\d{4})/(\d{2})/(\d{2})$", "$1-$2-$3"),
        "quantity": F.regexp_replace(without_thousands(bare("quantity")), r"^([^.]*)\.0+$", "$1"),
        "unit_price": without_thousands(F.regexp_replace(bare("unit_price"), r"^\$", "")),
        "discount_pct": F.regexp_replace(bare("discount_pct"), "%$", ""),
    }


def repaired_silver(bronze: DataFrame, domains: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows of all of `bronze` as they were meant, with `before`: the row as `silver` gives it.

    Dates and numbers that can be cast stay as they are; others are cast again after a change of notation.
    A value that equals a documented one but for its case becomes that one (the first in `domains`).
    """
    raw = bronze.withColumn("raw", F.struct(*S.RECORD_FIELDS))
    rows = silver(raw, keep=(*keep, "raw"))
    rows = rows.select(*keep, "raw", S.SOURCE_PATH, S.INGESTED_AT, F.struct(*S.SILVER_COLUMNS).alias("before")).select("*", "raw.*")
    failed = {c: F.col(f"before.{c}").isNull() for c in SILVER_CASTS}
    rows = rows.withColumns({c: F.when(failed[c], text).otherwise(F.col(c)) for c, text in other_notations().items()})
    rows = silver(rows, keep=(*keep, "before", "raw"))
    for name in DOMAIN_COLUMNS:
        values = domains.where(F.col("column_name") == name).groupBy(F.lower("allowed_value").alias("listed"))
        values = broadcast_if_small(values.agg(F.min_by("allowed_value", "ordinal").alias("meant")))
        rows = rows.join(values, F.lower(bare(f"raw.{name}")) == F.col("listed"), "left")
        rows = rows.withColumn(name, F.coalesce("meant", name)).drop("listed", "meant")
    return rows.select(*S.SILVER_COLUMNS, *keep, "before")


def changed() -> Column:
    """Whether a repaired row differs from the one before."""
    return ~F.struct(*S.SILVER_COLUMNS).eqNullSafe(F.col("before"))
