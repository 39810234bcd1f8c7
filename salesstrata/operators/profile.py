"""Inspection operators: counts, distributions, NULL and range profiles.

All are global or low-cardinality aggregations computed in one pass with
partial aggregation, so only a handful of rows ever cross the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias(name))


def order_by_measure(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    """Sort by one measure descending, NULLs last, then by optional tie columns."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def value_counts(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Rows per exact value of `col` (NULL is a value), largest first."""
    return order_by_measure(df.groupBy(col).agg(F.count(F.lit(1)).alias(name)), name)


def cardinality(df: DataFrame, cols: Iterable[str], rows_name: str = "rows") -> DataFrame:
    """Row count and exact distinct non-NULL values of each column, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias(rows_name),
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in cols],
    )


def flag_count(cond: Column) -> Column:
    """Rows where `cond` holds; a NULL condition counts 0; NULL on empty input."""
    return F.sum(F.when(cond, 1).otherwise(0))


def null_profile(df: DataFrame, cols: Sequence[str], total: bool = False) -> DataFrame:
    """NULL count per column in one pass; optionally their sum as total_nulls."""
    counts = [flag_count(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    out = df.agg(*counts)
    if total:
        total_col = None
        for c in cols:
            term = F.col(f"null_{c}")
            total_col = term if total_col is None else total_col + term
        out = out.withColumn("total_nulls", total_col)
    return out


def violation_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Rows satisfying each named predicate, one column per predicate."""
    return df.agg(*[flag_count(p).alias(name) for name, p in predicates.items()])


def sample_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any n rows; with order_by, the first n in that order (repeatable)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Stacked (layer, row_count), one row per labelled DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("layer"), "row_count"
        )
        for label, df in layers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
