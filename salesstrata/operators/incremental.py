"""Incremental maintenance of gold: recompute only the grains that changed.

A gold row depends only on the silver rows of its grain, so new records can
be merged by recomputing exactly the grains they touch, over all silver rows
of those grains, and replacing those rows. Recomputing (rather than adding
deltas) keeps the mean exact, because it is never averaged from averages,
and makes a repeated merge of the same records a no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import by_status, gold

# Touched grains per merge are few (dates x regions x categories of one
# delivery); above this bound the key set is joined by shuffle instead.
TOUCHED_BROADCAST_ROWS = 1_000_000


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_groups(stored: DataFrame, updates: DataFrame, keys: Sequence[str] = S.GRAIN) -> DataFrame:
    """Stored rows whose key is not in `updates`, plus all of `updates` (NULL keys match)."""
    upd_keys = broadcast_if_small(updates.select(*keys).distinct(), TOUCHED_BROADCAST_ROWS)
    kept = stored.join(upd_keys, _null_safe(stored, upd_keys, keys), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def touched_grains(new_silver: DataFrame) -> DataFrame:
    """Distinct grains of the completed rows among new silver rows."""
    return by_status(new_silver).select(*S.GRAIN).distinct()


def refresh_touched_groups(stored_gold: DataFrame, silver_all: DataFrame, changed_silver: DataFrame) -> DataFrame:
    """Gold after `changed_silver` was added to, or taken out of, the rows that are now `silver_all`.

    Only silver rows of touched grains are re-aggregated; other gold rows
    pass through untouched. A grain that has no completed row left disappears.
    """
    touched = broadcast_if_small(touched_grains(changed_silver), TOUCHED_BROADCAST_ROWS)
    affected = silver_all.where(_touched_dates(touched)).join(
        touched, _null_safe(silver_all, touched, S.GRAIN), "left_semi"
    )
    kept = stored_gold.join(touched, _null_safe(stored_gold, touched, S.GRAIN), "left_anti")
    return kept.unionByName(gold(affected).select(*stored_gold.columns))


# Distinct dates are calendar days, so a delivery touches few of them; the
# list is fetched with a hard cap and beyond it the join alone selects rows.
TOUCHED_DATES_MAX = 20_000


def _touched_dates(touched: DataFrame) -> Column:
    """A filter on the touched order dates, which prunes a date-partitioned silver table."""
    rows = touched.select("order_date").distinct().limit(TOUCHED_DATES_MAX + 1).collect()
    if len(rows) > TOUCHED_DATES_MAX:
        return F.lit(True)
    dates = [r[0] for r in rows if r[0] is not None]
    cond = F.col("order_date").isin(dates) if dates else F.lit(False)
    return cond | F.col("order_date").isNull() if len(dates) < len(rows) else cond


def backfill_range(
    stored_gold: DataFrame, silver_all: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Gold with the rows of one inclusive date range rebuilt from silver; other dates as stored.

    Rows with a NULL order_date are never in a range and are kept as stored.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = F.col("order_date").between(lo, hi)
    rebuilt = gold(silver_all.where(in_range))
    kept = stored_gold.where(~F.coalesce(in_range, F.lit(False)))
    return kept.unionByName(rebuilt.select(*stored_gold.columns))


def gold_state(silver_rows: DataFrame) -> DataFrame:
    """Additive statistics of completed silver rows per grain (one partial aggregation)."""
    return (
        by_status(silver_rows)
        .groupBy(*S.GRAIN)
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("gross_amount").alias("total_gross_revenue"),
            F.sum("net_amount").alias("total_net_revenue"),
            F.count("net_amount").alias("net_count"),
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in S.GOLD_STATE_SCHEMA.fields])
    )


def merge_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add the statistics of new rows to a stored state (NULL sums stay NULL only if both are)."""
    a = state.select(*[F.col(c).alias(f"a_{c}") for c in state.columns])
    b = delta.select(*[F.col(c).alias(f"b_{c}") for c in delta.columns])
    cond = None
    for k in S.GRAIN:
        c = a[f"a_{k}"].eqNullSafe(b[f"b_{k}"])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full_outer")
    matched = F.col("b_total_transactions").isNotNull()

    def add(c: str) -> Column:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        return F.coalesce(x + y, x, y)

    out = [F.when(matched, F.col(f"b_{k}")).otherwise(F.col(f"a_{k}")).alias(k) for k in S.GRAIN]
    out += [add(f.name).cast(f.dataType).alias(f.name) for f in S.GOLD_STATE_SCHEMA.fields[3:]]
    return j.select(*out)


def gold_from_state(state: DataFrame) -> DataFrame:
    """Gold rows from per-grain statistics.

    The mean is the net sum divided by the count of non-NULL net amounts,
    rounded half up to 6 places and then to cents: the same arithmetic as
    round(avg(net_amount), 2) over the rows themselves.
    """
    mean = (F.col("total_net_revenue") / F.col("net_count").cast("decimal(20,0)")).cast("decimal(31,6)")
    return state.select(
        *S.GRAIN,
        "total_transactions",
        "total_units_sold",
        "total_gross_revenue",
        "total_net_revenue",
        F.when(F.col("net_count") > 0, F.round(mean, 2)).cast("decimal(28,2)").alias("avg_transaction_value"),
    )
