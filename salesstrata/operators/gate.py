"""The five-check quality gate over bronze, silver and gold.

All metrics come from three global aggregates (one scan per layer, silver's
metrics sharing one pass) joined as one-row frames, so the report costs three
scans and the driver only ever sees five rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.profile import flag_count

OBSERVED = "decimal(38,2)"

CHECK_NAMES = {
    1: "bronze has rows",
    2: "silver rows equal bronze rows",
    3: "no NULL order_id, order_date or net_amount in silver",
    4: "gold has rows",
    5: "completed silver net revenue equals gold net revenue",
}


class GateFailure(AssertionError):
    """Raised when a quality check does not hold; names the first failed check."""

    def __init__(self, check_id: int, check_name: str, observed, failed: list[int]):
        self.check_id = check_id
        self.check_name = check_name
        self.observed = observed
        self.failed = failed
        super().__init__(
            f"quality check {check_id} failed ({check_name}): observed {observed}; "
            f"failed checks {failed}"
        )


def check_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Evaluate all five checks; columns check_id, check_name, observed, passed.

    Rows in `refused` were kept out of silver; the second check counts them with it.
    """
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    completed = F.col("order_status") == S.COMPLETED
    s = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        (
            flag_count(F.col("order_id").isNull())
            + flag_count(F.col("order_date").isNull())
            + flag_count(F.col("net_amount").isNull())
        ).alias("null_cells"),
        F.sum(F.when(completed, F.col("net_amount"))).alias("silver_net"),
    )
    g = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.sum("total_net_revenue").alias("gold_net"),
    )
    zero = F.lit(0).cast(OBSERVED)
    if refused is not None:
        r = refused.agg(F.count(F.lit(1)).alias("refused_rows"))
        s = s.crossJoin(r).withColumn("silver_rows", F.col("silver_rows") + F.col("refused_rows"))
    m = b.crossJoin(s).crossJoin(g).select(
        F.col("bronze_rows").cast(OBSERVED).alias("m1"),
        F.col("silver_rows").cast(OBSERVED).alias("m2"),
        F.col("null_cells").cast(OBSERVED).alias("m3"),
        F.col("gold_rows").cast(OBSERVED).alias("m4"),
        F.abs(
            F.coalesce(F.col("silver_net").cast(OBSERVED), zero)
            - F.coalesce(F.col("gold_net").cast(OBSERVED), zero)
        ).cast(OBSERVED).alias("m5"),
        F.col("bronze_rows").alias("bronze_rows"),
        F.col("silver_rows").alias("silver_rows"),
    )
    conds = {
        1: F.col("m1") > 0,
        2: F.col("silver_rows") == F.col("bronze_rows"),
        3: F.col("m3") == 0,
        4: F.col("m4") > 0,
        5: F.col("m5") == 0,
    }
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("check_id"),
            F.lit(CHECK_NAMES[i]).alias("check_name"),
            F.col(f"m{i}").alias("observed"),
            # A NULL metric fails its check.
            F.coalesce(conds[i], F.lit(False)).alias("passed"),
        )
        for i in range(1, 6)
    ]
    return m.select(F.inline(F.array(*rows)))


def enforce(report: DataFrame) -> list:
    """Collect the five-row report and raise GateFailure on the first failed check."""
    rows = sorted(report.collect(), key=lambda r: r["check_id"])
    failed = [r for r in rows if not r["passed"]]
    if failed:
        first = failed[0]
        raise GateFailure(
            first["check_id"], first["check_name"], first["observed"], [r["check_id"] for r in failed]
        )
    return rows
