"""Strict refresh of one environment: lines that cannot be typed are set aside, and the rest must pass the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.clean import cast_columns
from salesstrata.operators.gate import GateFailure, check_layers, enforce
from salesstrata.operators.layers import SILVER_CASTS, gold, silver
from salesstrata.plans.pipeline import SOURCE_PROP, VERSION_PROP, Comments, ingest_bronze
from salesstrata.sources.tables import Namespace, read_table, replace_table, table_properties

REFUSED_TABLE = "refused_sales_lines"


def with_refusal(bronze: DataFrame) -> DataFrame:
    """`bronze` with `_reason`: why a row cannot be a sale with an order id, a date and a net amount.

    It names every field at fault, with its text where there is one, and is NULL for a row that can.
    """
    typed = cast_columns(bronze.withColumns({f"_typed_{c}": F.col(c) for c in SILVER_CASTS}), {f"_typed_{c}": t for c, t in SILVER_CASTS.items()})
    malformed = F.col(S.RESCUED).isNotNull() & F.coalesce(*S.RECORD_FIELDS).isNull()
    faults = [F.when(F.col("order_id").isNull(), "no order_id")]
    for name, wanted in SILVER_CASTS.items():
        text = F.concat(F.lit(f"{name} is not a {wanted}: '"), F.col(name), F.lit("'"))
        faults.append(F.when(F.col(f"_typed_{name}").isNull(), F.coalesce(text, F.lit(f"no {name}"))))
    reason = F.when(malformed, "malformed line").otherwise(F.nullif(F.array_join(F.array(*faults), "; "), F.lit("")))
    return typed.select(*bronze.columns, reason.alias("_reason"))


def refused_lines(bronze: DataFrame) -> DataFrame:
    """The refused rows of `bronze`: file, content (the line itself or its fields as JSON) and reason."""
    fields = F.to_json(F.struct(*S.RECORD_FIELDS), {"ignoreNullFields": "false"})
    content = F.when(F.col("_reason") == "malformed line", F.col(S.RESCUED)).otherwise(fields)
    return with_refusal(bronze).where("_reason IS NOT NULL").select(S.SOURCE_PATH, content.alias("content"), F.col("_reason").alias("reason"))


def accepted_rows(bronze: DataFrame) -> DataFrame:
    """The rows of `bronze` that are not refused."""
    return with_refusal(bronze).where("_reason IS NULL").drop("_reason")


def build_layers(spark: SparkSession, ns: Namespace, comments: Comments, accepted=accepted_rows) -> DataFrame:
    """Write quarantine, silver and gold from the stored bronze table, and gate them.

    Casts are strict: if `accepted` lets a row through whose text cannot be typed, the load stops
    and the silver and gold tables stay as they were.
    """

    def write(name: str, df: DataFrame, source: str) -> str:
        props = {SOURCE_PROP: source}
        replace_table(spark, df, ns, name, comments.tables.get(name), comments.columns.get(name, {}), props)
        return table_properties(spark, ns.table(spark, name))[VERSION_PROP]

    bronze = read_table(spark, ns, S.BRONZE_TABLE)
    version = table_properties(spark, ns.table(spark, S.BRONZE_TABLE))[VERSION_PROP]
    silver_version = write(S.SILVER_TABLE, silver(accepted(bronze), strict=True), version)
    write(REFUSED_TABLE, refused_lines(bronze), version)
    write(S.GOLD_TABLE, gold(read_table(spark, ns, S.SILVER_TABLE)), silver_version)
    layers = (read_table(spark, ns, name) for name in (*S.LAYER_TABLES, REFUSED_TABLE))
    report = check_layers(*layers)
    try:
        enforce(report)
    except GateFailure as e:
        e.report = report
        raise
    return read_table(spark, ns, S.GOLD_TABLE)


def strict_refresh(spark: SparkSession, landing: str, ns: Namespace, comments: Comments, location: str | None = None) -> DataFrame:
    """Refresh a namespace from its landing folder with strict casts; returns gold.

    Bronze keeps every line. Lines without an order id, and those whose date, quantity, price or discount is
    missing or cannot be read, go to `refused_sales_lines`; every other line becomes a silver row.
    Raises GateFailure if the stored tables fail a check.
    """
    ingest_bronze(spark, landing, ns, comments, location)
    return build_layers(spark, ns, comments)
