"""Parquet tables of already-parsed sales records and delivery metadata.

A records table holds one row per well-formed CSV record, with the eleven
record fields as text plus the file it came from (`source_file`) and its line
(`line_no`). Mapped to the bronze shape it feeds the same silver and gold
code as a CSV load does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S

RECORDS = "sales_transactions"
FILES = "delivered_files"
MALFORMED = "malformed_lines"
ENVIRONMENTS = "environments"
COLUMN_COMMENTS = "column_comments"
DOMAINS = "documented_domains"
RUNS = "refresh_runs"
RETENTION = "version_retention"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` (a Parquet folder or file) under `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_time() -> dt.datetime:
    """One load instant (time-zone aware, UTC) taken once per job, so every row of a load shares it."""
    return dt.datetime.now(dt.timezone.utc)


def records_as_bronze(
    records: DataFrame, ingested_at: dt.datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Give parsed records the bronze shape.

    `_source_file_path` is the record's `source_file`; `_rescued_data` holds
    columns beyond the eleven (a non-NULL `promo_code`) as JSON, as a CSV
    load does for files with extra columns.
    """
    at = ingested_at or load_time()
    rescued = F.col("promo_code") if "promo_code" in records.columns else F.lit(None).cast("string")
    return records.select(
        *[F.col(c).cast("string") for c in S.RECORD_FIELDS],
        F.when(rescued.isNotNull(), F.to_json(F.struct(rescued.alias("promo_code")))).alias(S.RESCUED),
        F.col("source_file").alias(S.SOURCE_PATH),
        F.lit(at).cast("timestamp").alias(S.INGESTED_AT),
        *keep,
    )


def malformed_as_bronze(lines: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Bronze rows of lines that are no records: all fields NULL, the text in _rescued_data."""
    at = ingested_at or load_time()
    return lines.select(
        *[F.lit(None).cast("string").alias(c) for c in S.RECORD_FIELDS],
        F.col("raw_line").alias(S.RESCUED),
        F.col("source_file").alias(S.SOURCE_PATH),
        F.lit(at).cast("timestamp").alias(S.INGESTED_AT),
    )
