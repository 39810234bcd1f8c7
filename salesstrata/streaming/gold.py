"""Maintain gold continuously from a stream of parsed records.

The records are typed on arrival and aggregated per grain by Structured
Streaming's stateful aggregation, with no watermark: state is one row per
grain (the size of gold itself), so no record is ever dropped for lateness.
In update mode each micro-batch emits the absolute current values of the
grains it touched, which are upserted into a gold version for that batch.
Re-running a batch re-emits the same absolute values, so the upsert is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesstrata import schema as S
from salesstrata.operators.incremental import upsert_groups
from salesstrata.operators.layers import by_status, gold_measures, silver
from salesstrata.sources.records import records_as_bronze
from salesstrata.streaming.batches import read_latest, write_batch
from salesstrata.streaming.ingest import MAX_FILE_AGE, batch_limit, start


def record_stream(
    spark: SparkSession, records_dir: str, files_per_batch: int | None = 1, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Parsed record files (Parquet) as a stream, oldest file first; late old files are kept."""
    return (
        spark.readStream.schema(S.RECORDS_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .parquet(records_dir)
    )


def gold_summary_stream(
    spark: SparkSession,
    records: DataFrame,
    gold_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stateful gold aggregation over a streaming records frame."""
    rows = by_status(silver(records_as_bronze(records)))
    running = rows.groupBy(*S.GRAIN).agg(*gold_measures()).select(
        *[F.col(f.name).cast(f.dataType) for f in S.GOLD_SCHEMA.fields]
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        stored = read_latest(spark, gold_root, S.GOLD_SCHEMA, before=batch_id)
        updates = updates.persist()  # read more than once below; the state is to be updated once
        try:
            write_batch(upsert_groups(stored, updates), gold_root, batch_id)
        finally:
            updates.unpersist()

    return start(running, upsert, checkpoint, trigger, mode="update")


def read_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    return read_latest(spark, gold_root, S.GOLD_SCHEMA)
