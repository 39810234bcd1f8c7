"""Keep bronze, silver and gold of one landing folder current as files land.

Each micro-batch loads its new files into a bronze batch folder, types that
folder into a silver batch folder, and adds the per-grain statistics of its
completed rows to the gold state of the previous batch; gold follows from the
state. A batch therefore reads only its own files plus the state (the size of
gold), never the silver history. Late records simply touch old dates; nothing
is dropped for lateness. Every step is idempotent: batch N writes only its own
folders and derives state N from state N-1, so a re-run batch after a failure
neither loses nor double counts records, and no earlier attempt's files
are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesstrata import schema as S
from salesstrata.operators.incremental import gold_from_state, gold_state, merge_state
from salesstrata.operators.layers import silver
from salesstrata.sources.csv_files import bronze_from_csv
from salesstrata.sources.records import load_time
from salesstrata.streaming.batches import read_appended, read_latest, write_batch
from salesstrata.streaming.ingest import batch_files, landed_files, start


def layer_roots(out_dir: str) -> dict[str, str]:
    out = out_dir.rstrip("/")
    return {
        "bronze": f"{out}/bronze",
        "silver": f"{out}/silver",
        "state": f"{out}/gold_state",
        "gold": f"{out}/gold",
    }


def layered_refresh_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the three-layer stream; read results with `read_layers`."""
    roots = layer_roots(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = batch_files(batch)
        if not paths:
            return
        bronze_path = write_batch(bronze_from_csv(spark, paths, load_time()), roots["bronze"], batch_id)
        bronze_batch = spark.read.schema(S.BRONZE_SCHEMA).parquet(bronze_path)
        silver_path = write_batch(silver(bronze_batch), roots["silver"], batch_id)
        new_silver = spark.read.schema(S.SILVER_SCHEMA).parquet(silver_path)
        previous = read_latest(spark, roots["state"], S.GOLD_STATE_SCHEMA, before=batch_id)
        state_path = write_batch(merge_state(previous, gold_state(new_silver)), roots["state"], batch_id)
        state = spark.read.schema(S.GOLD_STATE_SCHEMA).parquet(state_path)
        write_batch(gold_from_state(state), roots["gold"], batch_id)

    return start(landed_files(spark, landing, files_per_batch), process, checkpoint, trigger)


def read_layers(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Current bronze, silver and gold of a layered stream."""
    roots = layer_roots(out_dir)
    return {
        "bronze": read_appended(spark, roots["bronze"], S.BRONZE_SCHEMA),
        "silver": read_appended(spark, roots["silver"], S.SILVER_SCHEMA),
        "gold": read_latest(spark, roots["gold"], S.GOLD_SCHEMA),
    }
