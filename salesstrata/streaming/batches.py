"""Per-micro-batch storage that makes foreachBatch writes exactly-once.

Structured Streaming records a micro-batch's input in its offset log before
running it and re-runs the same batch id with the same input after a
failure. Each attempt of batch N writes its own folder,
`<root>/batch_id=N/attempt=<time>-<id>`, and nothing is ever deleted or
overwritten. Readers take, for every batch id, the newest attempt whose
write committed (it holds the committer's _SUCCESS marker); attempts of one
batch hold the same rows, so which committed attempt is read does not
matter. Appended layers are the union over batch ids; versioned results
(gold, gold state) are the newest committed batch id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "batch_id="
ATTEMPT = "attempt="


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt of a batch to a new folder; return that folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{root.rstrip('/')}/{PREFIX}{batch_id}/{ATTEMPT}{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its newest committed attempt (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    base = Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return {}
    out: dict[int, str] = {}
    for batch in fs.listStatus(base):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith(PREFIX)):
            continue
        attempts = sorted(
            a.getPath().getName()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory()
            and a.getPath().getName().startswith(ATTEMPT)
            and fs.exists(Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            out[int(name[len(PREFIX):])] = f"{root.rstrip('/')}/{name}/{attempts[-1]}"
    return out


def read_appended(spark: SparkSession, root: str, schema: StructType, up_to: int | None = None) -> DataFrame:
    """Union of the committed batches of an appended layer (optionally up to a batch id)."""
    done = committed_batches(spark, root)
    paths = [done[b] for b in sorted(done) if up_to is None or b <= up_to]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest committed version of a versioned result (optionally older than a batch id)."""
    done = committed_batches(spark, root)
    ids = [b for b in sorted(done) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[ids[-1]])
