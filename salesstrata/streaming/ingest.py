"""Stream a landing folder's CSV files into bronze, each file exactly once.

The file stream source tracks which files were seen in its checkpoint and
hands them over oldest first, a bounded number per micro-batch. Only the
file listing passes through the stream (the binary content column is never
selected, so it is never read); each micro-batch then loads its files with
the header-bound batch reader and writes them to its own batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesstrata import schema as S
from salesstrata.session import shorten_listings
from salesstrata.sources.csv_files import CSV_NAMES, bronze_from_csv, literal_paths
from salesstrata.sources.records import load_time
from salesstrata.streaming.batches import read_appended, write_batch

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


# The file source ignores files older than this relative to the newest file
# it has seen (7 days by default), which would skip a delivery landed late
# with its original timestamp. A century keeps every such file, also one dated 1970; the price is
# a seen-file log that grows with the number of files (metadata only).
MAX_FILE_AGE = "40000d"

# A micro-batch has a fixed cost of some seconds, whatever it reads. Bounded by size,
# many small files share that cost, and a backlog of any length gives each task a fair share of work.
BYTES_PER_BATCH = 4 * 2**30


def batch_limit(files_per_batch: int | None, bytes_per_batch: int = BYTES_PER_BATCH) -> dict[str, str]:
    """Options of a file stream that bound a micro-batch: by files where a number is given, by their size otherwise."""
    return {"maxBytesPerTrigger": str(bytes_per_batch)} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}


def landed_files(
    spark: SparkSession, landing: str, files_per_batch: int | None = 1, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Streaming listing of CSV files in a landing folder, oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        .option("pathGlobFilter", CSV_NAMES)
        .option("recursiveFileLookup", "true")
        .options(**batch_limit(files_per_batch))
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .load(literal_paths(landing)[0])
        .select("path")
    )


def batch_files(batch: DataFrame) -> list[str]:
    """Paths of one micro-batch (bounded as `batch_limit` says)."""
    return sorted(r["path"] for r in batch.collect())


def start(
    stream: DataFrame, process, checkpoint: str, trigger: dict | None = None, name: str | None = None, mode: str = "append"
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    shorten_listings(stream.sparkSession)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingest; bronze is the union of `bronze_root`'s batch folders.

    Progress lives in `checkpoint`: a restart resumes with the first file
    not yet committed, including files that landed while it was stopped.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = batch_files(batch)
        if paths:
            write_batch(bronze_from_csv(spark, paths, load_time()), bronze_root, batch_id)

    return start(landed_files(spark, landing, files_per_batch), process, checkpoint, trigger)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    return read_appended(spark, bronze_root, S.BRONZE_SCHEMA)
