"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting for the most tasks that one listing of named files may have.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shorten_listings(spark: SparkSession) -> None:
    """From now on the session looks up named files many to a task.

    Spark gives each named file a task of its own, up to 10,000, and starting a task takes far
    longer than looking up a file. The setting stays, as a stream reads it anew for every micro-batch;
    a lower one is kept.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


#: Bytes of small files that one task reads.
TASK_BYTES = 32 << 20


def merge_small_tasks(df: DataFrame, size: int) -> DataFrame:
    """`df`, which scans `size` bytes of files, with small files read many to a task.

    Spark counts 4 MB for opening a file, so a task gets few small ones, and each task that writes
    leaves a small file in turn. Large files keep their splits; every core has several tasks.
    """
    return df.coalesce(max(4 * df.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    Jobs keep durable state (stream progress, table versions written for
    lineage cuts) only there, never in a machine-local temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the cluster")
