"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WRITTEN: dict[str, str] = {}  # folders that this run made, by name


def shared_folder(spark: SparkSession) -> str:
    """A new path below `spark.checkpoint.dir`; a local temporary folder only where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` written as a Parquet table in the shared folder and read back.

    Later steps read the files again instead of repeating the work, also after an executor is lost.
    The shuffles behind the table are no longer needed then, so Spark drops their files at once.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
        WRITTEN[path.rsplit("/", 1)[1]] = path
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Delete the files of a table that `stored` wrote in this run and that nothing reads any more."""
    for name in {file.split("/")[-2] for file in table.inputFiles()} & set(WRITTEN):
        path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(name))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
