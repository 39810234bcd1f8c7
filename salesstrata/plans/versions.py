"""Version history of the layer tables, and rollback to an earlier version.

The log of refreshes is replayed: each one reads the files its environment had received by then and
stores bronze, silver and gold as a new version. Every replay uses a namespace of its own, so the
environment's live tables stay as they are.
"""

from __future__ import annotations

import uuid
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import gold, silver
from salesstrata.sources import records as R
from salesstrata.sources.tables import Namespace
from salesstrata.sources.versions import VersionedTables

HISTORY = (
    "env_name string, table_name string, version int, built_at timestamp, input_files bigint, "
    "last_delivered_at timestamp, row_count bigint, is_current boolean"
)
LAYERS = {
    S.SILVER_TABLE: lambda stored: silver(stored(S.BRONZE_TABLE)),
    S.GOLD_TABLE: lambda stored: gold(stored(S.SILVER_TABLE)),
}


def delivered_lines(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    """Bronze rows of the lines that `files` (file_name) delivered, malformed ones included."""
    names = broadcast_if_small(files.select(F.col("file_name").alias("source_file")))
    records = R.read_table(spark, tables_dir, R.RECORDS).join(names, "source_file", "left_semi")
    malformed = R.read_table(spark, tables_dir, R.MALFORMED).join(names, "source_file", "left_semi")
    return R.records_as_bronze(records).unionByName(R.malformed_as_bronze(malformed))


def replay_refreshes(spark: SparkSession, tables_dir: str, environment: str) -> VersionedTables:
    """Store a version of the layer tables for each logged refresh of an environment, in order.

    A refresh that finds no file adds none. Versions beyond the environment's retention go; without a
    retention all stay.
    """
    ns = Namespace("replay", f"{environment}_{uuid.uuid4().hex[:12]}")
    ns.create(spark)
    versions = VersionedTables(spark, ns)
    files = R.read_table(spark, tables_dir, R.FILES).where(F.col("environment") == environment)
    runs = R.read_table(spark, tables_dir, R.RUNS).where(F.col("env_name") == environment)
    kept = R.read_table(spark, tables_dir, R.RETENTION).where(F.col("env_name") == environment).first()
    # The log has one row per refresh; instants travel as whole microseconds, free of time zones.
    for (started,) in runs.select(F.unix_micros("started_at").alias("started")).orderBy("started").collect():
        found = files.where(F.col("delivered_at") <= F.timestamp_micros(F.lit(started)))
        if not found.isEmpty():
            bronze = delivered_lines(spark, tables_dir, found)
            versions.add({S.BRONZE_TABLE: lambda _, rows=bronze: rows, **LAYERS}, found, F.timestamp_micros(F.lit(started)), kept and kept["keep_versions"])
    return versions


def gold_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions of each environment's layer tables, with the input each was built from."""
    names = R.read_table(spark, tables_dir, R.RUNS).select("env_name").distinct().orderBy("env_name").collect()
    parts = [spark.createDataFrame([], HISTORY)]
    for (name,) in names:
        versions = replay_refreshes(spark, tables_dir, name)
        stored, current = versions.stored(), versions.current()
        if stored is not None:
            row = stored.withColumns({"env_name": F.lit(name), "is_current": F.col("build") == current})
            parts.append(row.select(parts[0].columns))
    return reduce(DataFrame.unionByName, parts)


def roll_back(versions: VersionedTables, versions_back: int = 1) -> bool:
    """Make the version `versions_back` below the current one current for all tables.

    Nothing is built again and no version goes. If that version is not stored, nothing changes, a
    warning says so and the result is False.
    """
    builds, current = versions.builds(), versions.current()
    target = next((version for version, build in builds.items() if build == current), 0) - versions_back
    try:
        versions.switch(target)
    except LookupError as error:
        warnings.warn(f"no rollback: {error}", stacklevel=2)
        return False
    return True


def environment_rollback(spark: SparkSession, tables_dir: str, environment: str = "prd", versions_back: int = 1) -> DataFrame:
    """Gold of one environment after its last logged refresh was rolled back."""
    versions = replay_refreshes(spark, tables_dir, environment)
    if versions.current() is None:
        return spark.createDataFrame([], S.GOLD_SCHEMA)
    roll_back(versions, versions_back)
    return spark.table(versions.ns.table(spark, S.GOLD_TABLE))
