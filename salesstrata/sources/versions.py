"""Stored versions of several tables that change together.

Every build writes its tables beside those of the builds before, one partition per build. One view
names the current build, and every table's view reads the partition that it names, so replacing
that single view switches all tables at once. A build is listed in the catalogue of versions only
when all its tables are complete; before that nothing refers to it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.sources.tables import Namespace, table_exists

CURRENT = "current_build"
CATALOGUE = "table_versions"
INPUTS = "version_inputs"
RETIRED = "retired_builds"


class VersionedTables:
    """The versions of a namespace's tables. One job at a time may add versions or switch."""

    def __init__(self, spark: SparkSession, ns: Namespace):
        self.spark, self.ns = spark, ns
        self.made: dict[str, list[str]] = {}  # builds of this object, with their tables

    def _name(self, table: str) -> str:
        return self.ns.table(self.spark, table)

    def _append(self, df: DataFrame, table: str, by_build: bool = False) -> None:
        # Every version is a whole copy: zstd stores it in about three fifths of the space of the default codec.
        writer = df.write.format("parquet").option("compression", "zstd").mode("append")
        (writer.partitionBy("build") if by_build else writer).saveAsTable(self._name(table))

    def _read(self, table: str) -> DataFrame | None:
        return self.spark.table(self._name(table)) if table_exists(self.spark, self._name(table)) else None

    def stored(self) -> DataFrame | None:
        """Catalogue rows of the versions that can be read: one per version and table; None if there never was one."""
        listed, retired = self._read(CATALOGUE), self._read(RETIRED)
        return listed if listed is None or retired is None else listed.join(retired, "build", "left_anti")

    def current(self) -> str | None:
        """The build that the tables show."""
        view = self._read(CURRENT)
        return None if view is None else view.first()["build"]

    def builds(self) -> dict[int, str]:
        """Stored version numbers with their builds, oldest first."""
        listed = self.stored()
        rows = [] if listed is None else listed.select("version", "build").distinct().orderBy("version").collect()
        return {row["version"]: row["build"] for row in rows}

    def add(
        self, tables: Mapping[str, Callable[[Callable[[str], DataFrame]], DataFrame]], inputs: DataFrame,
        built_at: dt.datetime | Column, keep: int | None = None,
    ) -> int:
        """Store a new version of all `tables`, make it current and return its number.

        Each table is given by a function that builds it; it gets a function to read the tables stored before it
        in the same version. `inputs` (file_name, delivered_at) lists what the version was built from. Only when
        the version is complete do those beyond the newest `keep` go (at least one stays, and the current one always).
        """
        build = uuid.uuid4().hex
        self.made[build] = list(tables)
        for name, make in tables.items():
            df = make(lambda table: self.read(table, build))
            self._append(df.withColumn("build", F.lit(build)), f"{name}__builds", by_build=True)
        self._append(inputs.select(F.lit(build).alias("build"), "file_name", "delivered_at"), INPUTS)
        version = 1 + (0 if self._read(CATALOGUE) is None else self._read(CATALOGUE).agg(F.max("version")).first()[0])
        files = self.inputs(build).agg(F.count("*").alias("input_files"), F.max("delivered_at").alias("last_delivered_at"))
        counts = [(name, self.read(name, build).count()) for name in tables]
        rows = self.spark.createDataFrame(counts, "table_name string, row_count long").coalesce(1).crossJoin(F.broadcast(files))
        about = [F.lit(build).alias("build"), F.lit(version).alias("version"), F.lit(built_at).alias("built_at")]
        self._append(rows.select(*about, *rows.columns).coalesce(1), CATALOGUE)
        self.switch(version)
        for name in tables:
            columns = ", ".join(f"`{c}`" for c in self.read(name, build).columns)
            source = f"{self._name(name + '__builds')} WHERE build = (SELECT build FROM {self._name(CURRENT)})"
            if not table_exists(self.spark, self._name(name)):
                self.spark.sql(f"CREATE VIEW {self._name(name)} AS SELECT {columns} FROM {source}")
        if keep is not None:
            self.retire(max(keep, 1))
        return version

    def read(self, table: str, build: str) -> DataFrame:
        """One build's table."""
        return self.spark.table(self._name(f"{table}__builds")).where(F.col("build") == build).drop("build")

    def inputs(self, build: str) -> DataFrame:
        """The files that a build was made from."""
        return self.spark.table(self._name(INPUTS)).where(F.col("build") == build).drop("build")

    def switch(self, version: int) -> None:
        """Make a stored version the current one for all tables at once; LookupError if it is not stored."""
        builds = self.builds()
        if version not in builds:
            raise LookupError(f"version {version} is not stored; stored are {list(builds)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(CURRENT)} AS SELECT '{builds[version]}' AS build")

    def retire(self, keep: int) -> None:
        """Take all but the newest `keep` versions out of the catalogue, then drop the data of those made here.

        Data that another run wrote stays in storage under its build, for the tables' owner to drop.
        """
        current = self.current()
        old = [build for build in list(self.builds().values())[:-keep] if build != current]
        if old:
            self._append(self.spark.createDataFrame([(build,) for build in old], "build string").coalesce(1), RETIRED)
        for build in old:
            for name in self.made.pop(build, ()):
                self.spark.sql(f"ALTER TABLE {self._name(name + '__builds')} DROP IF EXISTS PARTITION (build = '{build}')")
