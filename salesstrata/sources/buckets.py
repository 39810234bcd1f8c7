"""Stored tables in buckets by a hash of a key: a change rewrites only the buckets it touches.

Each rewrite of a bucket is a new partition. The table's view names the current one of every
bucket, so replacing the view switches all touched buckets at once, and a write that fails
leaves the table as it was. Partitions that the view no longer names stay for the table's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.sources.tables import Namespace, table_properties

BUILDS_PROP = "salesstrata.builds"


class BucketedTable:
    """Table `name` of a namespace in `buckets` buckets by `key`. One job at a time may change it.

    The number of buckets is fixed by the first write; choose it so that one bucket's rows suit a few tasks.
    """

    def __init__(self, spark: SparkSession, ns: Namespace, name: str, key: str, buckets: int = 64):
        self.spark, self.key = spark, key
        self.view, self.data = ns.table(spark, name), ns.table(spark, f"{name}__buckets")
        stored = json.loads(table_properties(spark, self.view).get(BUILDS_PROP, "{}"))
        self.buckets = stored.get("buckets", buckets)
        self.builds: dict[str, list[int]] = stored.get("builds", {})  # write -> buckets it holds the current rows of

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def placed(self, rows: DataFrame) -> DataFrame:
        """`rows` with their `bucket`, each bucket in one task.

        What is then grouped by `bucket` and the key is not shuffled again, and neither is it when written.
        """
        return rows.withColumn("bucket", self._bucket()).repartition("bucket")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Buckets of `rows`."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def read(self, buckets: Sequence[int], like: DataFrame) -> DataFrame:
        """The stored rows of some buckets, in the columns of `like`; none if there is no table yet."""
        held = {build: sorted(set(own) & set(buckets)) for build, own in self.builds.items()}
        current = F.lit(False)
        for build, own in held.items():
            if own:
                current |= (F.col("build") == build) & F.col("bucket").isin(own)
        return self.spark.table(self.data).where(current).select(*like.columns) if self.builds else like.limit(0)

    def replace(self, rows: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Make `rows` the whole content of `buckets`, leaving the others' files alone; returns the table.

        Rows that have a `bucket` are written from the tasks that hold them, as `placed` dealt them.
        """
        build = uuid.uuid4().hex
        placed = rows if "bucket" in rows.columns else self.placed(rows)
        placed.withColumn("build", F.lit(build)).write.format("parquet").mode("append").partitionBy("build", "bucket").saveAsTable(self.data)
        builds = {old: sorted(set(own) - set(buckets)) for old, own in self.builds.items()}
        builds = {old: own for old, own in builds.items() if own} | {build: list(buckets)}
        current = " OR ".join(f"(build = '{b}' AND bucket IN ({', '.join(map(str, own))}))" for b, own in builds.items() if own)
        columns = ", ".join(f"`{c}`" for c in rows.columns if c != "bucket")
        properties = json.dumps({"buckets": self.buckets, "builds": builds})
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ('{BUILDS_PROP}' = '{properties}') "
            f"AS SELECT {columns} FROM {self.data} WHERE {current or 'false'}"
        )
        self.builds = builds
        return self.spark.table(self.view)
