"""Layer tables in a catalog namespace: safe replace, read, comments and describe.

A replace writes the data to a new, uniquely named version table and only
then repoints the layer's view at it. Readers of the layer name always see a
complete version: a failed or interrupted write leaves the previous version
in place, and a partly written version is never referenced. The view also
carries the table and column comments and properties that record what the
version was built from, which is how an interrupted job knows which layers
finished. Previous versions are kept (they are the rollback copies); removing
them is a retention decision left to the table owner.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """catalog.schema of one environment.

    When the catalog is configured in the session (spark.sql.catalog.<name>)
    tables live at catalog.schema.table; otherwise in the session catalog,
    in a database named <catalog>_<schema>.
    """

    catalog: str
    schema: str

    def _configured(self, spark: SparkSession) -> bool:
        return spark.conf.get(f"spark.sql.catalog.{self.catalog}", None) is not None

    def database(self, spark: SparkSession) -> str:
        if self._configured(spark):
            return f"{_q(self.catalog)}.{_q(self.schema)}"
        return _q(f"{self.catalog}_{self.schema}")

    def table(self, spark: SparkSession, name: str) -> str:
        return f"{self.database(spark)}.{_q(name)}"

    def create(self, spark: SparkSession, location: str | None = None) -> None:
        """Create the namespace if missing, optionally at a storage location."""
        loc = f" LOCATION {_lit(location)}" if location and not self._configured(spark) else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(spark)}{loc}")


def with_comments(df: DataFrame, column_comments: Mapping[str, str]) -> DataFrame:
    """Attach column comments as field metadata so they are written with the data."""
    return df.select(
        *[
            F.col(_q(c)).alias(c, metadata={"comment": column_comments[c]}) if c in column_comments else F.col(_q(c))
            for c in df.columns
        ]
    )


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified.replace("`", ""))


def table_properties(spark: SparkSession, qualified: str) -> dict[str, str]:
    """Properties of a table or view; empty when it does not exist."""
    if not table_exists(spark, qualified):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()
    return {r["key"]: r["value"] for r in rows}


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write `df` as a new version of table `name` and repoint the name at it.

    Returns the version table's qualified name. A rerun replaces, never appends.
    """
    comments = dict(column_comments or {})
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    version = f"{name}__v{stamp}_{uuid.uuid4().hex[:8]}"
    version_q = ns.table(spark, version)
    writer = with_comments(df, comments).write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(version_q)
    props = {"salesstrata.version": version, **(properties or {})}
    cols = ", ".join(
        f"{_q(c)} COMMENT {_lit(comments[c])}" if c in comments else _q(c) for c in df.columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {ns.table(spark, name)} ({cols})"
        + (f" COMMENT {_lit(comment)}" if comment else "")
        + " TBLPROPERTIES (" + ", ".join(f"{_lit(k)} = {_lit(v)}" for k, v in props.items()) + ")"
        + f" AS SELECT {', '.join(_q(c) for c in df.columns)} FROM {version_q}"
    )
    return version_q


SEGMENTS_PROP = "salesstrata.segments"


def append_segment(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    segment_key: str,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> str:
    """Append rows to table `name` as a new segment, at most once per `segment_key`.

    The rows are written to their own table; the layer view is then
    repointed at the union of all segments. Readers see either the old or
    the new union, never a partial segment, and appending a key that is
    already present changes nothing. Returns the qualified name of the
    key's segment table (the existing one when the key was present), so
    callers can read back exactly the rows of this append.
    A table first written by `replace_table` becomes the first segment and
    keeps its properties, so a resumed refresh still counts it as finished.
    """
    qualified = ns.table(spark, name)
    props = table_properties(spark, qualified)
    segments = json.loads(props.get(SEGMENTS_PROP, "[]"))
    if not segments and "salesstrata.version" in props:
        segments = [[None, props["salesstrata.version"]]]
    for key, table in segments:
        if key == segment_key:
            return ns.table(spark, table)
    comments = dict(column_comments or {})
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    table = f"{name}__s{stamp}_{uuid.uuid4().hex[:8]}"
    with_comments(df, comments).write.format("parquet").mode("errorifexists").saveAsTable(ns.table(spark, table))
    segments.append([segment_key, table])
    cols = ", ".join(f"{_q(c)} COMMENT {_lit(comments[c])}" if c in comments else _q(c) for c in df.columns)
    body = " UNION ALL ".join(
        f"SELECT {', '.join(_q(c) for c in df.columns)} FROM {ns.table(spark, t)}" for _, t in segments
    )
    kept = {k: v for k, v in props.items() if k.startswith("salesstrata.")} | {SEGMENTS_PROP: json.dumps(segments)}
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified} ({cols})"
        + (f" COMMENT {_lit(comment)}" if comment else "")
        + " TBLPROPERTIES (" + ", ".join(f"{_lit(k)} = {_lit(v)}" for k, v in kept.items()) + ")"
        + f" AS {body}"
    )
    return ns.table(spark, table)


def read_table(spark: SparkSession, ns: Namespace, name: str) -> DataFrame:
    """The current version of a layer table."""
    return spark.table(ns.table(spark, name))


def describe(spark: SparkSession, ns: Namespace, name: str) -> list[tuple]:
    """(ordinal, column_name, data_type, comment) per column, plus the table comment at ordinal 0."""
    qualified = ns.table(spark, name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    out = []
    table_comment = None
    in_columns = True
    for r in rows:
        col = r["col_name"]
        if in_columns and (col == "" or col.startswith("#")):
            in_columns = False
            continue
        if in_columns:
            out.append((len(out) + 1, col, r["data_type"], r["comment"]))
        elif col == "Comment":
            table_comment = r["data_type"]
    return [(0, None, None, table_comment), *out]
