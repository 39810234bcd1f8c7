"""End-to-end refresh of one environment's layer tables, resumable.

bronze <- the environment's CSV files; silver <- stored bronze; gold <- stored
silver; then the five-check gate over the stored tables. Each layer is written
with the safe replace of `sources.tables`, and its view records what it was
built from: bronze the fingerprint of the landed files, silver and gold the
version of the layer they read. A resumed run therefore rebuilds exactly the
layers that did not finish for the current input, and those after them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.operators.audit import invalid_rows
from salesstrata.operators.gate import GateFailure, check_layers, enforce
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import gold, silver
from salesstrata.sources.csv_files import bronze_from_csv, list_csv_files
from salesstrata.sources.records import load_time
from salesstrata.sources.tables import Namespace, describe, read_table, replace_table, table_exists, table_properties

WITHDRAWN_TABLE = "withdrawn_files"
QUARANTINE_TABLE = S.SILVER_TABLE + "_quarantine"
INPUT_PROP = "salesstrata.input"
SOURCE_PROP = "salesstrata.source"
VERSION_PROP = "salesstrata.version"


@dataclass
class Comments:
    """Table comments and per-column comments of the layer tables."""

    tables: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Comments:
        """From a (table_name, column_name, ordinal, comment) table; a NULL column is the table's own."""
        out = cls()
        for r in df.select("table_name", "column_name", "comment").collect():
            if r["column_name"] is None:
                out.tables[r["table_name"]] = r["comment"]
            else:
                out.columns.setdefault(r["table_name"], {})[r["column_name"]] = r["comment"]
        return out


def input_fingerprint(spark: SparkSession, landing: str) -> str:
    """Digest of the landed files' paths, sizes and modification times.

    Computed as one distributed aggregate over the file listing (no content
    is read and only one row reaches the driver): the file count, the sum of
    per-file 64-bit hashes and the newest modification time. Adding,
    removing, replacing or touching any file changes it.
    """
    listing = list_csv_files(spark, landing)
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
        F.max("modificationTime").alias("m"),
    ).collect()[0]
    return hashlib.sha256(f"{row['n']}|{row['h']}|{row['m']}".encode()).hexdigest()


def _write(spark, df, ns, name, comments: Comments, props, partition_by=None) -> str:
    replace_table(
        spark, df, ns, name,
        comment=comments.tables.get(name),
        column_comments=comments.columns.get(name, {}),
        properties=props,
        partition_by=partition_by,
    )
    return table_properties(spark, ns.table(spark, name))[VERSION_PROP]


def from_files(names: DataFrame) -> Column:
    """Whether a row's source file is one of `names` (file_name), for a join."""
    return F.element_at(F.split(S.SOURCE_PATH, "/"), -1) == names["file_name"]


def landed_lines(spark: SparkSession, landing: str, ns: Namespace) -> DataFrame:
    """Bronze rows of the landed files, without those that were withdrawn from the namespace."""
    bronze = bronze_from_csv(spark, landing, load_time())
    if not table_exists(spark, ns.table(spark, WITHDRAWN_TABLE)):
        return bronze
    names = broadcast_if_small(read_table(spark, ns, WITHDRAWN_TABLE))
    return bronze.join(names, from_files(names), "left_anti")


def gate_report(spark: SparkSession, ns: Namespace) -> DataFrame:
    """The gate over the stored layer tables, materialized as its five rows."""
    report = check_layers(
        read_table(spark, ns, S.BRONZE_TABLE), read_table(spark, ns, S.SILVER_TABLE), read_table(spark, ns, S.GOLD_TABLE)
    )
    return spark.createDataFrame(report.collect(), report.schema).orderBy("check_id")


def ingest_bronze(
    spark: SparkSession, landing: str, ns: Namespace, comments: Comments, location: str | None = None
) -> DataFrame:
    """Load the landing folder's CSV files into the namespace's bronze table."""
    ns.create(spark, location)
    fp = input_fingerprint(spark, landing)
    _write(spark, landed_lines(spark, landing, ns), ns, S.BRONZE_TABLE, comments, {INPUT_PROP: fp})
    return read_table(spark, ns, S.BRONZE_TABLE)


def refresh_environment(
    spark: SparkSession,
    landing: str,
    ns: Namespace,
    comments: Comments,
    location: str | None = None,
    resume: bool = False,
    fail: bool = True,
    silver_partition_by: list[str] | None = None,
) -> DataFrame:
    """Refresh bronze, silver and gold of one namespace from a landing folder, then gate.

    Beside silver, `silver_sales_transactions_quarantine` lists every silver
    row failing a gate or range check, one flag per check; silver keeps them.

    resume=True keeps every layer already finished for the current input.
    `silver_partition_by` (for example ["order_date"] on large tables) lays
    silver out so that date-range work on it reads only the range's files.
    With fail=True a failed check raises GateFailure (carrying the report)
    after all three tables are written; otherwise the report is returned.
    """
    ns.create(spark, location)
    fp = input_fingerprint(spark, landing)
    rebuild = not resume

    props = table_properties(spark, ns.table(spark, S.BRONZE_TABLE))
    if rebuild or props.get(INPUT_PROP) != fp:
        bronze_version = _write(
            spark, landed_lines(spark, landing, ns), ns, S.BRONZE_TABLE, comments, {INPUT_PROP: fp}
        )
        rebuild = True
    else:
        bronze_version = props[VERSION_PROP]

    props = table_properties(spark, ns.table(spark, S.SILVER_TABLE))
    if rebuild or props.get(SOURCE_PROP) != bronze_version:
        silver_df = silver(read_table(spark, ns, S.BRONZE_TABLE))
        silver_version = _write(
            spark, silver_df, ns, S.SILVER_TABLE, comments, {SOURCE_PROP: bronze_version}, silver_partition_by
        )
        rebuild = True
    else:
        silver_version = props[VERSION_PROP]

    props = table_properties(spark, ns.table(spark, QUARANTINE_TABLE))
    if rebuild or props.get(SOURCE_PROP) != silver_version:
        flagged = invalid_rows(read_table(spark, ns, S.SILVER_TABLE), keys=(S.SOURCE_PATH,))
        _write(spark, flagged, ns, QUARANTINE_TABLE, comments, {SOURCE_PROP: silver_version})

    props = table_properties(spark, ns.table(spark, S.GOLD_TABLE))
    if rebuild or props.get(SOURCE_PROP) != silver_version:
        gold_df = gold(read_table(spark, ns, S.SILVER_TABLE))
        _write(spark, gold_df, ns, S.GOLD_TABLE, comments, {SOURCE_PROP: silver_version})

    report = gate_report(spark, ns)
    if fail:
        try:
            enforce(report)
        except GateFailure as e:
            e.report = report
            raise
    return report


def refresh_named_environment(
    spark: SparkSession, name: str, environments: DataFrame, comments: Comments, landing_root: str = "", **options
) -> DataFrame:
    """Refresh the environment called `name` in the table `environments`; there is no default.

    Its row gives catalog, schema and landing folder (below `landing_root`, if
    given). `options` go to `refresh_environment`. A name that the table lacks, or
    has more than once, raises ValueError before anything is read or written.
    """
    rows = environments.where(F.col("env_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{'no' if not rows else 'more than one'} environment is called {name!r}")
    ns = Namespace(rows[0]["catalog_name"], rows[0]["schema_name"])
    return refresh_environment(spark, landing_root + rows[0]["landing_path"], ns, comments, **options)


def refresh_all_environments(
    spark: SparkSession,
    environments: DataFrame,
    landing_of,
    comments: Comments,
    location_of=None,
) -> DataFrame:
    """Refresh every environment in its own namespace; report all gate checks.

    `landing_of(env_row)` gives the folder its files land in. A failure in one
    environment does not stop or touch the others: a failed gate is in its
    report, and any other error becomes a failed check 0 with the error as name.
    """
    parts = []
    for env in sorted(environments.collect(), key=lambda r: r["env_name"]):
        ns = Namespace(env["catalog_name"], env["schema_name"])
        location = location_of(env) if location_of else None
        try:
            report = refresh_environment(spark, landing_of(env), ns, comments, location, fail=True)
        except GateFailure as e:
            report = e.report
        except Exception as e:
            reason = f"refresh failed: {type(e).__name__}: {str(e).splitlines()[0] if str(e) else ''}"
            failed = {"check_id": F.lit(0), "check_name": F.lit(reason), "observed": F.lit(None), "passed": F.lit(False)}
            report = spark.range(1).select(*(value.alias(name) for name, value in failed.items()))
        parts.append(report.select(F.lit(env["env_name"]).alias("env_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_dictionary(spark: SparkSession, ns: Namespace) -> DataFrame:
    """Name, type and comment of every column of the three layer tables, plus table comments."""
    rows = []
    for name in S.LAYER_TABLES:
        for ordinal, col, dtype, comment in describe(spark, ns, name):
            rows.append((name, ordinal, col, dtype, comment))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, comment string"
    )
