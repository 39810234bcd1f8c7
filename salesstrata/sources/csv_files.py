"""Delivered CSV files: header-bound raw scan, rescued lines and the bronze load.

Files in one landing folder may differ in header: columns can be reordered
or extra columns added. Fields therefore bind by header name. The header of
every file is found first; files sharing a header are read together by
Spark's CSV reader with an all-text schema built from that header, and the
groups are stacked by name. Lines whose field count differs from their
header's are kept whole in a corrupt-record column instead of being dropped.

Reading stays splittable (no multi-line records), so large files are read
by many tasks; the only driver-side work is the list of distinct headers
and the file list, which Spark's file index holds anyway.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesstrata import schema as S
from salesstrata.session import merge_small_tasks, shorten_listings
from salesstrata.sources.records import load_time

# Null marker that never occurs in delivered text. With it an empty unquoted
# field still reads as NULL while a quoted empty field ("") stays ''.
NULL_MARKER = "\u0000"
CORRUPT = "_corrupt_record"
EXTRA = "_extra_columns"


def file_path(c: str = "_metadata.file_path"):
    """A scanned file's path as plain text.

    Spark gives the path percent-encoded (a space as %20); lineage should
    end in the file's real name. URI encoding never writes a space as '+',
    so a literal '+' is protected before decoding. Every row has its path,
    so only paths with an encoded character are decoded.
    """
    raw = F.col(c)
    decoded = F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
    return F.when(raw.contains("%"), decoded).otherwise(raw)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


#: Schemes that pyarrow opens under the same name as Spark.
PEEKED = {"file", "hdfs", "gs"}
#: Names that Spark's file readers match: either case.
CSV_NAMES = "*.[cC][sS][vV]"


def literal_paths(paths: str | Sequence[str]) -> list[str]:
    """Paths whose names Spark takes as they are: it would read `s[1].csv` as a pattern."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in _as_list(paths)]


def header_names(header_line: str) -> list[str]:
    """Column names of a header line, read with CSV quoting rules, surrounding spaces removed.

    Quoted names ("order_id") lose their quotes, and a leading UTF-8
    byte-order mark (written by some spreadsheet exports) is not part of
    the first name.
    """
    fields = next(csv.reader([header_line.lstrip("\ufeff")]), [""])
    return [n.strip(" ") for n in fields]


def _first_line_reader():
    """Build the per-batch reader inside a factory so Python workers receive it by
    value and need only pandas and pyarrow, not this package."""

    def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Read the first line with text of each listed file (a few KB per file, not the file)."""
        import re
        from urllib.parse import quote

        from pyarrow import fs as pafs

        for b in batches:
            out = []
            for path in b["path"]:
                if path.startswith("file:"):
                    filesystem, inner = pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
                else:
                    # Listed paths are not percent-encoded; a URI parser needs them to be.
                    filesystem, inner = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
                with filesystem.open_input_stream(inner) as stream:
                    head, chunk = b"", b"\n"
                    while chunk and b"\n" not in head:
                        chunk = stream.read(65536)
                        head = re.sub(rb"^[\x00-\x20]*\n", b"", head + chunk)  # blank lines before the header
                line = head.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8")
                out.append(line)
            yield pd.DataFrame({"path": b["path"], "header_line": out, "length": b["length"]})

    return _first_lines


def list_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per CSV file under the given folders or files (listing only, no content read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", CSV_NAMES)
        .option("recursiveFileLookup", "true")
        .load(literal_paths(paths))
        .select("path", "modificationTime", "length")
    )
    return merge_small_tasks(listing, 0)


def file_headers(spark: SparkSession, paths: str | Sequence[str], method: str = "auto") -> DataFrame:
    """(path, header_line, length) for every CSV file; the header is the first line that is not blank.

    method='peek' reads only the first line of each file in parallel tasks,
    so its cost grows with the number of files, not their size; it needs a
    filesystem that pyarrow can open (local, HDFS, S3, GCS). method='scan'
    is pure Spark: it scans the text and keeps the first line of each file.
    method='auto' peeks where pyarrow knows the scheme of every path and scans otherwise.
    """
    if method == "auto":
        schemes = {p.split(":", 1)[0] if ":" in p.split("/", 1)[0] else "file" for p in _as_list(paths)}
        method = "peek" if schemes <= PEEKED else "scan"
    if method == "peek":
        listing = list_csv_files(spark, paths).select("path", "length")
        return listing.mapInPandas(_first_line_reader(), "path string, header_line string, length long")
    if method == "scan":
        lines = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", CSV_NAMES)
            .text(literal_paths(paths))
            .select(
                file_path().alias("path"),
                F.col("_metadata.file_block_start").alias("start"),
                F.col("_metadata.file_size").alias("length"),
                F.monotonically_increasing_id().alias("pos"),
                "value",
            )
        )
        # Rows of one split keep file order, so the header is the smallest
        # position among the rows of the split that starts the file.
        return lines.where((F.col("start") == 0) & F.col("value").rlike(r"[^\x00-\x20]")).groupBy("path").agg(
            F.min_by("value", "pos").alias("header_line"), F.max("length").alias("length")
        )
    raise ValueError(f"unknown header method {method!r}")


def _unique(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        if n in seen:
            seen[n] += 1
            out.append(f"{n}__{seen[n]}")
        else:
            seen[n] = 0
            out.append(n)
    return out


def _read_group(spark: SparkSession, header_line: str, files: list[str]) -> DataFrame:
    names = _unique(header_names(header_line))
    # Columns have a number as name: headers may hold names that differ in case only.
    column = {n: f"c{k}" for k, n in enumerate(names)}
    schema = StructType([StructField(c, StringType()) for c in column.values()] + [StructField(CORRUPT, StringType())])
    paths = literal_paths(files)
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("columnPruning", "false")
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("multiLine", "false")
        .option("encoding", "UTF-8")
        .csv(paths)
    )
    extra = [n for n in names if n not in S.RECORD_FIELDS]
    extra_json = (
        F.to_json(F.struct(*[F.col(column[n]).alias(n) for n in extra]), {"ignoreNullFields": "false"})
        if extra
        else F.lit(None).cast("string")
    )
    # Spark refuses a CSV scan whose only referenced column is the corrupt
    # record. Tying the corrupt text to the first header column (an empty
    # substring of it) keeps that column in every scan without changing the text.
    # Lines that did parse, nearly all, are spared that work.
    first = F.col("c0")
    corrupt = F.when(F.col(CORRUPT).isNotNull(), F.concat(F.col(CORRUPT), F.coalesce(F.substring(first, 1, 0), F.lit(""))))
    records = df.select(
        *[(F.col(column[c]) if c in names else F.lit(None).cast("string")).alias(c) for c in S.RECORD_FIELDS],
        corrupt.alias(CORRUPT),
        extra_json.alias(EXTRA),
        file_path().alias(S.SOURCE_PATH),
    )
    # The CSV reader passes over blank lines; they are lines that are no records like any other.
    # They sort before the first visible character, which spares all other lines the pattern.
    blank = spark.read.text(paths).where((F.col("value") < "!") & F.col("value").rlike(r"^[\x00-\x20]*$"))
    return records.unionByName(blank.select(F.col("value").alias(CORRUPT), file_path().alias(S.SOURCE_PATH)), allowMissingColumns=True)


def read_raw_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    headers: DataFrame | None = None,
    header_method: str = "auto",
) -> DataFrame:
    """Every line after each file's header, fields bound by header name, all text.

    Columns: the eleven record fields, `_corrupt_record` (the line's text
    when its field count differs from the header's), `_extra_columns`
    (JSON of columns beyond the eleven, for files that have them) and
    `_source_file_path`. `headers` may supply (path, header_line) from a
    delivery manifest to skip header discovery; with each file's length too,
    small files are read many to a task.
    """
    hdr = headers if headers is not None else file_headers(spark, paths, header_method)
    # The file list is what Spark's file index keeps on the driver for any
    # read; it arrives as plain rows, grouped by header here, so no task
    # ever builds a list of all files.
    groups: dict[str, list[str]] = {}
    size = 0 if "length" in hdr.columns else None
    for r in hdr.select("header_line", "path", *(["length"] if size == 0 else [])).collect():
        # A file without any text has no header and holds no lines to read.
        if r["header_line"].strip():
            groups.setdefault(r["header_line"], []).append(r["path"])
            size = None if size is None else size + r["length"]
    if not groups:
        fields = [StructField(c, StringType()) for c in [*S.RECORD_FIELDS, CORRUPT, EXTRA, S.SOURCE_PATH]]
        return spark.createDataFrame([], StructType(fields))
    shorten_listings(spark)
    parts = [_read_group(spark, h, sorted(files)) for h, files in sorted(groups.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if size is None else merge_small_tasks(out, size)


def raw_records(raw: DataFrame) -> DataFrame:
    """Well-formed records only, the eleven fields as text."""
    return raw.where(F.col(CORRUPT).isNull()).select(*S.RECORD_FIELDS)


def rescued_lines(raw: DataFrame) -> DataFrame:
    """Quarantine of lines that did not parse: (file_name, raw_line)."""
    return raw.where(F.col(CORRUPT).isNotNull()).select(
        F.element_at(F.split(F.col(S.SOURCE_PATH), "/"), -1).alias("file_name"),
        F.col(CORRUPT).alias("raw_line"),
    )


def bronze_from_raw(raw: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """The bronze shape: malformed lines have all fields NULL and their text in _rescued_data."""
    at = ingested_at or load_time()
    bad = F.col(CORRUPT).isNotNull()
    return raw.select(
        *[F.when(~bad, F.col(c)).alias(c) for c in S.RECORD_FIELDS],
        F.coalesce(F.col(CORRUPT), F.col(EXTRA)).alias(S.RESCUED),
        F.col(S.SOURCE_PATH),
        F.lit(at).cast("timestamp").alias(S.INGESTED_AT),
    )


def bronze_from_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    ingested_at: dt.datetime | None = None,
    headers: DataFrame | None = None,
    header_method: str = "auto",
) -> DataFrame:
    """Bronze rows of the CSV files under `paths`: one row per line after each header."""
    return bronze_from_raw(read_raw_csv(spark, paths, headers, header_method), ingested_at)
