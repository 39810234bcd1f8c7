"""A content-addressed archive of web pages as WARC records.

Two Parquet tables: `payloads` holds every distinct payload once, under its SHA-256, and `records`
holds the exact header of each page's record with that digest. A join of the two gives the records
back. Of pages with the same payload, the one with the largest id is the response and the others
are revisits of it; payloads too short to be worth a reference are always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"


def header_field(record: Column, name: str) -> Column:
    """Value of a named field of WARC headers, or an empty string."""
    return F.regexp_extract(record, rf"(?m)^{name}: ([^\r\n]*)", 1)


def write_archive(pages: DataFrame, folder: str, shared_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as an archive to the new folder `folder`.

    A null html is an empty payload. A null url leaves out the target field, and line breaks in one
    are percent-encoded. Repeated rows each get a record.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2(F.encode("payload", "UTF-8"), 256), "size": F.octet_length("payload"), "sha1": F.sha1(F.encode("payload", "UTF-8"))})
    owners = rows.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
    owned = owners.where("copies > 1").select("digest", "owner")
    headers = rows.drop("payload").join(owned, "digest", "left")
    revisit = (F.col("size") >= shared_from) & (F.col("page_id") < F.col("owner"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("owner"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
    ]
    headers.select("page_id", "digest", F.concat(F.concat_ws(END, *lines), F.lit(END)).alias("header")).write.parquet(f"{folder}/records")
    # One row per payload: pages without copies as they are, of the others the owner's.
    own = F.coalesce(F.col("page_id") == F.col("owner"), F.col("owner").isNull())
    stored = rows.select("page_id", "digest", "payload").join(owned, "digest", "left").where(own)
    stored.select("digest", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: page_id, header and full payload (also of revisits).

    Raises an error for a payload that does not have the digest it is stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").dropDuplicates(["digest"])
    intact = F.sha2(F.encode("payload", "UTF-8"), 256) == F.col("digest")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    records = spark.read.parquet(f"{folder}/records")
    return records.join(payloads.select("digest", checked.alias("payload")), "digest").select("page_id", "header", "payload")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files. Revisits carry no payload there."""
    body = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", "").otherwise(F.col("payload"))
    text = F.concat("header", F.lit(END), body)
    records.select(text).write.option("lineSep", END * 2).option("compression", "gzip").text(folder)


def describe_records(records: DataFrame) -> DataFrame:
    """Digest columns of each record: page_id, payload size and SHA-1, type and what it refers to."""
    header = F.col("header")
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1(F.encode("payload", "UTF-8")).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(header, r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    )
