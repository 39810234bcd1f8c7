"""Data-quality audits of raw records, silver rows and delivered files.

Every audit is expressed as aggregations whose partial step runs before the
shuffle, so a key holding a large share of rows (a walk-in customer, a
re-sent order, one huge file) is collapsed map-side instead of landing in one
task. Joins against the per-file table happen after aggregation where the
semantics allow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata import schema as S
from salesstrata.functions.parsing import parse_date, parse_decimal, parse_int
from salesstrata.operators.joins import broadcast_if_small
from salesstrata.operators.layers import by_status
from salesstrata.operators.profile import order_by_measure
from salesstrata.operators.sequence import consecutive_pairs


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c).cast("decimal(20,0)")
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000).cast("decimal(20,0)")).cast("int"))


# Raw column -> its silver cast, for the cast-failure audit.
CAST_RULES = {
    "order_date": parse_date,
    "quantity": parse_int,
    "unit_price": lambda c: parse_decimal(c, 10, 2),
    "discount_pct": lambda c: parse_decimal(c, 5, 2),
}


def cast_failures(records: DataFrame) -> DataFrame:
    """Distinct non-NULL raw values that the silver casts turn into NULL, with counts."""
    candidates = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                (F.col(name).isNotNull() & rule(name).isNull()).alias("failed"),
            )
            for name, rule in CAST_RULES.items()
        ]
    )
    failing = records.select(F.explode(F.filter(candidates, lambda s: s["failed"])).alias("f"))
    return failing.groupBy(
        F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value")
    ).agg(F.count(F.lit(1)).alias("failure_count"))


INVALID_FLAGS = [
    "null_order_id",
    "null_order_date",
    "null_net_amount",
    "invalid_quantity",
    "invalid_unit_price",
    "invalid_discount",
    "negative_net_amount",
]


def invalid_flags() -> dict[str, Column]:
    """Gate and range checks of a silver row; a NULL value is not a range violation."""
    return {
        "null_order_id": F.col("order_id").isNull(),
        "null_order_date": F.col("order_date").isNull(),
        "null_net_amount": F.col("net_amount").isNull(),
        "invalid_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        "invalid_unit_price": F.coalesce(F.col("unit_price") <= 0, F.lit(False)),
        "invalid_discount": F.coalesce(
            (F.col("discount_pct") < 0) | (F.col("discount_pct") > 100), F.lit(False)
        ),
        "negative_net_amount": F.coalesce(F.col("net_amount") < 0, F.lit(False)),
    }


def any_flag(flags: dict[str, Column]) -> Column:
    """True when any of the (never NULL) flags holds."""
    out = None
    for c in flags.values():
        out = c if out is None else out | c
    return out


def invalid_rows(silver_keyed: DataFrame, keys: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Silver rows failing at least one check, one boolean per check (no shuffle)."""
    flags = invalid_flags()
    return silver_keyed.where(any_flag(flags)).select(
        *keys, "order_id", *[c.alias(n) for n, c in flags.items()]
    )


DOMAIN_COLUMNS = ["category", "payment_method", "region", "order_status"]


def domain_violations(silver_df: DataFrame, domains: DataFrame) -> DataFrame:
    """Non-NULL silver values outside the documented lists, with row counts.

    Values are counted first (partial aggregation), and only the distinct
    values meet the small list of allowed values.
    """
    stacked = silver_df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DOMAIN_COLUMNS])
        )
    ).where(F.col("value").isNotNull())
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    allowed = broadcast_if_small(
        domains.select(
            F.col("column_name").alias("d_column"), F.col("allowed_value").alias("d_value")
        ).distinct()
    )
    return counted.join(
        allowed,
        (counted["column_name"] == allowed["d_column"]) & (counted["value"] == allowed["d_value"]),
        "left_anti",
    )


def schema_drift(files: DataFrame, expected: Sequence[str] = tuple(S.RECORD_FIELDS)) -> DataFrame:
    """Files whose header names differ from the expected list: missing, extra, reordered."""
    exp = F.array(*[F.lit(c) for c in expected])
    names = F.transform(F.split(F.col("header_line"), ",", -1), lambda x: F.trim(x))
    with_names = files.select("file_name", "environment", names.alias("names"))
    present_in_header_order = F.filter("names", lambda x: F.array_contains(exp, x))
    present_in_expected_order = F.filter(exp, lambda x: F.array_contains(F.col("names"), x))
    return with_names.where(F.col("names") != exp).select(
        "file_name",
        "environment",
        F.filter(exp, lambda x: ~F.array_contains(F.col("names"), x)).alias("missing_columns"),
        F.filter("names", lambda x: ~F.array_contains(exp, x)).alias("extra_columns"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
    )


def delivery_lateness(records: DataFrame, files: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Per file: date span, unparsed dates and records older than the lag at delivery.

    Records are first reduced to (file, order_date) counts, which bounds the
    join input by files x dates however many records a file carries.
    """
    per_date = (
        records.select("source_file", parse_date("order_date").alias("d"))
        .groupBy("source_file", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    f = files.select("file_name", "environment", utc_date("delivered_at").alias("delivered_date"))
    j = f.join(per_date, f["file_name"] == per_date["source_file"], "left")
    late = F.col("d") < F.date_sub(F.col("delivered_date"), max_lag_days)
    return j.groupBy("file_name", "environment", "delivered_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.sum(F.when(F.col("d").isNull() & F.col("n").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("unparsed_dates"),
        F.min("d").alias("min_order_date"),
        F.max("d").alias("max_order_date"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_records"),
    )


def rows_per_source_file(records: DataFrame, malformed: DataFrame, files: DataFrame) -> DataFrame:
    """Records and malformed lines contributed by each delivered file (zeros included)."""
    rc = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count"))
    mc = malformed.groupBy(F.col("source_file").alias("m_file")).agg(
        F.count(F.lit(1)).alias("malformed_count")
    )
    f = files.select("file_name", "environment", "delivered_at")
    j = f.join(rc, f["file_name"] == rc["source_file"], "left").join(
        mc, f["file_name"] == mc["m_file"], "left"
    )
    return j.select(
        "file_name",
        "environment",
        "delivered_at",
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce("malformed_count", F.lit(0)).cast("bigint").alias("malformed_count"),
    )


def duplicate_order_ids(records: DataFrame) -> DataFrame:
    """Raw order ids held by two or more records, with versions and files spanned."""
    others = F.struct(*[c for c in S.RECORD_FIELDS if c != "order_id"])
    # JSON with its NULLs tells any two versions apart; only its digest is shuffled, not the texts.
    version = F.unhex(F.sha2(F.to_json(others, {"ignoreNullFields": "false"}), 256))
    return (
        records.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(version).alias("version_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .where(F.col("record_count") >= 2)
    )


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of two or more records equal in all eleven fields (NULL equals NULL).

    Equal records have equal hashes. Dealt by hash, they are counted with their files where they are,
    so that the texts are shuffled only once.
    """
    dealt = records.select(*S.RECORD_FIELDS, "source_file", F.xxhash64(*S.RECORD_FIELDS).alias("hash")).repartition("hash")
    return (
        dealt.groupBy("hash", *S.RECORD_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .where(F.col("copies") >= 2)
        .drop("hash")
    )


def with_delivery(records: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each record's file delivered_at (checked broadcast of the file table)."""
    f = broadcast_if_small(files.select(F.col("file_name"), F.col("delivered_at")))
    return records.join(f, records["source_file"] == f["file_name"], "left").drop("file_name")


def status_transitions(records_delivered: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) over successive deliveries of each order id."""
    src = records_delivered.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "delivered_at",
        "source_file",
        "line_no",
        F.upper(F.trim("order_status")).alias("status"),
    )
    pairs = consecutive_pairs(src, "order_id", ["delivered_at", "source_file", "line_no"], "status")
    return pairs.select(
        F.col("from_value").alias("from_status"),
        F.col("to_value").alias("to_status"),
        F.col("transitions").cast("bigint"),
    )


LATEST_ORDER = ["_delivered_at", "source_file", "line_no"]


def latest_by_order(silver_delivered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep, per non-NULL order_id, the silver row of its latest delivery.

    Latest = greatest (delivered_at, source_file, line_no). `max_by` is an
    ordinary aggregate with a partial step, so an order id re-sent many
    times is reduced map-side; the whole row comes from one record.
    The ordering columns are kept so that later merges stay exact. `by` names
    columns that follow from the order id and by which rows are dealt already.
    """
    keep = [c for c in silver_delivered.columns if c not in ("order_id", *by)]
    return (
        silver_delivered.where(F.col("order_id").isNotNull())
        .groupBy(*by, "order_id")
        .agg(F.max_by(F.struct(*keep), F.struct(*LATEST_ORDER)).alias("r"))
        .select(*by, "order_id", "r.*")
    )


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming silver rows into a stored latest-by-order table.

    Idempotent (merging the same file twice changes nothing) and independent
    of merge order, because the winner is chosen by the delivery key alone.
    """
    return latest_by_order(stored.unionByName(incoming.select(*stored.columns)))


def approx_key_cardinality(silver_df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Exact row count beside HyperLogLog++ estimates of distinct keys.

    rsd=0.015 selects 2^13 registers, a standard error of about 1.2%, so a
    5% error bound sits about four standard errors out. The sketches merge
    map-side, so only a few kilobytes per partition are shuffled.
    """
    return silver_df.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_order_ids"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_name", rsd).cast("double").alias("approx_products"),
    )


def net_amount_quantiles(silver_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of completed net amounts per category (rank error <= n/accuracy)."""
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        by_status(silver_df)
        .where(F.col("net_amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "category",
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def top_customers(silver_df: DataFrame, k: int = 20) -> DataFrame:
    """Top k customers by completed net revenue, ties by customer_id; ranked 1..k.

    Per-customer sums are partially aggregated; the top k is a per-partition
    bounded heap (TakeOrderedAndProject), so only k rows per partition move.
    """
    per_customer = (
        by_status(silver_df)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("net_amount").cast("decimal(38,2)").alias("net_revenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    top = order_by_measure(per_customer, "net_revenue", ties=["customer_id"]).limit(k)
    w = Window.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "net_revenue", "transactions"
    )


def invalid_rows_per_file(silver_keyed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: its records, the rows failing each check, and rows failing any.

    Flags are summed per file first (partial aggregation), so only one row
    per file meets the file table; files without records show zeros.
    """
    flags = invalid_flags()
    per_file = silver_keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("record_count"),
        *[F.sum(c.cast("int")).alias(n) for n, c in flags.items()],
        F.sum(any_flag(flags).cast("int")).alias("flagged_rows"),
    )
    f = files.select("file_name", "environment")
    j = f.join(per_file, f["file_name"] == per_file["source_file"], "left")
    measures = ["record_count", *flags, "flagged_rows"]
    return j.select(
        "file_name", "environment", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )
