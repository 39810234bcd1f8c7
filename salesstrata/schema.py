"""Column lists and types of the raw records and of the three layer tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields of a sales record, in the order of the standard file header.
RECORD_FIELDS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "region",
    "order_status",
]

RESCUED = "_rescued_data"
SOURCE_PATH = "_source_file_path"
INGESTED_AT = "_ingested_at"

BRONZE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RECORD_FIELDS]
    + [
        StructField(RESCUED, StringType()),
        StructField(SOURCE_PATH, StringType()),
        StructField(INGESTED_AT, TimestampType()),
    ]
)

# A parsed-records table: the eleven fields as text, an optional extra
# column, and the file and line each record came from.
RECORDS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RECORD_FIELDS]
    + [
        StructField("promo_code", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

UNIT_PRICE_TYPE = DecimalType(10, 2)
DISCOUNT_TYPE = DecimalType(5, 2)
GROSS_TYPE = DecimalType(21, 2)
NET_TYPE = DecimalType(27, 2)

SILVER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", UNIT_PRICE_TYPE),
        StructField("discount_pct", DISCOUNT_TYPE),
        StructField("payment_method", StringType()),
        StructField("region", StringType()),
        StructField("order_status", StringType()),
        StructField("gross_amount", GROSS_TYPE),
        StructField("net_amount", NET_TYPE),
        StructField(SOURCE_PATH, StringType()),
        StructField(INGESTED_AT, TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GRAIN = ["order_date", "region", "category"]

GOLD_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("region", StringType()),
        StructField("category", StringType()),
        StructField("total_transactions", LongType()),
        StructField("total_units_sold", LongType()),
        StructField("total_gross_revenue", DecimalType(31, 2)),
        StructField("total_net_revenue", DecimalType(37, 2)),
        StructField("avg_transaction_value", DecimalType(28, 2)),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Additive per-grain statistics from which every gold measure follows; two
# states of disjoint rows merge by adding, so gold can be kept current from
# new rows alone.
GOLD_STATE_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("region", StringType()),
        StructField("category", StringType()),
        StructField("total_transactions", LongType()),
        StructField("total_units_sold", LongType()),
        StructField("total_gross_revenue", DecimalType(31, 2)),
        StructField("total_net_revenue", DecimalType(37, 2)),
        StructField("net_count", LongType()),
    ]
)

# Layer table names, as written in every environment's namespace.
BRONZE_TABLE = "bronze_sales_transactions"
SILVER_TABLE = "silver_sales_transactions"
GOLD_TABLE = "gold_sales_summary"
LAYER_TABLES = [BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE]

COMPLETED = "COMPLETED"
