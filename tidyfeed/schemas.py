"""Declared schemas of the feeds and the tables built from them.

Every field is nullable: the feeds are dirty and the jobs must keep NULLs visible.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADDRESS = StructType(
    [
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip", StringType()),
    ]
)

# The orders feed as a landed file carries it: no landing id.
ORDERS_FEED = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("sku", StringType()),
        StructField("quantity", LongType()),
        StructField("price", StringType()),
        StructField("status", StringType()),
        StructField("order_date", StringType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

# The raw orders table: the feed plus the landing that delivered each row.
RAW_ORDERS = StructType(ORDERS_FEED.fields + [StructField("batch_id", LongType())])

CUSTOMERS_FEED = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("signup_date", DateType()),
        StructField("record_version", LongType()),
        StructField("address", ADDRESS),
        StructField("tags", ArrayType(StringType())),
    ]
)

RAW_CUSTOMERS = StructType(CUSTOMERS_FEED.fields + [StructField("batch_id", LongType())])

FEED_BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("feed", StringType()),
        StructField("object_key", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("file_format", StringType()),
        StructField("byte_size", LongType()),
    ]
)

ORDERS_DEDUPED = StructType([f for f in ORDERS_FEED.fields if f.name != "updated_at"])

CLEAN_ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("sku", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("status", StringType()),
        StructField("order_date", DateType()),
        StructField("line_total", DoubleType()),
    ]
)

CUSTOMER_ORDER_SUMMARY = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("name", StringType()),
        StructField("order_count", LongType()),
        StructField("total_revenue", DoubleType()),
    ]
)

TAG_REVENUE = StructType([StructField("tag", StringType()), StructField("revenue", DoubleType())])

TABLE_COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])

