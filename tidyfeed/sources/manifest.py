"""The landing manifest (feed_batches): one row per delivered object of either feed.

A landing is identified by batch_id. An object delivered again lands under a new batch_id;
the first delivery of a (feed, object_key) is the one with the smallest landed_at, ties broken
by the smaller batch_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.timestamps import micros_between


def first_landings(manifest: DataFrame) -> DataFrame:
    """Per (feed, object_key): its first landing's batch_id, landed_at, file_format and deliveries."""
    first = F.min(F.struct("landed_at", "batch_id", "file_format"))
    return manifest.groupBy("feed", "object_key").agg(
        first.alias("first"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "feed",
        "object_key",
        F.col("first.batch_id").alias("batch_id"),
        F.col("first.landed_at").alias("landed_at"),
        F.col("first.file_format").alias("file_format"),
        "deliveries",
    )


def resolve_feed_objects(manifest: DataFrame, base_uri: str) -> DataFrame:
    """The URI each feed load must read: one row per distinct object, from its first landing."""
    base = base_uri.rstrip("/") + "/"
    first = first_landings(manifest)
    return first.select(
        "feed",
        "object_key",
        F.concat(F.lit(base), F.col("object_key")).alias("uri"),
        "batch_id",
        "landed_at",
        "file_format",
        "deliveries",
    )


def location(uri: Column) -> Column:
    """A URI without its scheme and with one leading slash, since Spark may spell both otherwise."""
    return F.regexp_replace(uri, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/+", "/")


def redelivered_batches(manifest: DataFrame) -> DataFrame:
    """batch_ids of landings that repeat an object already landed."""
    first = first_landings(manifest).select("feed", "object_key", F.col("batch_id").alias("first_batch"))
    return (
        manifest.join(first, ["feed", "object_key"], "inner")
        .where(F.col("batch_id") != F.col("first_batch"))
        .select("batch_id")
    )


def first_delivery_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows that did not arrive through a redelivery; rows of unknown landings are kept."""
    return rows.join(redelivered_batches(manifest), "batch_id", "left_anti").select(*rows.columns)


def duplicate_deliveries(manifest: DataFrame) -> DataFrame:
    """Objects delivered more than once, with first and last landing and all their batch_ids."""
    return (
        manifest.groupBy("feed", "object_key")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.array_sort(F.collect_list("batch_id")).alias("batch_ids"),
        )
        .where(F.col("deliveries") >= 2)
    )


def landing_row_counts(manifest: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Rows each landing delivered to its own feed's table, 0 for none."""
    order_counts = raw_orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("orders_rows"))
    customer_counts = raw_customers.groupBy("batch_id").agg(F.count(F.lit(1)).alias("customers_rows"))
    joined = manifest.join(order_counts, "batch_id", "left").join(customer_counts, "batch_id", "left")
    count = (
        F.when(F.col("feed") == "orders", F.col("orders_rows"))
        .when(F.col("feed") == "customers", F.col("customers_rows"))
    )
    return joined.select(
        "batch_id", "feed", "object_key", "landed_at", F.coalesce(count, F.lit(0)).cast("bigint").alias("row_count")
    )


def late_arrivals(raw_orders: DataFrame, manifest: DataFrame, threshold_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Order rows whose landing came more than ``threshold_seconds`` after their updated_at."""
    landed = manifest.select("batch_id", "landed_at")
    rows = raw_orders.where(F.col("updated_at").isNotNull()).select("order_id", "batch_id", "updated_at")
    lag_us = micros_between(F.col("updated_at"), F.col("landed_at"))
    return (
        rows.join(landed, "batch_id", "inner")
        .where(lag_us > F.lit(threshold_seconds * 1_000_000))
        .select(
            "order_id",
            "batch_id",
            "updated_at",
            "landed_at",
            F.floor(lag_us / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours"),
        )
    )
