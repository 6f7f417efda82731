"""Jobs over the landing manifest: object resolution, redeliveries, late rows, version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.functions.timestamps import micros_between
from tidyfeed.operators.dedup import latest_by_key
from tidyfeed.plans import stages
from tidyfeed.session import work_dir
from tidyfeed.sources import manifest as M
from tidyfeed.sources import tables

# Where the landed objects of the shop's feeds live.
LANDING_BASE_URI = "s3a://shop-landing"


def customer_version_history(raw_customers: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per (customer_id, record_version): the record, when it first landed, until when
    it was current and whether it still is.

    Versions are reduced per pair map-side before the per-customer window, so the window sees
    only a customer's few distinct versions.
    """
    rows = raw_customers.where(F.col("customer_id").isNotNull() & F.col("record_version").isNotNull())
    landed = rows.join(manifest.select("batch_id", "landed_at"), "batch_id", "left")
    return with_validity(customer_versions(landed)).drop("batch_id")


def customer_versions(landed: DataFrame) -> DataFrame:
    """One whole record per (customer_id, record_version), with its batch_id and the smallest
    ``landed_at`` of all rows of that version as ``valid_from``."""
    version = ["customer_id", "record_version"]
    first_landed = landed.groupBy(*version).agg(F.min("landed_at").alias("valid_from"))
    records = latest_by_key(landed.select(*stages.CUSTOMER_COLUMNS, "batch_id"), version, [], stages.customer_tie_breakers())
    return records.join(first_landed, version)


def with_validity(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the start of the customer's next higher version, and ``is_current``."""
    later = Window.partitionBy("customer_id").orderBy("record_version")
    return versions.select(
        "customer_id",
        "record_version",
        "name",
        "email",
        "signup_date",
        "address",
        "tags",
        "batch_id",
        "valid_from",
        F.lead("valid_from").over(later).alias("valid_to"),
        F.lead("record_version").over(later).isNull().alias("is_current"),
    )


def landing_lag_profile(raw_orders: DataFrame, manifest: DataFrame, late_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """How late each orders landing delivered its rows: per landing, rows, rows with a time,
    rows later than ``late_seconds``, and the smallest and largest lag in whole hours.

    Rows are counted per batch_id map-side first, so the join with the manifest sees one row
    per landing.
    """
    landed = manifest.where(F.col("feed") == "orders").select("batch_id", "object_key", "landed_at")
    per_row = raw_orders.join(landed.select("batch_id", "landed_at"), "batch_id", "inner").select(
        "batch_id", micros_between(F.col("updated_at"), F.col("landed_at")).alias("lag_us")
    )
    stats = per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("lag_us").alias("timed_rows"),
        F.count_if(F.col("lag_us") > F.lit(late_seconds * 1_000_000)).alias("late_rows"),
        F.floor(F.min("lag_us") / F.lit(3_600_000_000)).cast("bigint").alias("min_lag_hours"),
        F.floor(F.max("lag_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_lag_hours"),
    )
    return landed.join(stats, "batch_id", "left").select(
        "batch_id",
        "object_key",
        "landed_at",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("timed_rows", F.lit(0)).alias("timed_rows"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        "min_lag_hours",
        "max_lag_hours",
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- jobs over the stored raw tables -------------------------------------------------------


def resolve_feed_objects_job(spark: SparkSession, root: str) -> DataFrame:
    return M.resolve_feed_objects(tables.feed_batches(spark, root), LANDING_BASE_URI)


def duplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return M.duplicate_deliveries(tables.feed_batches(spark, root))


def first_delivery_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return M.first_delivery_rows(tables.raw_orders(spark, root), tables.feed_batches(spark, root))


def landing_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.landing_row_counts(
        tables.feed_batches(spark, root), tables.raw_orders(spark, root), tables.raw_customers(spark, root)
    )


def late_arrivals_report_job(spark: SparkSession, root: str) -> DataFrame:
    return M.late_arrivals(tables.raw_orders(spark, root), tables.feed_batches(spark, root))


def landing_lag_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_lag_profile(tables.raw_orders(spark, root), tables.feed_batches(spark, root))


def customer_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    history = customer_version_history(tables.raw_customers(spark, root), tables.feed_batches(spark, root))
    return write_table(history, f"{work_dir(spark, 'customer_version_history')}/history")


# --- the same results in DuckDB SQL ---------------------------------------------------------

RESOLVE_FEED_OBJECTS_SQL = """SELECT feed, object_key, 's3a://shop-landing/' || object_key AS uri,
  first.batch_id AS batch_id, first.landed_at AS landed_at, first.file_format AS file_format, deliveries
FROM (SELECT feed, object_key, min({'landed_at': landed_at, 'batch_id': batch_id, 'file_format': file_format}) AS first,
        count(*) AS deliveries
      FROM feed_batches GROUP BY feed, object_key)"""

DUPLICATE_DELIVERIES_SQL = """SELECT feed, object_key, count(*) AS deliveries, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at, list_sort(list(batch_id)) AS batch_ids
FROM feed_batches GROUP BY feed, object_key HAVING count(*) >= 2"""

FIRST_DELIVERY_ORDERS_SQL = """SELECT o.* FROM raw_orders o
WHERE o.batch_id NOT IN (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY feed, object_key ORDER BY landed_at, batch_id) AS rn
    FROM feed_batches) WHERE rn > 1)"""

LANDING_ROW_COUNTS_SQL = """SELECT m.batch_id, m.feed, m.object_key, m.landed_at,
  CASE m.feed WHEN 'orders' THEN (SELECT count(*) FROM raw_orders o WHERE o.batch_id = m.batch_id)
              WHEN 'customers' THEN (SELECT count(*) FROM raw_customers c WHERE c.batch_id = m.batch_id)
              ELSE 0 END AS row_count
FROM feed_batches m"""

LATE_ARRIVALS_REPORT_SQL = """SELECT o.order_id, o.batch_id, o.updated_at, m.landed_at,
  floor(date_diff('microsecond', o.updated_at, m.landed_at) / 3600000000)::BIGINT AS lag_hours
FROM raw_orders o JOIN feed_batches m ON m.batch_id = o.batch_id
WHERE o.updated_at IS NOT NULL AND date_diff('microsecond', o.updated_at, m.landed_at) > 604800000000"""

CUSTOMER_VERSION_HISTORY_SQL = """WITH pairs AS (
  SELECT * FROM raw_customers WHERE customer_id IS NOT NULL AND record_version IS NOT NULL),
rec AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, record_version ORDER BY
    batch_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST,
    address.city DESC NULLS LAST, address.state DESC NULLS LAST, address.zip DESC NULLS LAST,
    (address IS NOT NULL) DESC NULLS LAST, to_json(tags) DESC NULLS LAST) AS rn
  FROM pairs) WHERE rn = 1),
vf AS (SELECT p.customer_id, p.record_version, min(m.landed_at) AS valid_from
       FROM pairs p LEFT JOIN feed_batches m ON m.batch_id = p.batch_id GROUP BY 1, 2)
SELECT r.customer_id, r.record_version, r.name, r.email, r.signup_date, r.address, r.tags, v.valid_from,
  lead(v.valid_from) OVER (PARTITION BY r.customer_id ORDER BY r.record_version) AS valid_to,
  lead(r.record_version) OVER (PARTITION BY r.customer_id ORDER BY r.record_version) IS NULL AS is_current
FROM rec r JOIN vf v ON v.customer_id = r.customer_id AND v.record_version = r.record_version"""

LANDING_LAG_PROFILE_SQL = """SELECT m.batch_id, m.object_key, m.landed_at,
  count(o.batch_id) AS row_count,
  count(o.updated_at) AS timed_rows,
  count(*) FILTER (WHERE date_diff('microsecond', o.updated_at, m.landed_at) > 604800000000) AS late_rows,
  floor(min(date_diff('microsecond', o.updated_at, m.landed_at)) / 3600000000)::BIGINT AS min_lag_hours,
  floor(max(date_diff('microsecond', o.updated_at, m.landed_at)) / 3600000000)::BIGINT AS max_lag_hours
FROM feed_batches m LEFT JOIN raw_orders o ON o.batch_id = m.batch_id
WHERE m.feed = 'orders'
GROUP BY m.batch_id, m.object_key, m.landed_at"""
