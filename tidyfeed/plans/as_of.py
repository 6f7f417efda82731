"""Reports that respect what was known at a given time: monthly figures as first reported, orders
with the customer record of their day, customer records that came after their orders, and customers
whose record changed between two times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.operators.dedup import latest_by_key
from tidyfeed.plans import landings, stages
from tidyfeed.sources import tables


def monthly_revenue_restatement(raw_orders: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each order month's orders and revenue as they stood when the month ended, and as they are now.

    An order counts as reported under its newest copy landed before the first day of the next
    month. Months end between landings, so an order needs only its newest copy of each landing
    month; a copy was the newest at some month's end if every better one landed later. One pass
    over the orders therefore answers for all months.
    """
    landed = raw_orders.join(manifest.select("batch_id", "landed_at"), "batch_id", "left")
    landed = landed.withColumn("landing_month", F.trunc("landed_at", "month"))
    ties = stages.order_tie_breakers(raw_orders.columns)
    copies = latest_by_key(landed, ["order_id", "landing_month"], ["updated_at"], ties)
    newest_first = Window.partitionBy("order_id").orderBy(*[F.col(c).desc_nulls_last() for c in ["updated_at", *ties]])
    better = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    placed = copies.withColumn("is_newest", F.row_number().over(newest_first) == 1).withColumn(
        "better_month", F.min("landing_month").over(better)
    )
    clean = stages.clean_orders(placed, keep_columns=["is_newest", "landing_month", "better_month"])
    month = F.trunc("order_date", "month")
    reported = (F.col("landing_month") <= month) & (F.col("better_month").isNull() | (F.col("better_month") > month))
    judged = clean.where(F.col("order_date").isNotNull()).select(
        month.alias("order_month"),
        "order_id",
        F.col("line_total").alias("amount"),
        F.coalesce(reported, F.lit(False)).alias("reported"),
        "is_newest",
    )

    def figures(chosen: str, name: str) -> list[F.Column]:
        revenue = F.coalesce(F.sum(F.when(F.col(chosen), F.col("amount"))), F.lit(0.0))
        return [F.count(F.when(F.col(chosen), F.col("order_id"))).alias(f"{name}_orders"), revenue.alias(f"{name}_revenue")]

    counted = judged.where("reported OR is_newest")
    return counted.groupBy("order_month").agg(*figures("reported", "reported"), *figures("is_newest", "current"))


def orders_with_customer_version(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean orders with the highest customer version that had landed by the end of the order's day.

    A version counts from its landing until a higher one lands, so at most one fits an order and
    the join adds no rows. Orders without a fitting version stay, with NULLs.
    """
    higher = Window.partitionBy("customer_id").orderBy(F.desc("record_version")).rowsBetween(Window.unboundedPreceding, -1)
    versions = history.select(
        F.col("customer_id").alias("of_customer"),
        "record_version",
        F.col("address.state").alias("state"),
        "tags",
        "valid_from",
        F.min("valid_from").over(higher).alias("replaced_at"),
    )
    day_end = F.date_add("order_date", 1).cast("timestamp_ntz")
    fits = (
        (F.col("customer_id") == F.col("of_customer"))
        & (F.col("valid_from") < day_end)
        & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= day_end))
    )
    return clean.join(versions, fits, "left").select(
        "order_id", "customer_id", "order_date", "line_total", "record_version", "state", "tags"
    )


def late_customer_versions(raw_orders: DataFrame, raw_customers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Customer versions that landed after orders of that customer had landed, and how many orders.

    Orders are first reduced to their own first landing and then counted per customer and landing
    time, so a customer with very many orders meets its versions as a few rows.
    """
    landed = manifest.select("batch_id", "landed_at")
    known = raw_customers.where("customer_id IS NOT NULL AND record_version IS NOT NULL").join(landed, "batch_id")
    versions = known.groupBy("customer_id", "record_version").agg(F.min("landed_at").alias("landed_at"))
    named = raw_orders.where("customer_id IS NOT NULL").join(landed, "batch_id")
    first_seen = named.groupBy("customer_id", "order_id").agg(F.min("landed_at").alias("order_landed_at"))
    arrivals = first_seen.groupBy("customer_id", "order_landed_at").agg(F.count("order_id").alias("orders"))
    before = F.when(F.col("order_landed_at") < F.col("landed_at"), F.col("orders"))
    return (
        versions.join(arrivals, "customer_id")
        .groupBy("customer_id", "record_version", "landed_at")
        .agg(F.min("order_landed_at").alias("first_order_landed_at"), F.sum(before).alias("orders_before"))
        .where("landed_at > first_order_landed_at")
    )


COMPARED_COLUMNS = ["address", "email", "name", "signup_date", "tags"]


def customer_changes_between(raw_customers: DataFrame, manifest: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Customers with a record at ``until`` and none at ``since`` ('added') or another one ('changed').

    A customer's record at a time is the highest version landed before it (NULL loses), of equal
    versions the last landed. Deliveries of the same content are one record, landed with the first of
    them, so sending a record again changes nothing. ``changed_columns`` names the columns whose values
    differ, NULL being a value; a new version with the same values is no change.
    """
    landed = raw_customers.where("customer_id IS NOT NULL").join(manifest.select("batch_id", "landed_at"), "batch_id")
    records = landed.groupBy(*stages.CUSTOMER_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    ties = stages.customer_tie_breakers(records.columns)

    def at(time: dt.datetime) -> DataFrame:
        known = records.where(F.col("landed_at") < F.lit(time).cast("timestamp_ntz"))
        return latest_by_key(known, ["customer_id"], ["record_version", "landed_at"], ties)

    before = at(since).select("customer_id", F.struct(*COMPARED_COLUMNS).alias("before"))
    both = at(until).join(before, "customer_id", "left")
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    added = F.col("before").isNull()
    compared = both.select(
        "customer_id",
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, F.array_compact(F.array(*differing))).alias("changed_columns"),
    )
    return compared.where("changed_columns IS NULL OR size(changed_columns) > 0")


# --- jobs over the stored raw tables -------------------------------------------------------


def monthly_revenue_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_restatement(tables.raw_orders(spark, root), tables.feed_batches(spark, root))


def orders_with_customer_version_job(spark: SparkSession, root: str) -> DataFrame:
    history = landings.customer_version_history(tables.raw_customers(spark, root), tables.feed_batches(spark, root))
    return orders_with_customer_version(stages.clean_orders_job(spark, root), history)


def late_customer_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return late_customer_versions(
        tables.raw_orders(spark, root), tables.raw_customers(spark, root), tables.feed_batches(spark, root)
    )


def customer_changes_between_job(
    spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 1, 1), until: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """Customers added or changed in a year, by default 2024."""
    return customer_changes_between(tables.raw_customers(spark, root), tables.feed_batches(spark, root), since, until)


# --- the same results in DuckDB SQL ---------------------------------------------------------

# Cleans the orders anew for every month from the rows landed by its end.
MONTHLY_REVENUE_RESTATEMENT_SQL = stages.with_stages(
    """SELECT order_month, count(order_id) FILTER (WHERE reported) AS reported_orders,
  coalesce(sum(line_total) FILTER (WHERE reported), 0) AS reported_revenue,
  count(order_id) FILTER (WHERE NOT reported) AS current_orders,
  coalesce(sum(line_total) FILTER (WHERE NOT reported), 0) AS current_revenue
FROM (
  SELECT order_month, order_id, quantity * price AS line_total, true AS reported FROM reported_copies
  WHERE quantity IS NOT NULL AND price IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE, order_id, line_total, false FROM clean_orders WHERE order_date IS NOT NULL)
GROUP BY order_month""",
    f"""
dated AS (SELECT o.*, m.landed_at, date_trunc('month', {stages.ORDER_DATE_SQL.format(c="order_date")})::DATE AS own_month
          FROM raw_orders o JOIN feed_batches m ON m.batch_id = o.batch_id),
months AS (SELECT DISTINCT own_month AS order_month FROM dated WHERE own_month IS NOT NULL),
reported_copies AS (
  SELECT order_month, order_id, try_cast(quantity AS INTEGER) AS quantity, {stages.PRICE_SQL.format(c="price")} AS price FROM (
    SELECT m.order_month, d.*, row_number() OVER (PARTITION BY m.order_month, order_id ORDER BY
      updated_at DESC NULLS LAST, batch_id DESC NULLS LAST, customer_id DESC NULLS LAST, sku DESC NULLS LAST,
      quantity DESC NULLS LAST, price DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM months m JOIN dated d ON d.landed_at < m.order_month + INTERVAL 1 MONTH)
  WHERE rn = 1 AND own_month = order_month)""",
)

ORDERS_WITH_CUSTOMER_VERSION_SQL = stages.with_stages(
    f"""SELECT order_id, customer_id, order_date, line_total, record_version, state, tags FROM (
  SELECT o.order_id, o.customer_id, o.order_date, o.line_total, h.record_version, h.address.state AS state, h.tags,
    row_number() OVER (PARTITION BY o.order_id ORDER BY h.record_version DESC NULLS LAST) AS rn
  FROM clean_orders o LEFT JOIN ({landings.CUSTOMER_VERSION_HISTORY_SQL}) h
    ON h.customer_id = o.customer_id AND h.valid_from < o.order_date + INTERVAL 1 DAY)
WHERE rn = 1"""
)

LATE_CUSTOMER_VERSIONS_SQL = """WITH versions AS (
  SELECT customer_id, record_version, min(landed_at) AS landed_at FROM raw_customers JOIN feed_batches USING (batch_id)
  WHERE customer_id IS NOT NULL AND record_version IS NOT NULL GROUP BY 1, 2),
named AS (SELECT customer_id, order_id, landed_at AS seen FROM raw_orders JOIN feed_batches USING (batch_id))
SELECT v.customer_id, v.record_version, v.landed_at, min(n.seen) AS first_order_landed_at,
  count(DISTINCT n.order_id) FILTER (WHERE n.seen < v.landed_at) AS orders_before
FROM versions v JOIN named n ON n.customer_id = v.customer_id
GROUP BY ALL HAVING v.landed_at > min(n.seen)"""

# Finds the record of each time by its rank among all records landed before it.
CUSTOMER_CHANGES_BETWEEN_SQL = """WITH records AS (
  SELECT customer_id, name, email, signup_date, record_version, address, tags, min(landed_at) AS landed_at
  FROM raw_customers JOIN feed_batches USING (batch_id) WHERE customer_id IS NOT NULL GROUP BY ALL),
known AS (
  SELECT t.moment, r.*, row_number() OVER (PARTITION BY t.moment, customer_id ORDER BY record_version DESC NULLS LAST, landed_at DESC,
    name DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST, address.city DESC NULLS LAST,
    address.state DESC NULLS LAST, address.zip DESC NULLS LAST, (address IS NOT NULL) DESC, to_json(tags) DESC NULLS LAST) AS place
  FROM (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2025-01-01')) t(moment) JOIN records r ON r.landed_at < t.moment),
compared AS (
  SELECT n.customer_id, o.customer_id IS NULL AS is_new, list_filter([
    CASE WHEN n.address IS DISTINCT FROM o.address THEN 'address' END, CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
    CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
    CASE WHEN n.signup_date IS DISTINCT FROM o.signup_date THEN 'signup_date' END,
    CASE WHEN n.tags IS DISTINCT FROM o.tags THEN 'tags' END], lambda c: c IS NOT NULL) AS differing
  FROM (SELECT * FROM known WHERE place = 1 AND moment = TIMESTAMP '2025-01-01') n
  LEFT JOIN (SELECT * FROM known WHERE place = 1 AND moment = TIMESTAMP '2024-01-01') o ON o.customer_id = n.customer_id)
SELECT customer_id, CASE WHEN is_new THEN 'added' ELSE 'changed' END AS change, CASE WHEN NOT is_new THEN differing END AS changed_columns
FROM compared WHERE is_new OR len(differing) > 0"""
