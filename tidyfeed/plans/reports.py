"""Revenue reports over the clean stage tables.

Joins with customer records always come after orders are aggregated per customer, so a buyer
with a very large share of the orders is collapsed map-side and every join sees one row per
customer on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.functions.cleaning import parse_money, parse_order_date
from tidyfeed.plans import stages
from tidyfeed.plans.stages import with_stages
from tidyfeed.sources import tables

TOP_CUSTOMERS = 100


def _revenue_aggs() -> list:
    return [F.count("order_id").alias("order_count"), F.sum("line_total").alias("revenue")]


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per order day; NULL dates form one row."""
    return clean.groupBy("order_date").agg(*_revenue_aggs())


def monthly_revenue_by_status(clean: DataFrame) -> DataFrame:
    """Orders, units and revenue per order month (first day) and normalised status."""
    month = F.trunc("order_date", "month").alias("order_month")
    return clean.groupBy(month, "status").agg(
        F.count("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )


def revenue_by_sku(clean: DataFrame) -> DataFrame:
    """Orders, units and revenue per product code, compared as exact text."""
    return clean.groupBy("sku").agg(
        F.count("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    )


def revenue_by_state(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue by the state of each buyer's newest record; unknown buyers under NULL."""
    per_customer = clean.groupBy("customer_id").agg(
        F.count("order_id").alias("n"), F.sum("line_total").alias("rev")
    )
    states = latest.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("address.state").alias("state")
    )
    joined = per_customer.join(states, "customer_id", "left")
    return joined.groupBy("state").agg(
        F.count("customer_id").alias("buyers"),
        F.sum("n").alias("order_count"),
        F.sum("rev").alias("revenue"),
    )


def top_customers_by_revenue(summary: DataFrame, top: int = TOP_CUSTOMERS, sentinel: int = 0) -> DataFrame:
    """Customers ranked by revenue (rank = 1 + customers with strictly more), rank <= ``top``.

    The ``top``-th largest revenue is found with a distributed top-k, then only customers at
    or above it are ranked, so the global ranking window sees about ``top`` rows.
    """
    ranked = summary.where(F.col("customer_id") != F.lit(sentinel))
    cutoff = ranked.orderBy(F.col("total_revenue").desc()).limit(top).agg(F.min("total_revenue")).scalar()
    candidates = ranked.where(F.col("total_revenue") >= cutoff)
    window = Window.orderBy(F.col("total_revenue").desc())
    return candidates.select(
        F.rank().over(window).alias("revenue_rank"),
        "customer_id",
        "name",
        "order_count",
        "total_revenue",
    ).where(F.col("revenue_rank") <= top)


def customer_order_span(clean: DataFrame) -> DataFrame:
    """Each buyer's first and last order day, span in days, order count and revenue."""
    spans = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("order_count"),
        F.sum("line_total").alias("revenue"),
    )
    return spans.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("span_days"),
        "order_count",
        "revenue",
    )


def _usable_tags(tags: F.Column) -> F.Column:
    return F.filter(tags, lambda t: t.isNotNull() & (t != F.lit("")))


def customer_tags(latest: DataFrame) -> DataFrame:
    """One row per non-empty tag element of each newest record, with its 1-based position."""
    exploded = latest.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.posexplode("tags").alias("pos", "tag")
    )
    return exploded.where(F.col("tag").isNotNull() & (F.col("tag") != "")).select(
        "customer_id", "tag", (F.col("pos") + 1).cast("int").alias("tag_position")
    )


def tag_customer_counts(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers carrying each tag on their newest record, and how many of them bought."""
    buyers = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.lit(True).alias("bought")
    )
    customers = latest.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.array_distinct(_usable_tags(F.col("tags"))).alias("tags")
    )
    flagged = customers.join(buyers, "customer_id", "left")
    exploded = flagged.select(F.explode("tags").alias("tag"), "bought")
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("customers"), F.count("bought").alias("buyers")
    )


def tag_pairs(tags: F.Column) -> F.Column:
    """Unordered pairs of different usable tags of one list, smaller tag first."""
    distinct = F.array_sort(F.array_distinct(_usable_tags(tags)))
    n = F.size(distinct)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(distinct, i + 1, n - i),
                lambda b: F.struct(F.element_at(distinct, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<tag_a:string,tag_b:string>>"))


def tag_pair_revenue(latest: DataFrame, summary: DataFrame) -> DataFrame:
    """Customers and revenue per pair of tags carried together on a newest record."""
    customers = latest.where(F.col("customer_id").isNotNull()).select("customer_id", "tags")
    joined = customers.join(summary.select("customer_id", "total_revenue"), "customer_id", "left")
    exploded = joined.select(F.explode(tag_pairs(F.col("tags"))).alias("p"), "total_revenue")
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.coalesce("total_revenue", F.lit(0.0))).alias("revenue"),
    )


def signup_cohort_revenue(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue by buyers' sign-up month and order month, known customers only."""
    per_month = clean.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("order_id").alias("n"), F.sum("line_total").alias("rev")
    )
    cohorts = latest.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    joined = per_month.join(cohorts, "customer_id", "inner")
    return joined.groupBy("cohort_month", "order_month").agg(
        F.count("customer_id").alias("buyers"),
        F.sum("n").alias("order_count"),
        F.sum("rev").alias("revenue"),
    )


def unknown_customer_orders(clean: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Customer ids used by clean orders that the customer feed never delivered."""
    per_customer = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*_revenue_aggs())
    known = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti")


def distinct_statuses(clean: DataFrame) -> DataFrame:
    """Normalised statuses of clean orders with their order counts."""
    return clean.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))


def unparsed_order_dates(deduped: DataFrame) -> DataFrame:
    """Clean orders whose date text no layout reads, with that text."""
    usable = F.col("quantity").isNotNull() & parse_money("price").isNotNull()
    return deduped.where(usable & parse_order_date("order_date").isNull()).select(
        "order_id", F.col("order_date").alias("raw_order_date")
    )


def price_outliers(clean: DataFrame, limit: float = 5.0) -> DataFrame:
    """Orders priced further from their product's median price than ``limit`` median deviations.

    A product is its code without outer spaces and in lower case. Prices are first counted per
    product, so both medians are exact and a product with very many orders is a few rows.
    """
    product = F.lower(F.trim("sku")).alias("product")
    orders = clean.where(F.col("sku").isNotNull()).select("order_id", "sku", "price", product)
    prices = orders.groupBy("product", "price").agg(F.count("*").alias("orders"))
    usual = prices.groupBy("product").agg(F.percentile("price", 0.5, F.col("orders")).alias("usual_price"))
    distance = F.abs(F.col("price") - F.col("usual_price"))
    deviations = prices.join(usual, "product").groupBy("product", "usual_price").agg(
        F.percentile(distance, 0.5, F.col("orders")).alias("usual_deviation")
    )
    far = distance > limit * F.col("usual_deviation")
    return orders.join(deviations, "product").where(far).select("order_id", "sku", "price", "usual_price", "usual_deviation")


def revenue_subtotals(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders and revenue by month, status and buyer's state, with every subtotal and the grand total.

    ``by_month``, ``by_status`` and ``by_state`` tell a missing value (true) from a total over all (false).
    """
    per_customer = clean.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"), "status").agg(
        F.count("order_id").alias("orders"), F.sum("line_total").alias("amount")
    )
    states = latest.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("address.state").alias("state"))
    values = ("order_month", "status", "state")
    by = [(F.grouping(value) == 0).alias(f"by_{value.removeprefix('order_')}") for value in values]
    totals = per_customer.join(states, "customer_id", "left").cube(*values).agg(
        *by, F.sum("orders").alias("order_count"), F.sum("amount").alias("revenue")
    )
    return totals.select(*values, "by_month", "by_status", "by_state", "order_count", "revenue")


# --- approximate reports ------------------------------------------------------------------


def approx_distinct_buyers_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per order day (HyperLogLog++, relative error ``rsd``)."""
    return clean.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers_estimate")
    )


def approx_line_total_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line totals per status, from mergeable sketches."""
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("status").agg(q.alias("q")).select(
        "status", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_skus(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most ordered product codes with their order counts.

    One scan with map-side counting; only per-partition partial counts are shuffled, and the
    final top-k is taken per partition before a single merge.
    """
    counts = clean.groupBy("sku").agg(F.count(F.lit(1)).alias("orders_estimate"))
    return counts.orderBy(F.col("orders_estimate").desc(), F.col("sku").asc_nulls_last()).limit(top)


# --- jobs over the stored raw tables -------------------------------------------------------


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return stages.clean_orders_job(spark, root)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return stages.latest_customers_job(spark, root)


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(_clean(spark, root))


def monthly_revenue_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_status(_clean(spark, root))


def revenue_by_sku_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_sku(_clean(spark, root))


def revenue_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_state(_clean(spark, root), _latest(spark, root))


def top_customers_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_revenue(stages.customer_order_summary_job(spark, root))


def customer_order_span_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_span(_clean(spark, root))


def price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(_clean(spark, root))


def revenue_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_subtotals(_clean(spark, root), _latest(spark, root))


def customer_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_tags(_latest(spark, root))


def tag_customer_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_customer_counts(_latest(spark, root), _clean(spark, root))


def tag_pair_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_pair_revenue(_latest(spark, root), stages.customer_totals(_clean(spark, root)))


def signup_cohort_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return signup_cohort_revenue(_clean(spark, root), _latest(spark, root))


def unknown_customer_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_customer_orders(_clean(spark, root), tables.raw_customers(spark, root))


def distinct_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_statuses(_clean(spark, root))


def unparsed_order_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_order_dates(stages.dedupe_orders_job(spark, root))


def approx_distinct_buyers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_daily(_clean(spark, root))


def approx_line_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_line_total_quantiles(_clean(spark, root))


def approx_top_skus_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_skus(_clean(spark, root))


# --- the same results in DuckDB SQL (exact reports only) ------------------------------------

DAILY_REVENUE_SQL = with_stages(
    "SELECT order_date, count(order_id) AS order_count, sum(line_total) AS revenue "
    "FROM clean_orders GROUP BY order_date"
)

MONTHLY_REVENUE_BY_STATUS_SQL = with_stages(
    "SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(order_id) AS order_count, "
    "sum(quantity) AS units, sum(line_total) AS revenue FROM clean_orders GROUP BY 1, 2"
)

REVENUE_BY_SKU_SQL = with_stages(
    "SELECT sku, count(order_id) AS order_count, sum(quantity) AS units, "
    "sum(line_total) AS revenue FROM clean_orders GROUP BY sku"
)

REVENUE_BY_STATE_SQL = with_stages(
    """SELECT c.address.state AS state, count(DISTINCT o.customer_id) AS buyers,
  count(o.order_id) AS order_count, sum(o.line_total) AS revenue
FROM clean_orders o LEFT JOIN latest_customers c ON c.customer_id = o.customer_id
GROUP BY 1"""
)

TOP_CUSTOMERS_BY_REVENUE_SQL = with_stages(
    """SELECT * FROM (
  SELECT rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank, customer_id, name, order_count, total_revenue
  FROM customer_order_summary WHERE customer_id <> 0)
WHERE revenue_rank <= 100"""
)

CUSTOMER_ORDER_SPAN_SQL = with_stages(
    """SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  (max(order_date) - min(order_date))::INTEGER AS span_days, count(order_id) AS order_count,
  sum(line_total) AS revenue
FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

CUSTOMER_TAGS_SQL = with_stages(
    """SELECT customer_id, tag, tag_position FROM (
  SELECT customer_id, unnest(tags) AS tag, unnest(generate_series(1, len(tags)))::INTEGER AS tag_position
  FROM latest_customers WHERE customer_id IS NOT NULL)
WHERE tag IS NOT NULL AND tag <> ''"""
)

_TAGGED_CTE = """
tagged AS (
  SELECT DISTINCT customer_id, tag FROM (
    SELECT customer_id, unnest(tags) AS tag FROM latest_customers WHERE customer_id IS NOT NULL)
  WHERE tag IS NOT NULL AND tag <> '')"""

TAG_CUSTOMER_COUNTS_SQL = with_stages(
    """SELECT t.tag, count(*) AS customers,
  count(*) FILTER (WHERE t.customer_id IN (SELECT customer_id FROM clean_orders WHERE customer_id IS NOT NULL)) AS buyers
FROM tagged t GROUP BY t.tag""",
    _TAGGED_CTE,
)

TAG_PAIR_REVENUE_SQL = with_stages(
    """SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS customers,
  sum(coalesce(s.total_revenue, 0)) AS revenue
FROM tagged a JOIN tagged b ON a.customer_id = b.customer_id AND a.tag < b.tag
LEFT JOIN customer_order_summary s ON s.customer_id = a.customer_id
GROUP BY 1, 2""",
    _TAGGED_CTE,
)

SIGNUP_COHORT_REVENUE_SQL = with_stages(
    """SELECT date_trunc('month', c.signup_date)::DATE AS cohort_month,
  date_trunc('month', o.order_date)::DATE AS order_month,
  count(DISTINCT o.customer_id) AS buyers, count(o.order_id) AS order_count,
  sum(o.line_total) AS revenue
FROM clean_orders o JOIN latest_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2"""
)

UNKNOWN_CUSTOMER_ORDERS_SQL = with_stages(
    """SELECT customer_id, count(order_id) AS order_count, sum(line_total) AS revenue
FROM clean_orders
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""
)

DISTINCT_STATUSES_SQL = with_stages("SELECT status, count(*) AS order_count FROM clean_orders GROUP BY status")

UNPARSED_ORDER_DATES_SQL = with_stages(
    """SELECT c.order_id, d.order_date AS raw_order_date
FROM clean_orders c JOIN orders_deduped d ON d.order_id IS NOT DISTINCT FROM c.order_id
WHERE c.order_date IS NULL"""
)

PRICE_OUTLIERS_SQL = with_stages(
    """SELECT order_id, sku, price, usual_price, usual_deviation FROM deviations
JOIN priced USING (product) WHERE abs(price - usual_price) > 5 * usual_deviation""",
    """
priced AS (SELECT *, lower(trim(sku)) AS product FROM clean_orders WHERE sku IS NOT NULL),
usual AS (SELECT product, median(price) AS usual_price FROM priced GROUP BY 1),
deviations AS (SELECT product, usual_price, median(abs(price - usual_price)) AS usual_deviation FROM priced JOIN usual USING (product) GROUP BY 1, 2)""",
)

REVENUE_SUBTOTALS_SQL = with_stages(
    """SELECT order_month, status, state, grouping(order_month) = 0 AS by_month, grouping(status) = 0 AS by_status,
  grouping(state) = 0 AS by_state, count(order_id) AS order_count, sum(line_total) AS revenue
FROM (SELECT date_trunc('month', o.order_date)::DATE AS order_month, o.status, c.address.state AS state, o.order_id, o.line_total
      FROM clean_orders o LEFT JOIN latest_customers c ON c.customer_id = o.customer_id)
GROUP BY CUBE (order_month, status, state)"""
)
