"""The cleaning stages: newest order copies, clean orders, newest customer records, the
per-customer order summary and revenue per customer tag.

Each stage is a ``DataFrame -> DataFrame`` function; ``*_job(spark, root)`` functions read the
raw tables stored under ``root`` and return the stage result. The ``*_SQL`` constants state the
same results in DuckDB SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.cleaning import MONEY_STRIP, normalize_status, parse_money, parse_order_date
from tidyfeed.operators.dedup import latest_by_key
from tidyfeed.sources import tables
from tidyfeed.sources.sql import run_sql

ORDER_CONTENT = ["customer_id", "sku", "quantity", "price", "status", "order_date"]
DEDUPED_COLUMNS = ["order_id", *ORDER_CONTENT]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "signup_date", "record_version", "address", "tags"]

# Copies that tie on updated_at are told apart by the later landing id, then by content, so the
# same copy wins however the data is partitioned.
ORDER_TIE_BREAKERS = ["batch_id", *ORDER_CONTENT]


def order_tie_breakers(columns: list[str]) -> list[str]:
    """Tie-breakers for order copies of equal updated_at, among the columns present."""
    return [c for c in ORDER_TIE_BREAKERS if c in columns]


def customer_tie_breakers(columns: list[str] | None = None) -> list:
    """Tie-breakers for customer records of equal version; scalar values only.

    The landing id comes first when the rows carry one (a later landing wins).
    """
    landing = [F.col("batch_id")] if columns is None or "batch_id" in columns else []
    return landing + [
        F.col("name"),
        F.col("email"),
        F.col("signup_date"),
        F.col("address.city"),
        F.col("address.state"),
        F.col("address.zip"),
        F.col("address").isNotNull(),
        F.to_json(F.col("tags")),
    ]


def exact_sum(amount: F.Column) -> F.Column:
    """Sum of money amounts as a decimal with nine places; amounts of 30 digits or more are left out."""
    return F.try_sum(amount.try_cast("decimal(38,9)"))


def money_sum(amount: F.Column) -> F.Column:
    """Sum of money amounts, unrounded and the same in whatever order they are added.

    If an amount or the total has 30 digits or more, that group is summed as floating-point numbers.
    """
    all_fit = F.count(amount.try_cast("decimal(38,9)")) == F.count(amount)
    return F.coalesce(F.when(all_fit, exact_sum(amount).cast("double")), F.sum(amount))


def dedupe_orders(raw_orders: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """The newest copy of each order by ``updated_at`` (NULL loses), taken whole.

    All NULL order ids form one group. Repeated rows and redelivered landings change nothing.
    ``updated_at`` and ``batch_id`` are dropped unless listed in ``keep_columns``.
    """
    newest = latest_by_key(raw_orders, ["order_id"], ["updated_at"], order_tie_breakers(raw_orders.columns))
    return newest.select(*(keep_columns or DEDUPED_COLUMNS))


def clean_orders(
    deduped: DataFrame,
    strict: bool = False,
    blank_status_as_null: bool = False,
    money_strip: str = MONEY_STRIP,
    keep_columns: list[str] | None = None,
) -> DataFrame:
    """Typed, normalised, usable orders with their line totals.

    Orders without a quantity or a readable price are dropped; zero and negative values stay.
    Unparseable dates become NULL and the order stays. With ``strict`` the job fails on a
    present price that cannot be read (see :func:`tidyfeed.plans.checks.assert_prices_readable`).
    ``money_strip`` is the pattern of characters removed from price text before it is read.
    ``keep_columns`` are further columns to carry along unchanged.
    """
    if strict:
        from tidyfeed.plans.checks import assert_prices_readable

        assert_prices_readable(deduped)
    typed = deduped.select(
        "order_id",
        "customer_id",
        "sku",
        F.col("quantity").try_cast("int").alias("quantity"),
        parse_money("price", money_strip).alias("price"),
        normalize_status("status", blank_status_as_null).alias("status"),
        parse_order_date("order_date").alias("order_date"),
        *(keep_columns or []),
    )
    usable = typed.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    return usable.withColumn("line_total", F.col("quantity") * F.col("price"))


def latest_customers(raw_customers: DataFrame) -> DataFrame:
    """The highest ``record_version`` of each customer (NULL loses), taken whole.

    Every job of a run that needs the newest customer record uses this one function, so they
    all see the same record when versions tie.
    """
    landing = ["batch_id"] if "batch_id" in raw_customers.columns else []
    newest = latest_by_key(
        raw_customers.select(*CUSTOMER_COLUMNS, *landing),
        ["customer_id"],
        ["record_version"],
        customer_tie_breakers(raw_customers.columns),
    )
    return newest.select(*CUSTOMER_COLUMNS)


def orders_per_customer(
    clean: DataFrame, keep_unmatched: bool = True, sentinel: int = 0, total: Callable[[F.Column], F.Column] = money_sum
) -> DataFrame:
    """Order count and revenue per customer id, NULL ids under ``sentinel``; ``total`` adds up the amounts.

    Aggregating before any join collapses a customer with very many orders map-side, so the
    join that follows sees one row per customer.
    """
    key = F.coalesce(F.col("customer_id"), F.lit(sentinel)) if keep_unmatched else F.col("customer_id")
    orders = clean.select(key.alias("customer_id"), "order_id", "line_total")
    if not keep_unmatched:
        orders = orders.where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        total(F.col("line_total")).alias("revenue"),
    )


def customer_totals(clean: DataFrame) -> DataFrame:
    """The summary's ``customer_id`` and ``total_revenue``, for reports that need no names."""
    counted = orders_per_customer(clean).where("order_count > 0")
    return counted.select("customer_id", F.col("revenue").alias("total_revenue"))


def named_orders_per_customer(
    clean: DataFrame,
    latest: DataFrame,
    keep_unmatched: bool = True,
    sentinel: int = 0,
    total: Callable[[F.Column], F.Column] = money_sum,
) -> DataFrame:
    """:func:`orders_per_customer` with the name from the newest customer record."""
    names = latest.select("customer_id", "name")
    return orders_per_customer(clean, keep_unmatched, sentinel, total).join(names, "customer_id", "left" if keep_unmatched else "inner")


def customer_order_summary(
    clean: DataFrame,
    latest: DataFrame,
    min_orders: int = 1,
    keep_unmatched: bool = True,
    sentinel: int = 0,
) -> DataFrame:
    """Orders and revenue per customer, with the name from the newest customer record.

    With ``keep_unmatched`` (the default) orders without a customer count under ``sentinel``
    and ids missing from the customer feed keep their own row with a NULL name; otherwise only
    orders of known customers take part. ``min_orders`` is bound as a SQL parameter at run time.
    """
    joined = named_orders_per_customer(clean, latest, keep_unmatched, sentinel)
    return run_sql(
        clean.sparkSession,
        "SELECT customer_id, name, order_count, revenue AS total_revenue "
        "FROM {joined} WHERE order_count >= :min_orders",
        args={"min_orders": int(min_orders)},
        joined=joined,
    )


def tag_revenue(summary: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue per tag: each non-empty tag of a customer's newest record gets that customer's
    whole revenue (a tag listed twice counts twice). Tags compare as exact text.

    Customers are joined to their summary row first (one row each side), then tags are
    exploded, so the join never sees the tag fan-out.
    """
    revenue = summary.select("customer_id", "total_revenue")
    tagged = latest.where(F.col("customer_id").isNotNull()).select("customer_id", "tags")
    joined = tagged.join(revenue, "customer_id", "inner")
    pairs = joined.select(F.explode("tags").alias("tag"), "total_revenue").where(
        F.col("tag").isNotNull() & (F.col("tag") != "")
    )
    return pairs.groupBy("tag").agg(F.sum("total_revenue").alias("revenue"))


# --- jobs over the stored raw tables -------------------------------------------------------


def dedupe_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_orders(tables.raw_orders(spark, root))


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders(dedupe_orders_job(spark, root))


def latest_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_customers(tables.raw_customers(spark, root))


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_summary(clean_orders_job(spark, root), latest_customers_job(spark, root))


def customer_order_summary_min_orders_job(spark: SparkSession, root: str, min_orders: int = 12) -> DataFrame:
    return customer_order_summary(
        clean_orders_job(spark, root), latest_customers_job(spark, root), min_orders=min_orders
    )


def customer_order_summary_matched_only_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_summary(
        clean_orders_job(spark, root), latest_customers_job(spark, root), keep_unmatched=False
    )


def tag_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_revenue(customer_totals(clean_orders_job(spark, root)), latest_customers_job(spark, root))


# --- the same results in DuckDB SQL ---------------------------------------------------------

# Common table expressions for the stages, over views raw_orders and raw_customers.
ORDERS_DEDUPED_CTE = """
orders_deduped AS (
  SELECT order_id, customer_id, sku, quantity, price, status, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      updated_at DESC NULLS LAST, batch_id DESC NULLS LAST, customer_id DESC NULLS LAST,
      sku DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
      status DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM raw_orders) WHERE rn = 1)"""

ORDER_DATE_SQL = r"""CASE
      WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({c}, '%d-%b-%Y')::DATE
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
      WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE
    END"""

PRICE_TEXT_SQL = "regexp_replace(trim({c}), '[$,|]', '', 'g')"
PRICE_READABLE_SQL = r"regexp_full_match(" + PRICE_TEXT_SQL + r", '-?[0-9]+(\.[0-9]+)?')"
PRICE_SQL = "CASE WHEN " + PRICE_READABLE_SQL + " THEN " + PRICE_TEXT_SQL + "::DOUBLE END"

CLEAN_ORDERS_CTE = f"""
clean_orders AS (
  SELECT order_id, customer_id, sku, quantity, price, status, order_date, quantity * price AS line_total
  FROM (
    SELECT order_id, customer_id, sku, try_cast(quantity AS INTEGER) AS quantity,
      {PRICE_SQL.format(c="price")} AS price,
      coalesce(lower(trim(status)), 'unknown') AS status,
      {ORDER_DATE_SQL.format(c="order_date")} AS order_date
    FROM orders_deduped)
  WHERE quantity IS NOT NULL AND price IS NOT NULL)"""

LATEST_CUSTOMERS_CTE = """
latest_customers AS (
  SELECT customer_id, name, email, signup_date, record_version, address, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      record_version DESC NULLS LAST, batch_id DESC NULLS LAST, name DESC NULLS LAST,
      email DESC NULLS LAST, signup_date DESC NULLS LAST, address.city DESC NULLS LAST,
      address.state DESC NULLS LAST, address.zip DESC NULLS LAST,
      (address IS NOT NULL) DESC NULLS LAST, to_json(tags) DESC NULLS LAST) AS rn
    FROM raw_customers) WHERE rn = 1)"""


def summary_cte(min_orders: int = 1, keep_unmatched: bool = True, name: str = "customer_order_summary") -> str:
    """SQL for the per-customer summary over clean_orders and latest_customers."""
    if keep_unmatched:
        orders = "SELECT coalesce(customer_id, 0) AS customer_id, order_id, line_total FROM clean_orders"
        join = "LEFT JOIN"
    else:
        orders = "SELECT customer_id, order_id, line_total FROM clean_orders WHERE customer_id IS NOT NULL"
        join = "JOIN"
    return f"""
{name} AS (
  SELECT o.customer_id, c.name, o.order_count, o.revenue AS total_revenue
  FROM (SELECT customer_id, count(order_id) AS order_count, sum(line_total) AS revenue
        FROM ({orders}) GROUP BY customer_id) o
  {join} latest_customers c ON c.customer_id = o.customer_id
  WHERE o.order_count >= {int(min_orders)})"""


TAG_REVENUE_CTE = """
tag_revenue AS (
  SELECT tag, sum(total_revenue) AS revenue FROM (
    SELECT unnest(c.tags) AS tag, s.total_revenue
    FROM latest_customers c JOIN customer_order_summary s ON s.customer_id = c.customer_id
    WHERE c.customer_id IS NOT NULL)
  WHERE tag IS NOT NULL AND tag <> ''
  GROUP BY tag)"""

STAGE_CTES = (
    "WITH"
    + ORDERS_DEDUPED_CTE
    + ","
    + CLEAN_ORDERS_CTE
    + ","
    + LATEST_CUSTOMERS_CTE
    + ","
    + summary_cte()
    + ","
    + TAG_REVENUE_CTE
)


def with_stages(select: str, extra_ctes: str = "") -> str:
    """A complete statement: the stage CTEs, optional further CTEs, then ``select``."""
    return STAGE_CTES + (("," + extra_ctes) if extra_ctes else "") + "\n" + select


DEDUPE_ORDERS_SQL = with_stages("SELECT * FROM orders_deduped")
CLEAN_ORDERS_SQL = with_stages("SELECT * FROM clean_orders")
LATEST_CUSTOMERS_SQL = with_stages("SELECT * FROM latest_customers")
CUSTOMER_ORDER_SUMMARY_SQL = with_stages("SELECT * FROM customer_order_summary")
CUSTOMER_ORDER_SUMMARY_MIN_ORDERS_SQL = with_stages(
    "SELECT * FROM summary_min_orders", summary_cte(12, True, "summary_min_orders")
)
CUSTOMER_ORDER_SUMMARY_MATCHED_ONLY_SQL = with_stages(
    "SELECT * FROM summary_matched_only", summary_cte(1, False, "summary_matched_only")
)
TAG_REVENUE_SQL = with_stages("SELECT * FROM tag_revenue")
