"""Data-quality checks over the raw feeds and the stage tables.

Each check is a DataFrame operator whose result lists the problems it finds (or a profile), so
it can be stored, alerted on or asserted in tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyfeed.functions.cleaning import date_layout, is_blank, normalize_status, parse_money, price_readable
from tidyfeed.operators.dedup import latest_by_key, rank_copies
from tidyfeed.plans import stages
from tidyfeed.plans.stages import with_stages
from tidyfeed.sources import tables


class UnreadablePriceError(ValueError):
    """Raised by strict cleaning when a present price cannot be read as a number."""


def duplicate_keys(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values occurring in more than one row (NULL as one value), with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_keys_in_tables(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each named table and its key, the key values that occur more than once, as text."""
    parts = [
        duplicate_keys(df, key).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col(key).cast(StringType()), F.lit("NULL")).alias("key_value"),
            "row_count",
        )
        for name, (df, key) in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(named: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank counts of every top-level column of every named table, in one scan each.

    Blank counts (empty or only spaces) apply to text columns; other columns report NULL.
    """
    parts = []
    for name, df in named.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for field in df.schema.fields:
            aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n_{field.name}"))
            if isinstance(field.dataType, StringType):
                aggs.append(F.count_if(is_blank(field.name)).alias(f"b_{field.name}"))
        stats = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n_{field.name}").alias("null_count"),
                (F.col(f"b_{field.name}") if isinstance(field.dataType, StringType) else F.lit(None))
                .cast("bigint")
                .alias("blank_count"),
            )
            for field in df.schema.fields
        ]
        parts.append(
            stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
            .select("table_name", "e.column_name", "row_count", "e.null_count", "e.blank_count")
        )
    return reduce(DataFrame.unionByName, parts)


def key_cardinality(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows against distinct, NULL and repeated keys for each named table."""
    parts = []
    for name, (df, key) in named.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.sum("n").alias("row_count"),
                F.count(key).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_keys").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
    )


def reconcile_revenue(clean: DataFrame, latest: DataFrame, sentinel: int = 0) -> DataFrame:
    """Attributed plus unassigned revenue against total clean revenue, in cents.

    Uses the summary without a threshold. Sums are exact decimals, so the check does not depend
    on the order in which partitions are added up. Amounts of 30 digits or more are in no figure.
    """
    summary = stages.named_orders_per_customer(clean, latest, sentinel=sentinel, total=stages.exact_sum)
    known = latest.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("known")).distinct()
    revenue = F.col("revenue")
    totals = summary.join(known, "customer_id", "left").agg(
        F.sum(F.when(F.col("customer_id") != F.lit(sentinel), revenue)).alias("attributed"),
        F.sum(F.when(F.col("customer_id") == F.lit(sentinel), revenue)).alias("unassigned"),
        F.sum(F.when((F.col("customer_id") != F.lit(sentinel)) & F.col("known").isNull(), revenue)).alias("unknown"),
    )
    clean_total = clean.agg(stages.exact_sum(F.col("line_total")).alias("clean_revenue"))
    zero = F.lit(0).cast("decimal(38,9)")
    row = totals.select(
        F.round(clean_total.scalar(), 2).alias("clean_revenue"),
        F.round(F.coalesce("attributed", zero), 2).alias("attributed"),
        F.round(F.coalesce("unassigned", zero), 2).alias("unassigned"),
        F.round(F.coalesce("unknown", zero), 2).alias("unknown_customer_revenue"),
    )
    difference = F.col("clean_revenue") - F.col("attributed") - F.col("unassigned")
    return row.select(
        *[F.col(c).cast("double").alias(c) for c in ("clean_revenue", "attributed", "unassigned", "unknown_customer_revenue")],
        F.round(difference, 2).cast("double").alias("difference"),
        (F.round(difference, 2) == 0).alias("balanced"),
    )


def price_format_profile(raw_orders: DataFrame) -> DataFrame:
    """How raw price text is written: dollar sign, commas, padding and readability."""
    price = F.col("price")
    return raw_orders.groupBy(
        price.contains("$").alias("has_dollar"),
        price.contains(",").alias("has_comma"),
        (price.startswith(" ") | price.endswith(" ")).alias("has_padding"),
        price_readable(price).alias("readable"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def date_format_profile(raw_orders: DataFrame) -> DataFrame:
    """Which accepted layout each raw order date uses; 'unparsed' and 'missing' otherwise."""
    return raw_orders.groupBy(date_layout("order_date").alias("layout")).agg(F.count(F.lit(1)).alias("row_count"))


def order_copy_ranks(raw_orders: DataFrame, with_status: bool = False) -> DataFrame:
    """Every raw copy numbered 1, 2, ... per order from newest to oldest (NULL times last)."""
    ranked = rank_copies(raw_orders, ["order_id"], ["updated_at"], stages.ORDER_TIE_BREAKERS)
    extra = [normalize_status("status").alias("status")] if with_status else []
    return ranked.select("order_id", "updated_at", "batch_id", "copy_rank", *extra)


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """How normalized statuses change from one copy of an order to the next newer copy.

    Copies are numbered newest first per order (NULL ids are not one order and are left out);
    each copy is joined to the one just older by (order_id, number), so a very large order is
    spread over tasks by its copy numbers. One row per (from_status, to_status) with the count.
    """
    ranked = order_copy_ranks(raw_orders.where(F.col("order_id").isNotNull()), with_status=True)
    newer = ranked.select("order_id", F.col("copy_rank").alias("newer_rank"), F.col("status").alias("to_status"))
    older = ranked.select(
        F.col("order_id").alias("older_id"), (F.col("copy_rank") - 1).alias("older_rank"), F.col("status").alias("from_status")
    )
    pairs = newer.join(
        older, (newer["order_id"] == older["older_id"]) & (newer["newer_rank"] == older["older_rank"]), "inner"
    )
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("copies"))


def order_copy_ties(raw_orders: DataFrame) -> DataFrame:
    """Orders whose newest copies share updated_at but differ in content."""
    content = F.struct(*stages.ORDER_CONTENT)
    per_time = (
        raw_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("order_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("tied_rows"), F.count_distinct(F.to_json(content)).alias("contents"))
    )
    newest = latest_by_key(per_time, ["order_id"], ["updated_at"], [])
    return newest.where(F.col("contents") > 1).select("order_id", "updated_at", "tied_rows", "contents")


def customer_version_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Customer versions delivered more than once with different content."""
    content = F.to_json(F.struct("name", "email", "signup_date", "address", "tags"))
    return (
        raw_customers.where(F.col("customer_id").isNotNull() & F.col("record_version").isNotNull())
        .groupBy("customer_id", "record_version")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(content).alias("contents"))
        .where(F.col("contents") > 1)
    )


def unreadable_prices(deduped: DataFrame) -> DataFrame:
    """Newest copies with a quantity and a present price that does not read as a number."""
    return deduped.where(
        F.col("quantity").isNotNull() & F.col("price").isNotNull() & parse_money("price").isNull()
    )


def assert_prices_readable(deduped: DataFrame, sample: int = 5) -> None:
    """Fail, naming offending order ids, if any present price cannot be read."""
    bad = [r.order_id for r in unreadable_prices(deduped).select("order_id").limit(sample).collect()]
    if bad:
        raise UnreadablePriceError(f"unreadable price in orders {bad}")


def clean_orders_strict(deduped: DataFrame) -> DataFrame:
    """Clean orders, but stop with an error when a present price cannot be read."""
    return stages.clean_orders(deduped, strict=True)


def quarantine_orders(deduped: DataFrame) -> DataFrame:
    """The newest copies that cleaning drops, unchanged, each with the reason it is dropped."""
    reason = (
        F.when(F.col("quantity").try_cast("int").isNull(), F.lit("quantity_missing"))
        .when(F.col("price").isNull(), F.lit("price_missing"))
        .when(parse_money("price").isNull(), F.lit("price_unreadable"))
    )
    return deduped.withColumn("reason", reason).where(F.col("reason").isNotNull())


# --- jobs over the stored raw tables -------------------------------------------------------


def duplicate_order_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(tables.raw_orders(spark, root).select("order_id"), "order_id")


def duplicate_keys_after_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    deduped = stages.dedupe_orders_job(spark, root)
    clean = stages.clean_orders(deduped)
    latest = stages.latest_customers_job(spark, root)
    summary = stages.customer_order_summary(clean, latest)
    return duplicate_keys_in_tables(
        {
            "orders_deduped": (deduped, "order_id"),
            "clean_orders": (clean, "order_id"),
            "latest_customers": (latest, "customer_id"),
            "customer_order_summary": (summary, "customer_id"),
            "tag_revenue": (stages.tag_revenue(summary, latest), "tag"),
        }
    )


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_null_profile(
        {"raw_orders": tables.raw_orders(spark, root), "raw_customers": tables.raw_customers(spark, root)}
    )


def key_cardinality_job(spark: SparkSession, root: str) -> DataFrame:
    return key_cardinality(
        {
            "raw_orders": (tables.raw_orders(spark, root), "order_id"),
            "raw_customers": (tables.raw_customers(spark, root), "customer_id"),
        }
    )


def reconcile_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_revenue(stages.clean_orders_job(spark, root), stages.latest_customers_job(spark, root))


def price_format_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return price_format_profile(tables.raw_orders(spark, root))


def date_format_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return date_format_profile(tables.raw_orders(spark, root))


def order_copy_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return order_copy_ranks(tables.raw_orders(spark, root))


def order_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_transitions(tables.raw_orders(spark, root))


def order_copy_ties_job(spark: SparkSession, root: str) -> DataFrame:
    return order_copy_ties(tables.raw_orders(spark, root))


def customer_version_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_version_conflicts(tables.raw_customers(spark, root))


def clean_orders_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders_strict(stages.dedupe_orders_job(spark, root))


# --- the same results in DuckDB SQL ---------------------------------------------------------

DUPLICATE_ORDER_IDS_SQL = "SELECT order_id, count(*) AS row_count FROM raw_orders GROUP BY order_id HAVING count(*) > 1"

DUPLICATE_KEYS_AFTER_DEDUP_SQL = with_stages(
    """SELECT * FROM (
  SELECT 'orders_deduped' AS table_name, coalesce(order_id::VARCHAR, 'NULL') AS key_value, count(*) AS row_count FROM orders_deduped GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'clean_orders', coalesce(order_id::VARCHAR, 'NULL'), count(*) FROM clean_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'latest_customers', coalesce(customer_id::VARCHAR, 'NULL'), count(*) FROM latest_customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'customer_order_summary', coalesce(customer_id::VARCHAR, 'NULL'), count(*) FROM customer_order_summary GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'tag_revenue', coalesce(tag, 'NULL'), count(*) FROM tag_revenue GROUP BY tag HAVING count(*) > 1)"""
)

_ORDER_TEXT = ["sku", "price", "status", "order_date"]
_CUSTOMER_TEXT = ["name", "email"]


def _null_profile_sql(table: str, columns: list[str], text: list[str]) -> str:
    parts = []
    for c in columns:
        blank = f"count(*) FILTER (WHERE trim({c}) = '')" if c in text else "NULL::BIGINT"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {blank} AS blank_count FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = (
    _null_profile_sql("raw_orders", ["order_id", "customer_id", "sku", "quantity", "price", "status", "order_date", "updated_at", "batch_id"], _ORDER_TEXT)
    + "\nUNION ALL "
    + _null_profile_sql("raw_customers", ["customer_id", "name", "email", "signup_date", "record_version", "address", "tags", "batch_id"], _CUSTOMER_TEXT)
)


def _cardinality_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys, "
        f"count(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys "
        f"FROM {table}"
    )


KEY_CARDINALITY_SQL = _cardinality_sql("raw_orders", "order_id") + "\nUNION ALL " + _cardinality_sql("raw_customers", "customer_id")

RECONCILE_REVENUE_SQL = with_stages(
    """SELECT round(c, 2)::DOUBLE AS clean_revenue, round(a, 2)::DOUBLE AS attributed, round(u, 2)::DOUBLE AS unassigned,
  round(k, 2)::DOUBLE AS unknown_customer_revenue, round(c - a - u, 2)::DOUBLE AS difference, round(c - a - u, 2) = 0 AS balanced
FROM (
  SELECT (SELECT sum(line_total::DECIMAL(38,6)) FROM clean_orders) AS c,
    coalesce(sum(rev) FILTER (WHERE cid <> 0), 0) AS a,
    coalesce(sum(rev) FILTER (WHERE cid = 0), 0) AS u,
    coalesce(sum(rev) FILTER (WHERE cid <> 0 AND cid NOT IN (SELECT customer_id FROM latest_customers WHERE customer_id IS NOT NULL)), 0) AS k
  FROM (SELECT coalesce(customer_id, 0) AS cid, sum(line_total)::DECIMAL(38,6) AS rev FROM clean_orders GROUP BY 1))"""
)

PRICE_FORMAT_PROFILE_SQL = (
    "SELECT contains(price, '$') AS has_dollar, contains(price, ',') AS has_comma, "
    "(starts_with(price, ' ') OR ends_with(price, ' ')) AS has_padding, "
    + stages.PRICE_READABLE_SQL.format(c="price")
    + " AS readable, count(*) AS row_count FROM raw_orders GROUP BY ALL"
)

DATE_FORMAT_PROFILE_SQL = r"""SELECT CASE
    WHEN order_date IS NULL THEN 'missing'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') AND try_strptime(order_date, '%d-%b-%Y') IS NOT NULL THEN 'day-mon-year'
    WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL THEN 'year-month-day'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL THEN 'month/day/year'
    ELSE 'unparsed' END AS layout, count(*) AS row_count
FROM raw_orders GROUP BY 1"""

ORDER_COPY_RANKS_SQL = """SELECT order_id, updated_at, batch_id,
  row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, batch_id DESC NULLS LAST,
    customer_id DESC NULLS LAST, sku DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
    status DESC NULLS LAST, order_date DESC NULLS LAST)::INTEGER AS copy_rank
FROM raw_orders"""

ORDER_STATUS_TRANSITIONS_SQL = """WITH r AS (
  SELECT order_id, coalesce(lower(trim(status)), 'unknown') AS status,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, batch_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, sku DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST,
      status DESC NULLS LAST, order_date DESC NULLS LAST) AS rk
  FROM raw_orders WHERE order_id IS NOT NULL)
SELECT o.status AS from_status, n.status AS to_status, count(*) AS copies
FROM r n JOIN r o ON o.order_id = n.order_id AND o.rk = n.rk + 1
GROUP BY 1, 2"""

ORDER_COPY_TIES_SQL = """SELECT order_id, updated_at, tied_rows, contents FROM (
  SELECT order_id, updated_at, count(*) AS tied_rows,
    count(DISTINCT (customer_id, sku, quantity, price, status, order_date)) AS contents,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY order_id, updated_at)
WHERE rn = 1 AND contents > 1"""

CUSTOMER_VERSION_CONFLICTS_SQL = """SELECT customer_id, record_version, count(*) AS row_count,
  count(DISTINCT to_json((name, email, signup_date, address, tags))) AS contents
FROM raw_customers WHERE customer_id IS NOT NULL AND record_version IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT to_json((name, email, signup_date, address, tags))) > 1"""
