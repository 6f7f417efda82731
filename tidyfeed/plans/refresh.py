"""Whole-table refresh runs: load the landed feed files, build the stage tables in order, store
every table (replacing earlier contents) and report row counts.

Each stage is written and read back before the next one uses it, so later stages start from
stored data instead of recomputing the whole lineage, and a rerun over the same inputs writes
the same tables. Row counts are observed while writing, so no table is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyfeed import schemas
from tidyfeed.plans import checks, stages
from tidyfeed.plans.erasure import erased_customers, without_personal_data
from tidyfeed.session import work_dir
from tidyfeed.sources import files, tables
from tidyfeed.sources.manifest import location, resolve_feed_objects

STAGE_TABLES = ("orders_deduped", "clean_orders", "customer_order_summary", "tag_revenue")


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet at ``path`` (overwriting) and return the stored table and its rows."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path), int(seen.get["rows"])


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A (table_name, row_count) DataFrame from a small dict of counts."""
    return spark.createDataFrame(list(counts.items()), schemas.TABLE_COUNTS)


def run_transforms(raw_orders: DataFrame, raw_customers: DataFrame, output_root: str) -> dict[str, int]:
    """Build and store orders_deduped, clean_orders, customer_order_summary and tag_revenue, in
    that order, under ``output_root``; return their row counts.

    The newest customer records are stored once (as latest_customers) and shared by the summary
    and the tag stage, so both use the same record of every customer. Customers once erased from
    the tables under ``output_root`` stay without personal data.
    """
    root = output_root.rstrip("/")
    counts: dict[str, int] = {}
    deduped, counts["orders_deduped"] = store(stages.dedupe_orders(raw_orders), f"{root}/orders_deduped")
    clean, counts["clean_orders"] = store(stages.clean_orders(deduped), f"{root}/clean_orders")
    newest = without_personal_data(stages.latest_customers(raw_customers), erased_customers(raw_customers.sparkSession, root))
    latest, _ = store(newest, f"{root}/latest_customers")
    summary, counts["customer_order_summary"] = store(
        stages.customer_order_summary(clean, latest), f"{root}/customer_order_summary"
    )
    _, counts["tag_revenue"] = store(stages.tag_revenue(summary, latest), f"{root}/tag_revenue")
    return counts


def load_raw_feeds(
    spark: SparkSession, orders_uri: str, customers_uri: str, output_root: str, customers_layout: str = "json_array"
) -> dict[str, int]:
    """Load the landed orders CSV and customers JSON unchanged as raw_orders and raw_customers.

    Only customers once erased from the tables under ``output_root`` are loaded without personal data.
    """
    orders = files.read_orders_csv(spark, orders_uri)
    if customers_layout == "json_array":
        customers = files.read_customers_json_array(spark, customers_uri)
    elif customers_layout == "json_lines":
        customers = files.read_customers_json_lines(spark, customers_uri)
    else:
        raise ValueError(f"unknown customers layout {customers_layout!r}")
    root = output_root.rstrip("/")
    counts: dict[str, int] = {}
    _, counts["raw_orders"] = store(orders, f"{root}/raw_orders")
    _, counts["raw_customers"] = store(without_personal_data(customers, erased_customers(spark, root)), f"{root}/raw_customers")
    return counts


def load_manifest_objects(manifest: DataFrame, base_uri: str, output_root: str) -> DataFrame:
    """Load every object the manifest names into raw_orders and raw_customers, each object once.

    An object is one file at ``base_uri``/``object_key``: headed CSV for orders, JSON Lines for customers. Both
    tables are replaced; besides the feed's columns they hold each row's ``object_key``. A missing
    object is an error, raised before anything is written; files the manifest does not name are not
    read. Returns ``feed``, ``object_key`` and ``row_count``, 0 for an empty object.
    """
    spark, root = manifest.sparkSession, output_root.rstrip("/")
    objects = resolve_feed_objects(manifest, base_uri).select("feed", "object_key", "uri")
    readers = {
        "orders": ("raw_orders", files.read_orders_csv, schemas.ORDERS_FEED),
        "customers": ("raw_customers", files.read_customers_json_lines, schemas.CUSTOMERS_FEED),
    }
    loads = []
    for feed, (table, read, schema) in readers.items():
        named = objects.where(F.col("feed") == feed)
        uris = [r.uri for r in named.select("uri").collect()]  # the list of files that a scan is planned from
        rows = read(spark, uris) if uris else spark.createDataFrame([], schema).withColumn("_metadata", F.struct(F.lit("").alias("file_path")))
        located = rows.select("*", location(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))).alias("at"))
        keys = named.select("object_key", location(F.col("uri")).alias("at"))
        unknown = F.raise_error(F.concat(F.lit("not an object file of the manifest: "), F.col("at")))
        key = F.coalesce("object_key", unknown).alias("object_key")
        loads.append((feed, table, located.join(keys, "at", "left").select(*schema.names, key)))
    counts = []
    for feed, table, rows in loads:
        if feed == "customers":
            rows = without_personal_data(rows, erased_customers(spark, root))
        stored, _ = store(rows, f"{root}/{table}")
        counts.append(stored.groupBy("object_key").agg(F.count("*").alias("rows")).withColumn("feed", F.lit(feed)))
    loaded = counts[0].unionByName(counts[1])
    return objects.join(loaded, ["feed", "object_key"], "left").select(
        "feed", "object_key", F.coalesce("rows", F.lit(0)).alias("row_count")
    )


def feed_refresh_run(
    spark: SparkSession, orders_uri: str, customers_uri: str, output_root: str, customers_layout: str = "json_array"
) -> dict[str, int]:
    """The whole refresh: load both feeds, then build and store the four stage tables."""
    counts = load_raw_feeds(spark, orders_uri, customers_uri, output_root, customers_layout)
    root = output_root.rstrip("/")
    raw_orders = spark.read.parquet(f"{root}/raw_orders")
    raw_customers = spark.read.parquet(f"{root}/raw_customers")
    counts.update(run_transforms(raw_orders, raw_customers, root))
    return counts


def write_by_month(clean: DataFrame, path: str) -> DataFrame:
    """Store clean orders split into one folder per order month (NULL dates in their own part).

    Only the months present in ``clean`` are replaced; other months already stored stay.
    Returns rows and revenue per month written.
    """
    month = F.trunc("order_date", "month")
    written = Observation()
    monthly = clean.withColumn("order_month", month).observe(
        written, F.collect_set(month.cast("string")).alias("months"), F.count_if(month.isNull()).alias("undated")
    )
    by_month = monthly.hint("rebalance", "order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_month.partitionBy("order_month").parquet(path)
    stored_month = F.col("order_month")
    replaced = stored_month.cast("string").isin(*written.get["months"]) | (stored_month.isNull() & F.lit(written.get["undated"] > 0))
    return clean.sparkSession.read.parquet(path).where(replaced).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("line_total").alias("revenue")
    )


def clean_with_quarantine(deduped: DataFrame, output_root: str) -> tuple[DataFrame, DataFrame]:
    """Store clean orders and a quarantine of every newest copy that cleaning drops, with why."""
    root = output_root.rstrip("/")
    kept, _ = store(deduped, f"{root}/orders_deduped")
    clean, _ = store(stages.clean_orders(kept), f"{root}/clean_orders")
    quarantine, _ = store(checks.quarantine_orders(kept), f"{root}/quarantine")
    return clean, quarantine


# --- jobs over the stored raw tables -------------------------------------------------------


def run_transforms_job(spark: SparkSession, root: str) -> DataFrame:
    counts = run_transforms(tables.raw_orders(spark, root), tables.raw_customers(spark, root), work_dir(spark, "run_transforms"))
    return counts_frame(spark, counts)


def write_clean_orders_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return write_by_month(stages.clean_orders_job(spark, root), f"{work_dir(spark, 'clean_orders_by_month')}/clean_orders")


def clean_orders_with_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    _, quarantine = clean_with_quarantine(stages.dedupe_orders_job(spark, root), work_dir(spark, "quarantine"))
    return quarantine


def export_orders_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders written as headed CSV files and read back with the declared schema."""
    uri = f"{work_dir(spark, 'orders_csv')}/orders"
    files.write_orders_csv(tables.raw_orders(spark, root).drop("batch_id"), uri)
    return files.read_orders_csv(spark, uri)


def export_customers_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw customers written as JSON Lines and read back with the declared schema."""
    uri = f"{work_dir(spark, 'customers_json')}/customers"
    files.write_customers_json_lines(tables.raw_customers(spark, root).drop("batch_id"), uri)
    return files.read_customers_json_lines(spark, uri)


# --- the same results in DuckDB SQL ---------------------------------------------------------

RUN_TRANSFORMS_SQL = stages.with_stages(
    """SELECT 'orders_deduped' AS table_name, count(*) AS row_count FROM orders_deduped
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'customer_order_summary', count(*) FROM customer_order_summary
UNION ALL SELECT 'tag_revenue', count(*) FROM tag_revenue"""
)

WRITE_CLEAN_ORDERS_BY_MONTH_SQL = stages.with_stages(
    "SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count, "
    "sum(line_total) AS revenue FROM clean_orders GROUP BY 1"
)

CLEAN_ORDERS_WITH_QUARANTINE_SQL = stages.with_stages(
    f"""SELECT * FROM (
  SELECT order_id, customer_id, sku, quantity, price, status, order_date,
    CASE WHEN quantity IS NULL THEN 'quantity_missing'
         WHEN price IS NULL THEN 'price_missing'
         WHEN NOT {stages.PRICE_READABLE_SQL.format(c="price")} THEN 'price_unreadable' END AS reason
  FROM orders_deduped) WHERE reason IS NOT NULL"""
)

EXPORT_ORDERS_CSV_SQL = """SELECT order_id, customer_id, nullif(sku, '') AS sku, quantity, nullif(price, '') AS price,
  nullif(status, '') AS status, nullif(order_date, '') AS order_date, updated_at FROM raw_orders"""

EXPORT_CUSTOMERS_JSON_SQL = "SELECT customer_id, name, email, signup_date, record_version, address, tags FROM raw_customers"


def ingest_orders_with_rejects(spark: SparkSession, uris: str | list[str], output_root: str) -> tuple[DataFrame, DataFrame]:
    """Load landed order CSV files, storing well-formed lines as the orders table and malformed
    lines in a rejects table instead of failing. The files are parsed once: the parse is staged
    with its corrupt-record column, then split. Returns (orders, rejects) as stored.
    """
    root = output_root.rstrip("/")
    with_corrupt = StructType(schemas.ORDERS_FEED.fields + [StructField(files.CORRUPT, StringType())])
    parsed = (
        spark.read.options(**files.CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", files.CORRUPT)
        .schema(with_corrupt)
        .csv(uris)
        .select("*", F.col("_metadata.file_path").alias("source_file"))
    )
    staged, _ = store(parsed, f"{root}/_parsed")
    orders, _ = store(
        staged.where(F.col(files.CORRUPT).isNull()).select(*schemas.ORDERS_FEED.fieldNames()), f"{root}/orders"
    )
    rejects, _ = store(
        staged.where(F.col(files.CORRUPT).isNotNull()).select("source_file", F.col(files.CORRUPT).alias("raw_line")),
        f"{root}/rejects",
    )
    return orders, rejects
