"""Who bought what and when: buyers of any span of days, and products with the same buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.plans import stages
from tidyfeed.plans.stages import with_stages
from tidyfeed.session import work_dir

# Each sketch has 2^13 registers of one byte: a standard error of about 1.2% in at most 8 KB.
SKETCH_SIZE = 13


def buyer_sketches(clean: DataFrame) -> DataFrame:
    """One row per order day (``period``) with a sketch of its distinct ``buyers``.

    Sketches can be united, so buyers of many days are estimated from them without the orders.
    """
    dated = clean.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.col("order_date").alias("period")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))


def sketches_by_month(sketches: DataFrame) -> DataFrame:
    """The same summary with one row per month, under the month's first day."""
    return sketches.groupBy(F.trunc("period", "month").cast("date").alias("period")).agg(F.hll_union_agg("buyers").alias("buyers"))


def buyers_in_spans(sketches: DataFrame, spans: DataFrame, step: str = "1 day") -> DataFrame:
    """``spans`` with ``buyers_estimate``: the distinct buyers from ``first_day`` to ``last_day``, both included.

    For a summary by month, spans have to cover whole months and ``step`` is ``1 month``. A span
    without buyers gets 0. Repeated spans are answered once.
    """
    asked = spans.select("first_day", "last_day").distinct()
    periods = asked.where("first_day <= last_day").withColumn("period", F.explode(F.expr(f"sequence(first_day, last_day, INTERVAL {step})")))
    united = periods.join(sketches, "period").groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("estimate"))
    return asked.join(united, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("estimate", F.lit(0)).alias("buyers_estimate"))


def month_spans(sketches: DataFrame) -> DataFrame:
    """Every span from the start of one month with orders to the end of the same or a later one."""
    months = sketches.agg(F.collect_set(F.trunc("period", "month").cast("date")).alias("months"))
    first = months.select("months", F.explode("months").alias("first_day"))
    return first.select("first_day", F.explode(F.filter("months", lambda month: month >= F.col("first_day"))).alias("last_month")).select(
        "first_day", F.last_day("last_month").alias("last_day")
    )


def _product(sku: Column) -> Column:
    return F.nullif(F.upper(F.trim(sku)), F.lit(""))


def products_bought_together(clean: DataFrame, others: int = 10) -> DataFrame:
    """For every product, the ``others`` products whose buyers overlap most with its own, ties at the end included.

    ``overlap`` is the share of customers who bought both among those who bought at least one.
    A customer counts once per product, so a buyer of very many orders weighs no more than any other.
    Each pair of products is counted in one direction only and pre-aggregated before the shuffle.
    """
    bought = clean.where("customer_id IS NOT NULL").select("customer_id", _product(F.col("sku")).alias("product")).where("product IS NOT NULL").distinct()
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    pairs = (
        bought.join(bought.withColumnRenamed("product", "other_product"), "customer_id")
        .where("product < other_product")
        .groupBy("product", "other_product")
        .agg(F.count("*").alias("shared_buyers"))
        .join(buyers, "product")
        .join(buyers.select(F.col("product").alias("other_product"), F.col("buyers").alias("other_buyers")), "other_product")
        .withColumn("overlap", F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")))
    )
    directions = F.array(F.struct("product", "other_product"), F.struct(F.col("other_product").alias("product"), F.col("product").alias("other_product")))
    both = pairs.select(F.inline(directions), "shared_buyers", "overlap")
    place = F.rank().over(Window.partitionBy("product").orderBy(F.desc("overlap")))
    return both.withColumn("place", place).where(F.col("place") <= others)


# --- jobs over the stored raw tables -------------------------------------------------------


def buyers_in_any_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated buyers of every span of whole months, from a stored summary by order day."""
    path = f"{work_dir(spark, 'buyer_sketches')}/buyers_by_day"
    buyer_sketches(stages.clean_orders_job(spark, root)).write.parquet(path)
    stored = spark.read.parquet(path)
    found = buyers_in_spans(sketches_by_month(stored), month_spans(stored), "1 month")
    return found.select(F.col("first_day").alias("first_month"), F.trunc("last_day", "month").cast("date").alias("last_month"), "buyers_estimate")


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(stages.clean_orders_job(spark, root))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_stages(
    """SELECT * FROM (
  SELECT product, other_product, shared_buyers, overlap, rank() OVER (PARTITION BY product ORDER BY overlap DESC)::INTEGER AS place
  FROM rated) WHERE place <= 10""",
    """
bought AS (SELECT DISTINCT customer_id, upper(trim(sku)) AS product FROM clean_orders WHERE customer_id IS NOT NULL AND trim(sku) <> ''),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY 1),
shared AS (
  SELECT a.product, b.product AS other_product, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY 1, 2),
rated AS (
  SELECT s.*, s.shared_buyers / (p.n + o.n - s.shared_buyers) AS overlap
  FROM shared s JOIN buyers p ON p.product = s.product JOIN buyers o ON o.product = s.other_product)""",
)
