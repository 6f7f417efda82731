"""Build the stage tables aside, check them, and show them to readers all at once.

Every run writes to a folder of its own. Readers find the tables through a ledger; one entry in it, a
single file written after all checks, names the folder that holds all four tables. A failed check or a
stop at any point leaves readers with the earlier run's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.plans import checks, refresh
from tidyfeed.session import work_dir
from tidyfeed.sources import tables
from tidyfeed.sources.landed_feeds import Ledger

TABLE_KEYS = {"orders_deduped": "order_id", "clean_orders": "order_id", "customer_order_summary": "customer_id", "tag_revenue": "tag"}


class FailedCheckError(ValueError):
    """Tables were built but not published, because a check failed."""


def check_stage_tables(built: dict[str, DataFrame], latest_customers: DataFrame) -> None:
    """Raise :class:`FailedCheckError` if a key occurs twice or revenue does not balance."""
    repeated = checks.duplicate_keys_in_tables({name: (built[name], key) for name, key in TABLE_KEYS.items()}).first()
    if repeated:
        raise FailedCheckError(f"unique keys: {repeated.table_name} has {repeated.row_count} rows for key {repeated.key_value}")
    balance = checks.reconcile_revenue(built["clean_orders"], latest_customers).first()
    if balance.balanced is False:
        raise FailedCheckError(f"revenue balance: customers' revenue differs from clean revenue by {balance.difference}")


def publish_checked_tables(raw_orders: DataFrame, raw_customers: DataFrame, output_root: str) -> dict[str, int]:
    """Build, check and publish the four stage tables; return the rows readers now find in each."""
    spark, root = raw_orders.sparkSession, output_root.rstrip("/")
    folder = f"{root}/runs/{uuid.uuid4().hex}"
    counts = refresh.run_transforms(raw_orders, raw_customers, folder)
    built = {name: spark.read.parquet(f"{folder}/{name}") for name in TABLE_KEYS}
    check_stage_tables(built, spark.read.parquet(f"{folder}/latest_customers"))
    runs = _runs(spark, root)
    number = (runs.entries().agg(F.max("run")).first()[0] or 0) + 1
    runs.add([(number, folder)])
    return counts


def published_tables(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The tables of the newest published run, all of the same run; none before the first."""
    newest = _runs(spark, output_root.rstrip("/")).entries().agg(F.max_by("folder", "run")).first()[0]
    return {name: spark.read.parquet(f"{newest}/{name}") for name in refresh.STAGE_TABLES} if newest else {}


def _runs(spark: SparkSession, root: str) -> Ledger:
    return Ledger(spark, f"{root}/published", "run bigint, folder string")


def publish_checked_tables_job(spark: SparkSession, root: str) -> DataFrame:
    output = work_dir(spark, "published")
    publish_checked_tables(tables.raw_orders(spark, root), tables.raw_customers(spark, root), output)
    return refresh.counts_frame(spark, {name: df.count() for name, df in published_tables(spark, output).items()})


PUBLISH_CHECKED_TABLES_SQL = refresh.RUN_TRANSFORMS_SQL
