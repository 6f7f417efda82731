"""Erase the personal data of customers who asked for it from a folder of stored tables, and keep it erased.

The folder is one that :mod:`tidyfeed.plans.refresh` fills. Beside its tables it keeps the ids of all erased
customers; every later refresh of the folder reads them and stores those customers without personal data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.reuse import computed_once
from tidyfeed.sources.tables import read_or_empty

PERSONAL_COLUMNS = ("name", "email", "address")
TABLES_WITH_PERSONAL_DATA = ("raw_customers", "latest_customers", "customer_order_summary")


def erased_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ids of all customers ever erased from the tables under ``root``."""
    return read_or_empty(spark, f"{root.rstrip('/')}/erased_customers", "customer_id bigint").distinct()


def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with name, e-mail and address NULL where ``erased`` lists the ``customer_id``; all else stays."""
    listed = erased.select(F.col("customer_id").alias("erased_id"))
    kept = [F.when(F.col("erased_id").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in rows.columns]
    return rows.join(listed, F.col("customer_id") == F.col("erased_id"), "left").select(*kept)


def erase_customers(customer_ids: DataFrame, root: str) -> None:
    """Erase the customers listed in ``customer_id`` from every stored table under ``root``.

    The ids are recorded first, so a refresh that runs later, or after a stop in between, keeps them erased.
    Then each table is replaced; no earlier copy stays. If the job stops while a table is being
    replaced, load the feeds and run the transforms again. NULL ids and ids without a record change
    nothing, nor does erasing again. If a customer's newest version was delivered with different contents,
    a later refresh may settle on another of them, as their names no longer tell them apart.
    """
    spark, root = customer_ids.sparkSession, root.rstrip("/")
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in TABLES_WITH_PERSONAL_DATA}
    customer_ids.select(F.col("customer_id").cast("bigint")).dropna().distinct().write.mode("append").parquet(f"{root}/erased_customers")
    erased = erased_customers(spark, root)
    for name, rows in stored.items():
        # A table cannot be replaced while it is read, so its new rows are computed first.
        computed_once(without_personal_data(rows, erased)).write.mode("overwrite").parquet(f"{root}/{name}")
