"""Stored tables: one Parquet folder (or file) per table under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_TABLES = ("raw_orders", "raw_customers", "feed_batches")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_customers")


def feed_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_batches")
