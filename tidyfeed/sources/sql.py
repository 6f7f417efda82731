"""Running SQL text with bound parameters over DataFrames."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict[str, Any] | list[Any] | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``:name`` (or ``?``) markers bound from ``args``.

    DataFrames passed as keyword arguments are referenced in the text as ``{name}``; no
    temporary view or other session state is created.
    """
    return spark.sql(text, args=args, **frames)
