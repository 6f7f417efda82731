"""Landings of both feeds, stored once each, and the ledger that says which of them count.

Landings stored together share one partition of their feed's table, named after the smallest of them;
writing it again replaces it. Rows count from the moment the ledger names their landing and the partition
it lies in. A ledger entry is one small file, there as a whole or not
at all, so landings recorded together become visible together, and a job stopped at any point
leaves readers with whole landings only. Current orders, summaries and other views are queries over
the rows that count; nothing else has to be kept in step.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidyfeed import schemas
from tidyfeed.sources.tables import read_or_empty

FEEDS = {"orders": schemas.RAW_ORDERS, "customers": schemas.RAW_CUSTOMERS}


class Ledger:
    """Entries of a fixed schema, each added in one piece."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def entries(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def add(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


class Landing(NamedTuple):
    feed: str
    batch_id: int
    landed_at: dt.datetime | None


class LandedFeeds:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = Ledger(
            spark,
            f"{self.root}/ledger",
            "commit bigint, feed string, batch_id bigint, landed_at timestamp_ntz, withdrawn boolean, partition bigint",
        )

    def store(self, feed: str, rows: DataFrame, landing: Column, partition: int | None = None) -> None:
        """Write rows of the given ``landing`` each, into ``partition`` or else one per landing; they do not count yet."""
        own = landing.cast("bigint")
        place = own if partition is None else F.lit(partition).cast("bigint")
        parts = rows.select(*FEEDS[feed].names, own.alias("own_landing"), place.alias("landing")).write.partitionBy("landing")
        parts.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/{feed}")

    def record(self, commit: int, landings: list[Landing], withdrawn: bool = False, per_commit: int | None = None) -> None:
        """Let landings stored together count from now on or, if ``withdrawn``, never again.

        They become visible together. With ``per_commit``, every so many have a commit number of their own.
        """
        first = {feed: min(landing.batch_id for landing in landings if landing.feed == feed) for feed in {landing.feed for landing in landings}}
        size = per_commit or len(landings)
        self.ledger.add([(commit + i // size, *landing, withdrawn, first[landing.feed]) for i, landing in enumerate(landings)])

    def next_commit(self) -> int:
        return (self.ledger.entries().agg(F.max("commit")).first()[0] or 0) + 1

    def counted(self, feed: str, upto: int | None = None) -> DataFrame:
        """``batch_id``, ``landed_at`` and ``partition`` of the landings that count, or did after commit ``upto``."""
        own = self.ledger.entries().where(F.col("feed") == feed)
        if upto is not None:
            own = own.where(F.col("commit") <= upto)
        stored = F.min(F.when(~F.col("withdrawn"), F.col("partition"))).alias("partition")
        return own.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at"), stored, F.bool_or("withdrawn").alias("gone")).where("NOT gone").drop("gone")

    def rows(self, feed: str, also: list[int] | None = None, without: int | None = None, upto: int | None = None) -> DataFrame:
        """All rows of the landings that count (after commit ``upto``), with those of ``also``, stored together, and not those of ``without``."""
        landings = self.counted(feed, upto).select(F.col("batch_id").alias("own_landing"), F.col("partition").alias("landing"))
        if also:
            new = self.spark.createDataFrame([(b,) for b in also], "own_landing bigint")
            landings = landings.union(new.withColumn("landing", F.lit(min(also)).cast("bigint")))
        stored = read_or_empty(self.spark, f"{self.root}/{feed}", _with_landing(FEEDS[feed]))
        if without is not None:
            stored = stored.where(F.col("own_landing") != without)
        return stored.join(F.broadcast(landings), ["own_landing", "landing"], "left_semi").select(*FEEDS[feed].names)


def _with_landing(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("own_landing", LongType()), StructField("landing", LongType())])
