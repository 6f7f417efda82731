"""Spread documents over shards in a reproducible random order that can be computed, not stored.

Documents get global row numbers by a hash. A Feistel permutation of those numbers, keyed by a seed,
is the shuffle: position ``p`` lies in shard ``p mod shards`` at slot ``p div shards``. Anyone who
knows the seed and the number of rows can compute where row ``n`` went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
WALK = 16
LEAST_BUCKETS = 1024
ROWS_PER_BUCKET = 1 << 20


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The input's rows and columns with ``row_number``, ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots count from 0 without gaps. Row numbers follow
    a hash of the whole row, then the id, so they do not depend on files or partitions; equal rows
    are interchangeable, and rows without an id or with a common one are spread like others. Input
    columns named like the three new ones are replaced. An empty table gives no rows.
    """
    buckets = max(LEAST_BUCKETS, docs.count() // ROWS_PER_BUCKET)
    hashed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key")).withColumn("hash", F.xxhash64("key", "row"))
    hashed = hashed.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    sizes = hashed.groupBy("bucket").agg(F.count("*").alias("rows"))
    in_order = Window.orderBy("bucket")  # over one row per bucket
    offsets = sizes.select(
        "bucket",
        (F.sum("rows").over(in_order) - F.col("rows")).alias("first"),
        F.sum("rows").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    within = Window.partitionBy("bucket").orderBy("hash", "key")
    numbered = (
        hashed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), "bucket")
        .select("row", "total", (F.col("first") + F.col("place") - 1).alias("number"))
        .withColumn("position", shuffled_position(F.col("number"), F.col("total"), seed))
    )
    new = {
        "row_number": F.col("number"),
        "shard": (F.col("position") % shards).cast("int"),
        "slot": F.floor(F.col("position") / shards).cast("bigint"),
    }
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return numbered.select(*kept, *[value.alias(name) for name, value in new.items()])


def shuffled_position(number: Column, total: Column, seed: int) -> Column:
    """Where a permutation of 0 to ``total - 1`` sends ``number``.

    The Feistel network permutes a grid of ``a * b >= total`` cells, ``a`` and ``b`` near the square
    root. Fewer than ``a`` cells lie outside the range; a number sent there is sent on until it is
    back inside. ``WALK`` steps suffice for any total up to 256, and beyond that a longer walk is
    less likely than one in 10**19; it would end the job with an error, never with a wrong place.
    """
    a = F.ceil(F.sqrt(total.cast("double"))).cast("bigint")
    b = F.ceil(total / a).cast("bigint")
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)),
        total,  # outside the range, so that the first step is always taken
        lambda at, step: F.when(at < total, at).otherwise(_permuted(F.when(step == 1, number).otherwise(at), a, b, seed)),
    )
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the permutation left its range")).cast("bigint"))


def _permuted(cell: Column, a: Column, b: Column, seed: int) -> Column:
    def one_round(sides: Column, k: Column) -> Column:
        left = F.pmod(sides.left + F.pmod(F.xxhash64(sides.right, k, F.lit(seed)), a), a)
        right = F.pmod(sides.right + F.pmod(F.xxhash64(sides.left, k, F.lit(seed)), b), b)
        odd = k % 2 == 1
        return F.struct(
            F.when(odd, left).otherwise(sides.left).alias("left"),
            F.when(odd, sides.right).otherwise(right).alias("right"),
        )

    start = F.struct(F.floor(cell / b).cast("bigint").alias("left"), F.pmod(cell, b).alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda sides: sides.left * b + sides.right
    )
