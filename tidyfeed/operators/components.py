"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.reuse import computed_once


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for links between columns ``a`` and ``b``.

    Each round hangs a node's larger neighbours, then its smaller ones, under the smallest of them,
    until every component is a star around its root. Rounds grow with the logarithm of the longest
    chain. Minima are pre-aggregated and joined back, so a node with very many links is never one
    task's group. Links from a node to itself and repeated links do no harm.
    """
    a, b = F.col("a"), F.col("b")
    stars = computed_once(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    state = _state(stars)
    for _ in range(max_rounds):
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        larger = both.where(F.col("root") > F.col("node")).join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where(F.col("node") != F.col("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = computed_once(smaller.union(lowest.select("node", "low")).distinct())
        state, previous = _state(stars), state
        if state == previous:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.union(roots)


def _state(stars: DataFrame) -> tuple:
    """One row that differs whenever the links differ."""
    mixed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
