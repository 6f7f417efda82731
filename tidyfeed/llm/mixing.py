"""Mix document sources towards target sizes by repeating and sampling whole documents.

Sizes are summed per source and divided into the targets. A source with rate 1.4 gets every
document once and each a second time with probability 0.4, decided by a hash of its id (of its text
if it has no id), so reruns agree and no document depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.operators.reuse import computed_once

WORD = r"[^\x20\x09-\x0D]+"


def plan_mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 23,
) -> DataFrame:
    """One row per input row: id, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Sources in code-point order, NULL last, take the weights in turn, starting anew after the last.
    They share ``total_share`` times all words by weight, but none gets more than ``max_rate``
    times its own; what that frees is shared again among the others. A NULL or empty text has size
    0. Rows with the same id and source get the same number of copies; rows with a NULL id are drawn
    by their texts. An empty table gives no rows; other columns are not read.
    """
    sized = computed_once(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            draw(id_col, text_col, seed).alias("draw"),
        )
    )
    rates = source_rates(sized, weights, total_share, max_rate)
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies(F.col("draw"), F.col("rate")).alias("copies")
    )


def word_count(text_col: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("bigint")


def source_rates(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_rate: float) -> DataFrame:
    """``of_source``, ``source_size``, ``target`` and ``rate`` of every ``source`` of rows with a ``size``."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # over one row per source of the mix
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    targets = share_targets(computed_once(weighted), total_share, max_rate).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_rate))).otherwise(F.lit(0.0))
    return targets.withColumn("rate", rate)


def share_targets(sources: DataFrame, total_share: float, max_rate: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: shares by weight, capped at ``max_rate`` times the size.

    Each pass fixes the sources whose share exceeds their cap and divides the rest anew; a pass
    brings two sums to the driver, and the passes end when no further source reaches its cap.
    """
    size, weight = F.col("source_size"), F.col("weight")
    cap = max_rate * size
    total = total_share * (sources.agg(F.sum(size)).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:
        full = cap <= per_weight * weight
        fixed, open_weight, n = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, weight)), F.count(F.when(full, 1))
        ).first()
        if n == capped or not open_weight:
            break
        per_weight, capped = (total - (fixed or 0.0)) / open_weight, n
    return sources.select("source", "source_size", F.least(cap, per_weight * weight).alias("target"))


def draw(id_col: str, text_col: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the id alone or, where it is NULL, on the text."""
    key = F.col(id_col)
    text_without_id = F.when(key.isNull(), F.col(text_col))  # the hash passes over NULLs
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), text_without_id), 11) / F.lit(float(1 << 53))


def copies(drawn: Column, rate: Column) -> Column:
    """The whole part of ``rate``, plus one with probability equal to its fraction."""
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 23,
) -> DataFrame:
    """The input's rows with all their columns, each as often as ``plan_mixture`` says.

    Every row finds its rate by its source, so rows with a NULL or a repeated id are mixed like any
    other.
    """
    sized = docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rates = source_rates(sized, weights, total_share, max_rate).select("of_source", "rate")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("row_source"), draw(id_col, text_col, seed).alias("draw"))
    planned = rows.join(rates, F.col("row_source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies(F.col("draw"), F.col("rate")))
    return planned.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
