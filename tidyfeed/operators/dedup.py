"""Newest row per key.

``latest_by_key`` keeps one whole row per key: the row with the greatest ordering value, where
NULL loses to any value, with ties broken by further columns compared the same way. It is a
``row_number() == 1`` filter over a window per key, which Spark plans with a partial top-1
(``WindowGroupLimit``) before the shuffle: every input partition sends at most one row per key,
so a key that holds a large share of the rows (or the NULL key) reaches its task already
reduced, and the survivor is always a whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.session import checkpoint_root

ColumnOrName = Column | str

_RANK = "_rank"


def _as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tie_breakers: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL keys form one group), chosen by descending order.

    ``order_by`` values are compared first, then ``tie_breakers``; each is compared descending
    with NULL lowest. Without ``tie_breakers`` every other column that Spark can order is used,
    in schema order, so the choice does not depend on partitioning. Columns are returned in the
    input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if tie_breakers is None:
        tie_breakers = [c for c in rest if df.schema[c].dataType.typeName() not in ("map", "variant")]
    spec = Window.partitionBy(*keys).orderBy(*[_as_col(c).desc_nulls_last() for c in [*order_by, *tie_breakers]])
    return df.withColumn(_RANK, F.row_number().over(spec)).where(F.col(_RANK) == 1).drop(_RANK)


def rank_copies(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tie_breakers: Sequence[ColumnOrName] = (),
    rank_name: str = "copy_rank",
) -> DataFrame:
    """Number the rows of each key 1, 2, ... by descending order, NULLs last.

    All rows are range-partitioned and sorted by key and order once, and checkpointed so that the
    order stays fixed. Rows are then numbered within each partition, so a key with very many rows
    is never one task's work. Only a key that crosses a partition border needs an offset, the
    number of its rows in earlier partitions: at most one key per border, few enough to broadcast.
    """
    keys = list(keys)
    ordering = [_as_col(c).desc_nulls_last() for c in [*order_by, *tie_breakers]]
    checkpoint_root(df.sparkSession)
    placed = (
        df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *ordering)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_place", 33))
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(*keys, "_part")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(earlier))
        .where(F.col("_before").isNotNull())
        .select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_part").alias("_in_part"), "_before")
    )
    same = F.col("_part") == F.col("_in_part")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy("_place"))
    rank = (F.col("_within") + F.coalesce("_before", F.lit(0))).cast("int")
    numbered = placed.withColumn("_within", within).join(F.broadcast(offsets), same, "left")
    return numbered.select(*df.columns, rank.alias(rank_name))
