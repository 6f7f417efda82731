"""Nearest neighbours by counting collisions on random lines.

Vectors are dealt into blocks of bounded size, and every block meets every block of queries. In a
block, each of several random lines keeps the vectors sorted by their projection. Around a query's
own projection a window opens on every line; a vector that falls into enough windows is compared
exactly. The windows widen step by step, reusing the same sorted arrays, until the k best
distances lie within the searched radius or the block is exhausted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import ship_package

LINES = 24
HALF_WIDTH = 1.35  # of a window, in radii: a vector at the radius falls into it with probability 0.82
COLLISIONS = 0.6  # share of the lines on which a vector must fall into the window
GROWTH = 1.4


def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, id and ``score``.

    ``score`` is the Euclidean distance of the original vectors in double precision; ties go to the
    smaller id. A query never finds its own id, and gets all vectors if there are fewer than ``k``.
    A repeated query id is searched once, with the smallest of its vectors.
    Rows with a NULL id, and vectors that are NULL, empty, all zeros or hold NULL, NaN or infinite
    components, take no part; vectors are compared with those of their own length. Repeated
    rows are candidates of their own. Empty tables give no rows; other columns are not read.

    Memory of a task is bounded by the two block sizes, whatever the tables' sizes.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    asked = _usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    row_blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // block_queries))
    keys = ["size", "row_block", "query_block"]
    left = _dealt(asked, "query_block", query_blocks, "row_block", row_blocks)
    right = _dealt(rows, "row_block", row_blocks, "query_block", query_blocks)

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "found_id": [], "score": []})
        block = CollisionIndex(np.stack(rows["vector"]).astype(float), rows["id"].to_numpy())
        found = [(q, *block.nearest(np.asarray(v, float), q, k)) for q, v in zip(asked["id"], asked["vector"])]
        return pd.DataFrame(
            {
                "query_id": np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                "found_id": np.concatenate([ids for _, ids, _ in found]),
                "score": np.concatenate([scores for _, _, scores in found]),
            }
        )

    schema = "query_id bigint, found_id bigint, score double"
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "found_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found_id").alias(id_col), "score")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Each row in one block of its own side, and in all blocks of the other."""
    place: Column = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    return rows.select(
        "id", "vector", F.size("vector").alias("size"), place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
    )


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], LINES))
        projected = vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.least, self.most = projected.min(), projected.max()
        # All lines in one rising array, each shifted behind the one before.
        self.shifts = np.arange(LINES) * (self.most - self.least + 1.0)
        self.sorted = (np.sort(projected, axis=0) + self.shifts).T.ravel()
        self.starts = np.arange(LINES) * len(ids)

    def places(self, at: np.ndarray, side: str = "left") -> np.ndarray:
        """Where a value on each line belongs among the line's sorted projections."""
        inside = np.clip(at, self.least, self.most) + self.shifts
        return np.searchsorted(self.sorted, inside, side) - self.starts

    def nearest(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, nearest first, without ``query_id``."""
        at = query @ self.lines
        hits = np.zeros(len(self.ids), np.int64)
        distance = np.full(len(self.ids), np.inf)
        unseen = self.ids != query_id
        k = min(k, int(unseen.sum()))
        if not k:
            return self.ids[:0], distance[:0]
        low = high = self.places(at)
        radius = self._first_radius(query, low, k)
        while True:
            reach = radius * HALF_WIDTH
            new_low, new_high = self.places(at - reach), self.places(at + reach, "right")
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            windows = zip(self.order, new_low.tolist(), low.tolist(), high.tolist(), new_high.tolist())
            entered = [part for line, a, b, c, d in windows for part in (line[a:b], line[c:d])]
            hits += np.bincount(np.concatenate(entered), minlength=len(hits))
            low, high = new_low, new_high
            ready = np.flatnonzero(unseen & (hits >= COLLISIONS * LINES))
            distance[ready] = self.distances(ready, query)
            unseen[ready] = False
            if np.partition(distance, k - 1)[k - 1] <= radius or not unseen.any():
                best = np.lexsort((self.ids, distance))[:k]
                return self.ids[best], distance[best]
            radius *= GROWTH

    def distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))

    def _first_radius(self, query: np.ndarray, places: np.ndarray, k: int) -> float:
        """Half the distance within which the vectors next to the query on the first line lie."""
        start = max(0, int(places[0]) - k)
        around = self.order[0][start : start + 2 * k + 1]
        return max(float(np.median(self.distances(around, query))) / 2, 1e-9 * (self.most - self.least), 1e-300)
