"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are merged first. Two fingerprints within the allowed distance agree on some
blocks of their bits, so grouping by every choice of blocks brings each such pair together at
least once. A crowded group is cut once more, by parts of the bits it does not share. Within a group, a table holds each fingerprint's Hamming distances to fixed reference
fingerprints: by the triangle inequality two fingerprints are too far apart if any of these
distances differ by more than the limit. Survivors are compared bit by bit. Only links that join
something new are passed on, so a group of many near copies gives a tree, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidyfeed.operators.components import connected_components
from tidyfeed.operators.reuse import computed_once
from tidyfeed.session import ship_package

BITS = 64
SEED = 42
SHORT_RUN = 16
CROWD = 2048
PIVOTS = np.random.default_rng(1).integers(0, 2**BITS, 16, dtype=np.uint64)


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
    blocks: int | None = None,
) -> DataFrame:
    """One row per input row: the id, its ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_bits`` apart. A
    text without words (NULL, empty, only white space) has fingerprint 0 and is linked like any
    other. Rows with a NULL id are grouped too, but a NULL never names a group with other ids.
    Repeated rows stay repeated; an empty table gives no rows; other columns are not read.

    ``blocks`` (default ``max_bits + 2``) sets how finely the fingerprint is cut for grouping:
    more blocks give smaller groups and more copies of each fingerprint. Raise it by one or two
    for tables of billions of documents.
    """
    ship_package(docs.sparkSession)
    marked = computed_once(fingerprints(docs, id_col, text_col, shingle))
    rooted = rooted_fingerprints(marked, max_bits, blocks)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def first_of_each_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
    blocks: int | None = None,
) -> DataFrame:
    """The smallest id of each group that ``group_near_duplicates`` finds, one row per group."""
    ship_package(docs.sparkSession)
    rooted = rooted_fingerprints(fingerprints(docs, id_col, text_col, shingle), max_bits, blocks)
    return rooted.groupBy("root").agg(F.min("first_id").alias(id_col)).select(id_col)


def rooted_fingerprints(marked: DataFrame, max_bits: int, blocks: int | None) -> DataFrame:
    """Every distinct ``fingerprint``, its smallest id as ``first_id`` and its group's ``root``."""
    distinct = computed_once(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits, blocks or max_bits + 2))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), simhash(text).alias("fingerprint"))


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()  # for bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends[shingle - 1 :].tolist() or [len(joined)]
    counts, step = np.zeros(BITS, np.int64), 1 << 16
    for i in range(0, len(ends), step):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + step], ends[i : i + step])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def near_links(distinct: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two fingerprints at most ``max_bits`` apart."""
    masks = [sum(chosen) for chosen in combinations(_parts(range(BITS), blocks), blocks - max_bits)]
    groups = grouped_by_bits(distinct.select("fingerprint", F.explode(F.array(*map(_literal, masks))).alias("mask")))
    groups = split_crowds(groups, masks, max_bits)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for points, run_ends in _whole_runs(batches):
            yield pd.DataFrame(links_in_runs(points, run_ends, max_bits), columns=["a", "b"])

    return (
        groups.repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInPandas(linked, "a bigint, b bigint")
        .distinct()
    )


def grouped_by_bits(masked: DataFrame) -> DataFrame:
    """``mask``, the ``bits`` of the fingerprint under it, and the ``fingerprint``: equal masks and bits are a group."""
    return masked.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint")


def split_crowds(groups: DataFrame, masks: list[int], max_bits: int, crowd: int = CROWD) -> DataFrame:
    """The groups, those of more than ``crowd`` fingerprints replaced by smaller ones.

    The bits outside a group's mask are cut into ``max_bits + 1`` parts. Two near fingerprints of the
    group differ in ``max_bits`` of them at most, so they agree on one part and meet again there.
    """
    key = ["mask", "bits"]
    crowded = computed_once(groups.groupBy(*key).count().where(F.col("count") > crowd).select(*key))
    if crowded.isEmpty():
        return groups
    finer = [
        F.when(F.col("mask") == _literal(mask), F.array(*[_literal(mask | part) for part in _parts(_unset_bits(mask), max_bits + 1)]))
        for mask in masks
    ]
    split = groups.join(crowded, key, "left_semi").select("fingerprint", F.explode(F.coalesce(*finer)).alias("mask"))
    return groups.join(crowded, key, "left_anti").union(grouped_by_bits(split))


def _parts(bits: Sequence[int], parts: int) -> list[int]:
    """Masks that divide ``bits`` into parts of nearly equal size."""
    edges = [round(i * len(bits) / parts) for i in range(parts + 1)]
    return [sum(1 << bit for bit in bits[lo:hi]) for lo, hi in zip(edges, edges[1:])]


def _unset_bits(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if not mask >> bit & 1]


def _literal(mask: int) -> Column:
    return F.lit(_signed(mask)).cast("bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _whole_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of batches sorted by key, and for each where its key's run ends.

    A run that may go on in the next batch waits for it; runs of a single fingerprint are left out.
    """
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        first, last = batch.iloc[0], batch.iloc[-1]
        goes_on = first["mask"] == last["mask"] and first["bits"] == last["bits"]
        if waiting and goes_on and (waiting[-1][["mask", "bits"]].iloc[-1] == last[["mask", "bits"]]).all():
            waiting.append(batch)
            continue
        rows = pd.concat([*waiting, batch])
        open_run = (rows["mask"] == last["mask"]) & (rows["bits"] == last["bits"])
        waiting = [rows[open_run]]
        yield _runs_of_several(rows[~open_run])
    if waiting:
        yield _runs_of_several(pd.concat(waiting))


def _runs_of_several(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    mask, bits, points = (rows[c].to_numpy() for c in ("mask", "bits", "fingerprint"))
    starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1]))[: len(points)])
    sizes = np.diff(starts, append=len(points))
    several = np.repeat(sizes > 1, sizes)
    ends = np.cumsum(sizes[sizes > 1])
    return points[several], np.repeat(ends, sizes[sizes > 1])


def links_in_runs(points: np.ndarray, run_ends: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that connect the near points of every run.

    Short runs, nearly all, are compared together, each point with the next, the one after it, and
    so on; a long run is searched on its own and gives a tree.
    """
    table = pivot_distances(points)
    sizes = np.bincount(run_ends, minlength=1)[run_ends]
    left, links = np.flatnonzero(sizes <= SHORT_RUN), []
    for step in range(1, SHORT_RUN):
        left = left[left + step < run_ends[left]]
        pairs = left[_near(points, table, left, left + step, max_bits)]
        links.append(np.column_stack([points[pairs], points[pairs + step]]))
    for end in np.unique(run_ends[sizes > SHORT_RUN]).tolist():
        links.append(tree_links(points[end - sizes[end - 1] : end], max_bits))
    return np.concatenate(links)


def pivot_distances(points: np.ndarray) -> np.ndarray:
    """Hamming distances of each point to every reference fingerprint."""
    return np.bitwise_count(points.view(np.uint64)[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def _near(points: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether points ``a`` and ``b`` are near: first by the table, then, for the survivors, bit by bit."""
    near = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
    a, b = np.broadcast_arrays(a, b)
    near[near] = np.bitwise_count((points[a[near]] ^ points[b[near]]).view(np.uint64)) <= max_bits
    return near


def tree_links(points: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that connect all points at most ``max_bits`` apart, one pair for each point reached."""
    table = pivot_distances(points)
    left, reached, links = np.arange(len(points)), [], []
    while left.size:
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = _near(points, table, left, np.array([at]), max_bits)
        close, left = left[near], left[~near]
        links.append(np.column_stack([np.full(close.size, points[at]), points[close]]))
        reached.extend(close.tolist())
    return np.concatenate(links) if links else np.empty((0, 2), np.int64)
