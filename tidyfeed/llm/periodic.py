"""Find stretches of text that repeat the same words over and over, and take the repeats out.

A run is a stretch of words that keeps one period and that no neighbouring word extends. The words
of a text are replayed over the suffix automaton of the text. Its suffix links form a tree whose
paths to the root hold all suffixes of what was read so far; a link-cut tree keeps, for every
segment of such a path, where those suffixes last ended. Each new word recolours its own path. If a
segment's longest suffix is at least as long as the way back to its last end, the two copies touch:
they are a square, and its longest form is the run so far.

Few texts repeat anything. Every three words in a row of a run occur several times in it, so a text
is first cut where that is not so, and only the stretches left are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import ship_package

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start (words are counted from 0), length and smallest period of every run of at
    least ``min_words`` words and ``min_repeats`` periods, by start, then period. ``collapsed`` is
    the text's words with single spaces between, without those that only repeat the first period
    of a run. A NULL or empty text has no words, no runs and an empty ``collapsed``. Repeated rows
    are treated alike; an empty table gives no rows; other columns are not read.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search_text(text.as_py() or b"", min_words, min_repeats) for text in batch.column(1)]
            columns = zip(*found) if found else ((), (), ())
            arrays = [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), RUNS, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_words", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def search_text(text: bytes, min_words: int, min_repeats: int) -> tuple[int, list[dict], str]:
    words = text.split()  # for bytes: at the six ASCII white-space characters
    runs = sorted(
        (first + start, length, period)
        for first, stop in repetitive_stretches(words, min_words, min_repeats)
        for start, length, period in runs_of(words[first:stop])
        if length >= max(min_words, min_repeats * period)
    )
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        rest = [words[i] for i in np.flatnonzero(kept).tolist()]
    else:
        rest = words
    named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
    return len(words), named, b" ".join(rest).decode()


def repetitive_stretches(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Stretches (first, stop) that hold every run asked for; most texts have none.

    A run of period ``q`` holds at least ``min_repeats * q - 2`` triples of neighbouring words, of
    ``q`` kinds. So each triple occurs ``min_repeats - 1`` times in it, or for ``q = 1`` at least
    ``min_words - 2`` times. Hashes stand for words: a clash can only keep a stretch too many.
    """
    needed = min(min_repeats - 1, max(min_words, min_repeats) - 2)
    if len(words) < max(min_words, min_repeats):
        return []
    if needed < 2:
        return [(0, len(words))]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    triples = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
    found, waiting = [], [(0, len(triples))]
    while waiting:
        first, stop = waiting.pop()
        part = triples[first:stop]
        ordered = np.sort(part)
        often = ordered[needed - 1 :][ordered[needed - 1 :] == ordered[: len(ordered) - needed + 1]]
        if not often.size:
            continue
        often = np.unique(often)
        repeated = often[np.minimum(np.searchsorted(often, part), often.size - 1)] == part
        edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]))) + first
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a + 2 >= max(min_words, min_repeats):
                (found if (a, b) == (first, stop) else waiting).append((a, b))
    return [(a, b + 2) for a, b in found]


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least two periods."""
    automaton = SuffixAutomaton(words)
    paths = LastEnds(automaton.link)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        for last_end, deepest in paths.recolour(state, end):
            period, shared = end - last_end, automaton.length[deepest]
            if period <= shared:
                ends[end - period - shared + 1, period] = end
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


class SuffixAutomaton:
    """States of a sequence's substrings: suffix ``link``, longest ``length``, and the state of each prefix."""

    def __init__(self, words: list):
        self.link, self.length, self.prefixes = [-1], [0], []
        link, length, steps = self.link, self.length, [{}]
        last = 0
        for word in words:
            state = len(link)
            length.append(length[last] + 1)
            steps.append({})
            link.append(0)
            at = last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = state
                at = link[at]
            if at >= 0:
                after = steps[at][word]
                if length[after] != length[at] + 1:
                    shorter = len(link)
                    length.append(length[at] + 1)
                    steps.append(steps[after].copy())
                    link.append(link[after])
                    link[after] = shorter
                    while at >= 0 and steps[at].get(word) == after:
                        steps[at][word] = shorter
                        at = link[at]
                    after = shorter
                link[state] = after
            last = state
            self.prefixes.append(state)


class LastEnds:
    """A link-cut tree over suffix links; each preferred path has the colour of the last end seen there.

    Paths are splay trees ordered by depth. Only a splay tree's root carries the path's colour.
    """

    def __init__(self, link: list[int]):
        nodes = len(link)
        self.parent, self.upper, self.lower = list(link), [-1] * nodes, [-1] * nodes
        self.colour = [-1] * nodes

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Make the path from ``node`` to the root one segment of ``colour``.

        Returns the segments it was made of before: colour and deepest node on the path.
        """
        parent, lower, colours = self.parent, self.lower, self.colour
        segments, below, at = [], -1, node
        while at >= 0:
            self._splay(at)
            if colours[at] >= 0:
                segments.append((colours[at], at))
            if lower[at] >= 0:
                colours[lower[at]] = colours[at]
            lower[at] = below
            below, at = at, parent[at]
        colours[below] = colour
        self._splay(node)
        return segments

    def _splay(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            above = parent[node]
            if above < 0 or (upper[above] != node and lower[above] != node):
                return
            top = parent[above]
            if top >= 0 and (upper[top] == above or lower[top] == above):
                self._rotate(above if (upper[top] == above) == (upper[above] == node) else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        above = parent[node]
        top = parent[above]
        if top >= 0:
            if upper[top] == above:
                upper[top] = node
            elif lower[top] == above:
                lower[top] = node
        near, far = (upper, lower) if upper[above] == node else (lower, upper)
        moved = far[node]
        near[above] = moved
        if moved >= 0:
            parent[moved] = above
        far[node] = above
        parent[above], parent[node] = node, top
        self.colour[node] = self.colour[above]
