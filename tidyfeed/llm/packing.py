"""Pack documents into training windows, in stored order, cutting where it hurts least.

The documents of a partition form one token stream. Every document end, every sentence end and,
in text without sentences, every few dozen tokens is a possible cut. A dynamic programme picks
the cuts that minimise padding plus a penalty for each cut inside a document; because a window
holds a bounded number of tokens, the best predecessor of every cut comes from a monotone queue,
so the work is linear in the number of possible cuts. Nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.vocabulary import encode_text, id_encoder, read_vocabulary
from tidyfeed.session import ship_package

SENTENCE_PENALTY = 4
INSIDE_PENALTY = 24
INSIDE_STEP = 64
STREAM_TOKENS = 1 << 20
SENTENCE_ENDS = tuple(".!?…。！？\n")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its tokens.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` (tokens of the window before
    the piece) and ``tokens`` (little-endian unsigned 32-bit ids). A NULL or empty text is the end
    token alone; repeated rows and NULL ids are packed like any other row; an empty table gives no
    rows. Other columns are not read. Each partition ends with one window that may be short.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = TokenStream(window, *_cut_tables(vocabulary.value), first_sequence=TaskContext.get().partitionId() << 33)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode_text(vocabulary.value, text.as_py() or "")
                stream.add(doc.as_py(), np.append(ids, np.uint32(end_id)))
                if stream.size >= STREAM_TOKENS:
                    yield _record_batch(stream.packed(more=True), kind)
        if stream.size:
            yield _record_batch(stream.packed(more=False), kind)

    schema = (
        f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
    )
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def _record_batch(columns: dict[str, list], id_type: pa.DataType) -> pa.RecordBatch:
    types = {"id": id_type, "tokens": pa.binary()}
    arrays = [pa.array(values, type=types.get(name, pa.int64())) for name, values in columns.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _cut_tables(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Per token id: whether its text ends a sentence, and whether it starts with white space."""
    if hash(vocabulary) not in _tables:
        encoder = id_encoder(vocabulary)
        ends = np.zeros(encoder.n_vocab + 1, bool)
        starts = np.zeros(encoder.n_vocab + 1, bool)
        for token in range(encoder.n_vocab):
            text = encoder.decode([token])
            ends[token] = text.endswith(SENTENCE_ENDS)
            starts[token] = text[:1].isspace()
        _tables[hash(vocabulary)] = ends, starts
    return _tables[hash(vocabulary)]


class TokenStream:
    """Documents in order, packed whenever enough tokens have gathered."""

    def __init__(self, window: int, ends: np.ndarray, starts: np.ndarray, first_sequence: int = 0):
        self.window, self.ends, self.starts = window, ends, starts
        self.sequence = first_sequence
        self.docs: list[tuple[object, int, int, np.ndarray]] = []  # id, tokens before, tokens in all, ids
        self.size = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.docs.append((doc, 0, len(ids), ids))
        self.size += len(ids)

    def packed(self, more: bool) -> dict[str, list]:
        """The pieces of all complete windows; with ``more`` to come, the last window stays open."""
        edges, penalties, doc_starts = self._possible_cuts()
        cuts = choose_cuts(edges, penalties, self.window, more)
        stop = cuts[-2] if more and len(cuts) > 1 else cuts[-1]
        closed = np.array([c for c in cuts if c <= stop], np.int64)
        stream = np.concatenate([d[3] for d in self.docs]).astype("<u4", copy=False)
        starts = np.union1d(doc_starts, closed[:-1])
        starts = starts[starts < stop]
        stops = np.append(starts[1:], stop)
        which = np.searchsorted(doc_starts, starts, "right") - 1
        windows = np.searchsorted(closed, starts, "right") - 1
        raw = stream.tobytes()
        out = {
            "id": [self.docs[d][0] for d in which],
            "start": [self.docs[d][1] + int(s - doc_starts[d]) for d, s in zip(which, starts)],
            "length": (stops - starts).tolist(),
            "doc_tokens": [self.docs[d][2] for d in which],
            "sequence_id": (windows + self.sequence).tolist(),
            "offset": (starts - closed[windows]).tolist(),
            "tokens": [raw[4 * a : 4 * b] for a, b in zip(starts, stops)],
        }
        self.sequence += len(closed) - 1
        self._keep_from(int(stop), doc_starts)
        return out

    def _keep_from(self, stop: int, doc_starts: np.ndarray) -> None:
        rest = []
        for (doc, before, total, ids), start in zip(self.docs, doc_starts.tolist()):
            if start + len(ids) > stop:
                used = max(0, stop - start)
                rest.append((doc, before + used, total, ids[used:]))
        self.docs, self.size = rest, self.size - stop

    def _possible_cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stream = np.concatenate([d[3] for d in self.docs])
        doc_ends = np.cumsum([len(d[3]) for d in self.docs])
        sentences = np.flatnonzero(self.ends[stream[:-1]] & self.starts[stream[1:]]) + 1
        marks = np.union1d(doc_ends, sentences)
        gaps = np.diff(marks, prepend=0)
        wide = np.flatnonzero(gaps > INSIDE_STEP)
        inside = [np.arange(marks[i] - gaps[i] + INSIDE_STEP, marks[i], INSIDE_STEP) for i in wide]
        edges = np.unique(np.concatenate([[0], marks, *inside]).astype(np.int64))
        penalties = np.full(len(edges), INSIDE_PENALTY)
        penalties[np.isin(edges, sentences)] = SENTENCE_PENALTY
        penalties[np.isin(edges, doc_ends)] = 0
        return edges, penalties, np.append(0, doc_ends[:-1])


def choose_cuts(edges: np.ndarray, penalties: np.ndarray, window: int, open_end: bool = False) -> list[int]:
    """The cheapest cuts from ``edges[0]`` to ``edges[-1]`` with at most ``window`` tokens between two.

    A window costs its padding, a cut its penalty. With ``open_end`` the last window costs nothing,
    because more tokens will follow. No two neighbouring edges may be more than a window apart.
    """
    at, fee = edges.tolist(), penalties.tolist()
    cost, before = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], 0)])  # (cost + position, edge), rising in both
    last = len(at) - 1
    for j in range(1, last + 1):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        if j == last and open_end:
            before[j] = min((i for _, i in queue), key=cost.__getitem__)
            break
        best, before[j] = queue[0]
        cost[j] = best + window - here + fee[j]
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [at[last]]
    while last:
        last = before[last]
        cuts.append(at[last])
    return cuts[::-1]
