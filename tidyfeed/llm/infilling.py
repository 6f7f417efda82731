"""Turn documents into fill-in-the-middle training texts, and prove that each can be turned back.

A text is cut in three at line ends. Its training form shows prefix and suffix first and the middle
last, each behind a mark. The form is assembled from pieces of bounded size: pieces are brought
together by document, sorted by their place in the output, and streamed through a running digest, so
even a very long text is never held whole after it was read. From the output alone each piece then
gets its place in the original, and a second sort inside the same partitions restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import ship_package

PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
ORIGINAL_ORDER = (PREFIX, MIDDLE, SUFFIX)
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 22

FACTS = [("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
FACTS_DDL = "units bigint, form string, prefix_chars bigint, middle_chars bigint"


def infill_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    infill_percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """The training texts in pieces: joined by ``place``, the ``text`` of a document's pieces is its form.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.
    Cuts and form depend on the seed and the id alone, a NULL id counting as an empty one. A text
    stays plain by chance, if it is empty or NULL, or if it holds one of the marks. ``units`` is its
    number of lines; ``prefix_chars`` and ``middle_chars`` are NULL for plain texts. ``content``, a
    digest of the text, tells rows apart that share an id; equal rows give equal pieces. An empty
    table gives no rows; other columns are not read.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (doc.as_py(), content, *facts, place, piece)
                for doc, text in zip(*batch.columns)
                for content, facts, pieces in [infilled(doc.as_py(), text.as_py() or "", seed, infill_percent, suffix_first_percent)]
                for place, piece in enumerate(pieces)
            )
            yield from _in_batches(rows, [("id", batch.schema.field(0).type), ("content", pa.binary()), *FACTS, ("place", pa.int64()), ("text", pa.string())])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, content binary, {FACTS_DDL}, place bigint, text string"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def restored_digests(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of :func:`infill_pieces`: its facts, ``output_sha256`` and ``restored_sha256``.

    The second digest is that of the text rebuilt from output and form; it equals the original's.
    """
    id_type = pieces.schema[id_col].dataType.simpleString()
    key = f"id {id_type}, content binary"
    assembled = (
        pieces.select(F.col(id_col).alias("id"), "content", "units", "form", "prefix_chars", "middle_chars", "place", "text")
        .repartition("id", "content")
        .sortWithinPartitions("id", "content", "place")
        .mapInArrow(_by_document(_taken_apart, [*FACTS, ("output_sha256", pa.string()), ("copies", pa.int64()), ("part", pa.int64()), ("place", pa.int64()), ("text", pa.string())]),
            f"{key}, {FACTS_DDL}, output_sha256 string, copies bigint, part bigint, place bigint, text string")
    )
    return (
        assembled.sortWithinPartitions("id", "content", "part", "place")
        .mapInArrow(_by_document(_restored, [*FACTS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())]),
            f"{key}, {FACTS_DDL}, output_sha256 string, restored_sha256 string")
        .drop("content")
        .withColumnRenamed("id", id_col)
    )


def infilled(doc: object, text: str, seed: int, infill_percent: int, suffix_first_percent: int) -> tuple[bytes, tuple, Iterator[str]]:
    """Digest, facts and output pieces of one document."""
    content = hashlib.sha256(text.encode()).digest()
    numbers = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    first, second, chance, order = (int.from_bytes(numbers[i : i + 4]) for i in range(0, 16, 4))
    lines = text.split("\n")
    units = len(lines) - (not lines[-1])
    if not text or chance % 100 >= infill_percent or any(mark in text for mark in ORIGINAL_ORDER):
        return content, (units, "plain", None, None), _pieces(text)
    low, high = sorted((first % (units + 1), second % (units + 1)))
    a = min(len(text), sum(map(len, lines[:low])) + low)
    b = min(len(text), a + sum(map(len, lines[low:high])) + high - low)
    form = "spm" if order % 100 < suffix_first_percent else "psm"
    parts = {PREFIX: text[:a], MIDDLE: text[a:b], SUFFIX: text[b:]}
    return content, (units, form, a, b - a), (piece for mark in FORMS[form] for piece in _pieces(mark + parts[mark]))


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length, cut behind a line where there is one."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        end = text.rfind("\n", at, at + PIECE_CHARS) + 1 or at + PIECE_CHARS
        yield text[at:end]
        at = end
    yield text[at:]


def _taken_apart(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Digest one document's output in order, and give every piece its part and place in the original.

    A row without text carries the facts. Equal rows of the input come as repeated pieces: each piece
    is used once, and the repeats are counted.
    """
    digest, part, copies, last = hashlib.sha256(), 0, 0, -1
    for *facts, place, text in rows:
        copies += place == 0
        if place == last:
            continue
        last = place
        digest.update(text.encode())
        if facts[1] != "plain" and text[:3] in ORIGINAL_ORDER:
            part, text = ORIGINAL_ORDER.index(text[:3]), text[3:]
        yield *NO_FACTS, None, None, part, place, text
    yield *facts, digest.hexdigest(), copies, -1, -1, None


NO_FACTS = (None,) * len(FACTS)


def _restored(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Digest one document's pieces in their original order; the row with the facts comes first."""
    rows = iter(rows)
    *facts, output_sha256, copies, _, _, _ = next(rows)
    digest = hashlib.sha256()
    for row in rows:
        digest.update(row[-1].encode())
    for _ in range(copies):
        yield *facts, output_sha256, digest.hexdigest()


def _by_document(use: Callable[[Iterable[tuple]], Iterator[tuple]], columns: list[tuple[str, pa.DataType]]) -> Callable:
    """A function over sorted batches that hands ``use`` the rows of one document at a time, as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        key = [("id", first.schema.field(0).type), ("content", pa.binary())]

        def rows() -> Iterator[tuple]:
            yield from zip(*map(pa.Array.to_pylist, first.columns))
            for batch in batches:
                yield from zip(*map(pa.Array.to_pylist, batch.columns))

        documents = groupby(rows(), key=lambda row: row[:2])
        yield from _in_batches(((*doc, *found) for doc, own in documents for found in use(row[2:] for row in own)), [*key, *columns])

    return run


def _in_batches(rows: Iterable[tuple], columns: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most 1,000 rows and about ``BATCH_CHARS`` characters in the last column."""
    schema, held, chars = pa.schema(columns), [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == 1000 or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
