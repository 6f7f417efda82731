"""Find exact copies among documents that keep arriving, however long ago the first one came.

A stream keeps one entry per distinct text in Spark's disk-backed state: the text's digest, the id
of the document that stays, where its content lies, and how many rows hold the text. Entries never
expire, so a copy is found years later; texts themselves are not kept. Where a digest was met more
than once, the full texts behind it are read again and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# State on the executors' disks, its changes saved to shared storage after every batch. Without
# space reserved ahead, hundreds of small partitions take no more disk than their entries.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILTER_ROWS = 1 << 20


class DigestClashError(ValueError):
    """Two different texts have the same digest."""


def remember_documents(arrivals: DataFrame, memory: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Add everything that arrived since the last call to ``memory``, and return when that is done.

    ``arrivals`` is a stream over files. ``memory`` is a folder on shared storage that belongs to
    this stream; a stopped call goes on where it was.
    """
    spark = arrivals.sparkSession
    location = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    entries = arrivals.select(text_digest(text_col).alias("digest"), F.struct(F.col(id_col).alias("id"), location.alias("location")).alias("entry"))
    known = entries.groupBy("digest").agg(F.max("entry").alias("kept"), F.count("*").alias("copies"))
    with _settings(spark, STATE_ON_DISK):
        stream = known.writeStream.outputMode("update").format("noop").option("checkpointLocation", memory)
        stream.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def remembered_texts(spark: SparkSession, memory: str) -> DataFrame:
    """``digest``, ``keep_id``, its ``location`` (file and row) and ``copies``, one row per distinct text."""
    state = spark.read.format("statestore").load(memory)
    return state.select(
        "key.digest", F.col("value.max.id").alias("keep_id"), F.col("value.max.location").alias("location"), F.col("value.count").alias("copies")
    )


def judge_copies(docs: DataFrame, memory: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``text_sha256``, ``keep_id``, ``copies`` and ``kept``.

    ``docs`` reads the files that ``memory`` has seen. Texts are equal if they are so after
    lower-casing A-Z; NULL counts as empty. The row with the largest id stays; a NULL id stays only
    if the text has no other, and of rows that repeat an id one stays. An empty table gives no rows;
    other columns are not read. If two different texts share a digest, the job ends with an error.
    """
    texts = remembered_texts(docs.sparkSession, memory)
    compare_texts(docs, texts.where("copies > 1"), text_col)
    own = docs.select(
        F.col(id_col).alias("id"),
        text_digest(text_col).alias("digest"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    here = (F.col("file") == F.col("location.file")) & (F.col("row") == F.col("location.row"))
    return own.join(texts, "digest").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_sha256"), "keep_id", "copies", here.alias("kept")
    )


def compare_texts(docs: DataFrame, repeated: DataFrame, text_col: str) -> None:
    """Compare all texts whose ``digest`` is in ``repeated``, byte by byte; raise if any two differ.

    The least and the greatest text of a digest must be the same; both are found before the shuffle
    in every task, so a text with very many copies is no burden. A filter of fixed size keeps most
    texts that have no copy out of the shuffle.
    """
    place = F.xxhash64("digest").bitwiseAND(F.lit(64 * FILTER_ROWS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    taken = repeated.groupBy(F.shiftright(place, 6).alias("filter_row")).agg(F.bit_or(bit).alias("bits"))
    texts = docs.select(text_digest(text_col).alias("digest"), ascii_lower(text_col).alias("text"))
    suspects = texts.withColumn("filter_row", F.shiftright(place, 6)).join(F.broadcast(taken), "filter_row")
    ends = suspects.where(F.col("bits").bitwiseAND(bit) != 0).groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    clash = ends.where("least != greatest").select("digest").first()
    if clash:
        raise DigestClashError(f"different texts share the digest {clash.digest}")


def text_digest(text_col: str) -> Column:
    return F.sha2(ascii_lower(text_col).cast("binary"), 256)


def ascii_lower(text_col: str) -> Column:
    """The text with A-Z in lower case, all else unchanged; NULL becomes empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
