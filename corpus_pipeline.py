"""From raw documents to packed training windows: filter, drop near duplicates, mix, pack.

Each stage takes (spark, docs, sf_dir) and returns a table that is stored and read back before the
next stage, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm import mixing, packing, quality, simhash
from tidyfeed.llm.vocabulary import default_vocabulary
from tidyfeed.session import work_dir
from tidyfeed.sources.tables import read_table


def row_key() -> Column:
    """What tells a document's row from others: its id, NULL last, and a hash of source and text.

    The key itself is never NULL, so rows without an id find their match in joins, and rows that
    share an id but not their content stay apart.
    """
    doc_id, source = F.col("doc_id"), F.col("source")
    content = F.xxhash64(source.isNull(), source, F.col("text"))
    return F.struct(doc_id.isNull().alias("without_id"), doc_id.alias("doc_id"), content.alias("content"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Every row as ``row``, with its ``key``."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("key"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality.judge_documents(docs.select(row_key().alias("key"), "source", "text"), "key")
    return with_keys(docs).join(verdicts.where("kept").select("key"), "key", "left_semi").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row repeats."""
    first = simhash.first_of_each_group(docs.select(row_key().alias("key"), "text"), "key")
    return with_keys(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and their places in training windows."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
