"""The operators applied to whole stored tables, with compact results that are easy to compare.

Every function takes a session and the folder that holds the tables, each stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm import exact_copies, infilling, licenses, mixing, neighbours, packing, quality, sharding, simhash, token_counts, url_filter
from tidyfeed.llm.vocabulary import default_vocabulary
from tidyfeed.session import work_dir
from tidyfeed.sources.tables import read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2048 tokens, with its ids' CRC-32."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether quality rules keep it."""
    return quality.judge_documents(read_table(spark, root, "documents"))


def shard_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    plan = mixing.plan_mixture(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document mentions, and where its plain licence phrases stand."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    phrases = F.filter("detections", lambda d: d.rule == "phrase")
    shown = F.filter("detections", lambda d: ~d.suppressed)

    def labels(detections):
        return F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label)))

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d.first_word)).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d.first_word)).alias("last_word"),
        F.array_join(labels(phrases), ",").alias("base_labels"),
        F.array_join(labels(F.concat(phrases, shown)), ",").alias("labels"),
        (F.coalesce(F.array_max(F.transform(shown, lambda d: d.priority)), F.lit(0)) / 100.0).alias("score"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to use each page. A page's address ends in the id of the document taken from it."""
    pages = read_table(spark, root, "pages")
    doc_id = F.regexp_extract(url_filter.path_of(F.col("url")), r"^/[a-z]+/(\d{1,18})(?:\D|$)", 1).try_cast("bigint")
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("toxic") == 1).alias("bad"))
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    rules = spark.createDataFrame(URL_RULES, "rule_host string, prefix string, decision string")
    return url_filter.judge_urls(pages, outcomes, rules).select("page_id", "host", "path", "rule", "verdict", "bad_rate_bound")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut for filling in its middle, with digests of the output and of the text restored from it."""
    digests = infilling.restored_digests(infilling.infill_pieces(read_table(spark, root, "documents")))
    return digests.withColumnRenamed("units", "n")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, found by streaming the documents' files."""
    docs = read_table(spark, root, "documents")
    # In braces the name is a pattern, which a stream takes for a single file as well as for a folder.
    arrivals = spark.readStream.schema(docs.schema).parquet(f"{root.rstrip('/')}/{{documents.parquet}}")
    memory = work_dir(spark, "exact-copies")
    exact_copies.remember_documents(arrivals, memory)
    return exact_copies.judge_copies(docs, memory).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", "text_sha256"
    )
