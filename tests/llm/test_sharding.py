from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.samples import documents, odd_rows
from tidyfeed.llm.sharding import assign_shards, shuffled_position


def chained_hash(number, step, seed):
    """What Spark's xxhash64 gives for a bigint and two ints."""
    digest = 42
    for value, size in ((number, 8), (step, 4), (seed, 4)):
        digest = xxh64_intdigest(value.to_bytes(size, "little", signed=True), digest)
    return digest - (1 << 64) if digest >> 63 else digest


def plain_position(number, total, seed):
    """The permutation in plain Python: a Feistel network on a grid, walked until back in range."""
    a = next(a for a in range(1, total + 1) if a * a >= total)
    b = -(-total // a)
    while True:
        left, right = divmod(number, b)
        for step in range(1, 7):
            if step % 2:
                left = (left + chained_hash(right, step, seed) % a) % a
            else:
                right = (right + chained_hash(left, step, seed) % b) % b
        number = left * b + right
        if number < total:
            return number


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 40, 41, 257, 1000])
def test_shards_are_even_and_slots_have_no_gaps(spark, rows):
    placed = assign_shards(spark.range(rows).withColumnRenamed("id", "doc_id"), 7).collect()
    assert sorted(r.row_number for r in placed) == list(range(rows))
    assert sorted(r.slot * 7 + r.shard for r in placed) == list(range(rows))


@pytest.mark.parametrize("total", [1, 7, 100, 1001])
def test_positions_equal_a_plain_permutation(spark, total):
    numbers = spark.range(total).select("id", shuffled_position(F.col("id"), F.lit(total).cast("bigint"), 17).alias("position"))
    assert {r.id: r.position for r in numbers.collect()} == {n: plain_position(n, total, 17) for n in range(total)}


def test_rows_without_ids_are_spread(spark):
    docs = spark.range(4000).select(F.lit(None).cast("bigint").alias("doc_id"), F.col("id").alias("content"))
    placed = assign_shards(docs, 8).collect()
    assert sorted(r.slot * 8 + r.shard for r in placed) == list(range(4000))
    shares = Counter(r.shard for r in placed if r.content < 1000)
    assert min(shares.values()) > 80 and max(shares.values()) < 170


def test_order_looks_random_and_does_not_depend_on_partitions(spark):
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    once = {r.doc_id: (r.shard, r.slot) for r in assign_shards(ids.repartition(5), 10).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in assign_shards(ids.coalesce(1), 10).collect()}
    other = {r.doc_id: (r.shard, r.slot) for r in assign_shards(ids, 10, seed=5).collect()}
    assert once == again != other
    low = Counter(once[i][0] for i in range(1000))
    assert min(low.values()) > 60 and max(low.values()) < 140


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark, odd_rows())
    placed = assign_shards(docs, 4)
    assert set(placed.columns) == set(docs.columns) | {"row_number", "slot"}
    assert placed.where("shard >= 0 and row = 'y'").count() == len(odd_rows())
    assert assign_shards(docs.limit(0), 4).count() == 0
