import numpy as np

from tidyfeed.llm.neighbours import nearest_vectors
from tidyfeed.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score double, size int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 0.0, 0) for i, v in vectors], SCHEMA)


def brute(queries, vectors, k=10):
    out = {}
    for q, v in queries:
        far = [(float(np.sqrt(((np.asarray(v, np.float32).astype(float) - np.asarray(w, np.float32).astype(float)) ** 2).sum())), i) for i, w in vectors if i != q]
        out[q] = sorted(far)[:k]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.score, r.vec_id))
    return out


def test_recall_against_brute_force(spark, sf001):
    vectors = read_table(spark, sf001, "embeddings")
    found = by_query(nearest_vectors(vectors.where("vec_id % 10 = 0"), vectors, block_rows=200, block_queries=20).collect())
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    want = brute([r for r in rows if r[0] % 10 == 0], rows)
    assert set(found) == set(want)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    exact = {(q, i): s for q in want for s, i in brute([r for r in rows if r[0] == q], rows, len(rows))[q]}
    assert all(abs(s - exact[q, i]) < 1e-12 for q in found for s, i in found[q])


def test_ties_repeats_and_few_vectors(spark):
    vectors = [(i, [float(i % 3), 1.0]) for i in range(7)]
    found = by_query(nearest_vectors(table(spark, vectors[:2]), table(spark, vectors)).collect())
    assert found == brute(vectors[:2], vectors)
    asked_twice = nearest_vectors(table(spark, [vectors[0]] * 3), table(spark, vectors))
    assert by_query(asked_twice.collect()) == brute(vectors[:1], vectors)
    many = [(i, [1.0, 1.0]) for i in range(300)]
    assert by_query(nearest_vectors(table(spark, many[:1]), table(spark, many)).collect()) == brute(many[:1], many)


def test_unusable_vectors_take_no_part(spark):
    odd = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (None, [1.0, 1.0]), (7, [1.0, 2.0, 3.0]), (8, [1.0, 2.0]), (9, [2.0, 2.0]),
    ]
    found = by_query(nearest_vectors(table(spark, odd), table(spark, odd)).collect())
    assert found == {8: [(1.0, 9)], 9: [(1.0, 8)]}
    assert nearest_vectors(table(spark, []), table(spark, odd)).count() == 0
