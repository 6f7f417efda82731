import re

import pytest

from tests.llm.samples import documents, odd_rows, prose
from tidyfeed.llm.mixing import mix_documents, plan_mixture


def plain_targets(sizes, weights, share, most):
    """Targets of sources listed in order, by raising one common price step by step."""
    total, left, out = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while left:
        price = total / sum(weights[i] for i in left)
        full = {i for i in left if weights[i] * price >= most * sizes[i]}
        if not full:
            for i in left:
                out[i] = weights[i] * price
            break
        for i in full:
            out[i] = most * sizes[i]
            total -= out[i]
        left -= full
    return out


def test_targets_and_taken_words(spark):
    sources = ["a", "b", "B", "é", "zz", None]
    counts = [900, 300, 150, 600, 40, 200]
    rows, doc = [], 0
    for source, n in zip(sources, counts):
        for _ in range(n):
            rows.append((doc, prose(doc, 20 + doc % 9), source))
            doc += 1
    order = ["B", "a", "b", "zz", "é", None]
    size = {s: sum(len(t.split()) for _, t, source in rows if source == s) for s in order}
    want = dict(zip(order, plain_targets([size[s] for s in order], [5, 2, 1, 5, 2, 1], 1.5, 2.0)))
    source_of = {i: s for i, _, s in rows}
    taken = dict.fromkeys(order, 0)
    for r in plan_mixture(documents(spark, rows)).collect():
        source = source_of[r.doc_id]
        assert r.source_size == size[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.copies <= 2
        taken[source] += r.copies * r.size
    assert sum(want.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in order:
        assert taken[source] == pytest.approx(want[source], rel=0.15)


def test_odd_rows_are_planned_once_and_alike(spark):
    docs = documents(spark, odd_rows())
    plan = plan_mixture(docs).collect()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, _ in odd_rows())
    assert sorted(r.size for r in plan) == sizes
    assert len({r.copies for r in plan if r.doc_id == 3}) == 1
    assert sorted(map(str, plan)) == sorted(map(str, plan_mixture(docs.coalesce(1)).collect()))


def test_mixed_rows_keep_all_columns(spark):
    docs = documents(spark, odd_rows())
    copies = {r.doc_id: r.copies for r in plan_mixture(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    want = sorted(str(r[0]) for r in odd_rows() for _ in range(copies[r[0]]))
    assert sorted(str(r.doc_id) for r in mixed.collect()) == want
    assert mix_documents(docs.limit(0)).count() == 0 == plan_mixture(docs.limit(0)).count()


def test_rows_without_ids_are_drawn_one_by_one(spark):
    docs = documents(spark, [(None, prose(i, 20), "a") for i in range(400)])
    assert 500 < mix_documents(docs, total_share=1.5).count() < 700


def test_sources_without_words(spark):
    plan = plan_mixture(documents(spark, [(1, None, "a"), (2, "", "b")])).collect()
    assert [(r.size, r.target, r.copies) for r in plan] == [(0, 0.0, 0)] * 2
