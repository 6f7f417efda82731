import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import documents, odd_rows, prose
from tidyfeed.llm import simhash
from tidyfeed.operators.components import connected_components
from tidyfeed.sources.tables import read_table


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    return value - (1 << 64) if value >> 63 else value


def plain_groups(marks, max_bits=4):
    """The smallest id reachable from each position of a list of (id, fingerprint)."""
    parent = list(range(len(marks)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits:
                parent[top(i)] = top(j)
    first = {}
    for i, (doc, _) in enumerate(marks):
        if doc is not None:
            first[top(i)] = min(doc, first.get(top(i), doc))
    return [first.get(top(i)) for i in range(len(marks))]


def test_groups_equal_brute_force(spark, sf0001):
    edited = [(50 + i, prose(1, 400).replace("river", "brook", i), "s") for i in range(12)]
    for docs in (documents(spark, odd_rows() + edited), read_table(spark, sf0001, "documents")):
        rows = docs.select("doc_id", "text").collect()
        marks = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
        want = sorted((str(d), f, str(c)) for (d, f), c in zip(marks, plain_groups(marks)))
        got = simhash.group_near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
        assert sorted((str(d), f, str(c)) for d, f, c in got) == want


def test_tree_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(200)]
    points = np.unique([int(centres[i % 6]) ^ f for i, f in enumerate(flips)]).astype(np.uint64).view(np.int64)
    links = simhash.tree_links(points, 4)
    assert len(links) < len(points)
    marks = list(enumerate(points.tolist()))
    want = plain_groups(marks)
    parent = {p: p for p in points.tolist()}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links.tolist():
        parent[top(a)] = top(b)
    same = {(want[i], top(p)) for i, p in marks}
    assert len(same) == len(set(want)) == len({t for _, t in same})


def test_runs_are_linked_across_batches():
    rng = np.random.default_rng(4)
    keys = np.sort(np.append(rng.integers(0, 300, 900), [70] * 80))
    points = rng.integers(0, 2**63, 980) & ~0xFF | rng.integers(0, 256, 980)
    points = np.where(rng.random(980) < 0.7, keys * 7919 + (points & 15), points)
    rows = pd.DataFrame({"mask": 0, "bits": keys, "fingerprint": points})
    for size in (1, 7, 64, 980):
        batches = (rows.iloc[i : i + size] for i in range(0, len(rows), size))
        links = np.concatenate([simhash.links_in_runs(p, ends, 4) for p, ends in simhash._whole_runs(batches)])
        whole = [simhash.tree_links(run["fingerprint"].to_numpy(), 4) for _, run in rows.groupby("bits")]
        assert joined(links) == joined(np.concatenate(whole))


def joined(links):
    """Sets of connected points."""
    groups = {}
    for a, b in links.tolist():
        both = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(both, frozenset(both)))
    return set(groups.values()) - {g for g in groups.values() if len(g) == 1}


def test_splitting_crowded_groups_loses_no_near_pair(spark):
    rng = np.random.default_rng(6)
    shared = int(rng.integers(0, 2**63)) & ~0xFFFFFFFFFF  # the upper bits are the same in all
    points = {shared | int(low) for low in rng.integers(0, 2**40, 3000)}
    points |= {p ^ sum(1 << int(b) for b in rng.choice(40, 4, replace=False)) for p in list(points)[:300]}
    points = np.array(sorted(points), np.int64)
    distinct = spark.createDataFrame([(int(p),) for p in points], "fingerprint bigint")
    masks = [0xFFFFF << 44, 0xFF << 56 | 0xFF, 0xFFFF]
    groups = simhash.grouped_by_bits(distinct.crossJoin(spark.createDataFrame([(simhash._signed(m),) for m in masks], "mask bigint")))
    split = simhash.split_crowds(groups, masks, 4, crowd=500)
    assert split.groupBy("mask", "bits").count().agg({"count": "max"}).first()[0] <= 500
    assert joined(simhash.near_links(distinct, 4, 6).toPandas().to_numpy()) == joined(simhash.tree_links(points, 4))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash.split_crowds, "__defaults__", (500,))
        assert joined(simhash.near_links(distinct, 4, 6).toPandas().to_numpy()) == joined(simhash.tree_links(points, 4))


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (101, 100), (200, 201)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_empty_table(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0
