"""Customer ids of one person and ids with similar names, against plain Python and on the stored customers."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tidyfeed.plans.identities import SHORT_NAME, _sharing_key, customer_identities, similar_customer_names
from tidyfeed.sources.tables import raw_customers

SCHEMA = "customer_id bigint, name string, email string, address struct<city:string,state:string,zip:string>"


def plain_identities(rows):
    person = {r.customer_id: r.customer_id for r in rows if r.customer_id is not None}

    def top(i):
        while person[i] != i:
            i = person[i]
        return i

    marks = defaultdict(set)
    for r in rows:
        email, name, zip_code = ((v or "").strip(" ").lower() for v in (r.email, r.name, r.address and r.address.zip))
        if r.customer_id is not None and email:
            marks[email].add(r.customer_id)
        if r.customer_id is not None and name and zip_code:
            marks[name, zip_code].add(r.customer_id)
    for ids in marks.values():
        for i in ids:
            a, b = sorted((top(i), top(min(ids))))
            person[b] = a
    sizes = Counter(map(top, person))
    return {i: (top(i), sizes[top(i)]) for i in person}


def assert_right(customers):
    got = customer_identities(customers).collect()
    want = plain_identities(customers.collect())
    assert len(got) == len(want)
    assert {r.customer_id: (r.person_id, r.accounts) for r in got} == want


def test_links_chain_and_blanks_link_nothing(spark):
    # Made-up customers: a chain over e-mail and name, blanks, NULLs and a value that many share.
    rows = [
        (5, "Ann Lee", "ann@a.example", ("X", "S", "01234")), (9, " ann lee", "Other@a.example ", ("Y", "S", "01234")),
        (2, None, "other@A.example", None), (3, "Ann Lee", None, ("X", "S", None)), (4, " ", "", ("X", "S", "01234")),
        (6, "", " ", None), (None, "Ann Lee", "ann@a.example", ("X", "S", "01234")), (5, "Ann Lee", "ann@a.example", ("X", "S", "01234")),
    ] + [(i, "Shared", f"{i}@b.example", ("X", "S", "9")) for i in range(100, 160)]
    customers = spark.createDataFrame(rows, SCHEMA)
    assert_right(customers)
    assert customer_identities(customers).where("person_id = 2").count() == 3
    assert customer_identities(customers.limit(0)).count() == 0


def test_stored_customers(spark, sf0001, odd):
    for root in (sf0001, odd):
        assert_right(raw_customers(spark, root).select("customer_id", "name", "email", "address"))


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_similar_names(rows, max_edits=2):
    held = defaultdict(set)
    for r in rows:
        name, state = (r.name or "").strip(" ").lower(), ((r.address and r.address.state) or "").strip(" ").lower()
        if r.customer_id is not None and name and state:
            held[state].add((name, r.customer_id))
    found = {}
    for members in held.values():
        for (name, a), (other, b) in combinations(members, 2):
            if a != b and abs(len(name) - len(other)) <= max_edits:
                edits = edits_between(name, other)
                if edits <= max_edits:
                    pair = min(a, b), max(a, b)
                    found[pair] = min(edits, found.get(pair, edits))
    return found


def assert_similar_names(customers, max_edits=2):
    got = similar_customer_names(customers, max_edits).collect()
    want = plain_similar_names(customers.collect(), max_edits)
    assert {(r.customer_a, r.customer_b): r.edits for r in got} == want
    assert len(got) == len(want)
    return want


def test_similar_names_of_every_length(spark):
    # Made-up names of one to sixty letters, each with changed copies; few letters, so that many are near.
    rng = random.Random(5)
    names = ["a", "ab", "", " ", None, "Zoë", "Zoe", "zoë ", "𝒳y", "𝒳"]
    for length in [1, 2, 3, 5, 9, 14, *range(SHORT_NAME - 4, SHORT_NAME + 5), 60]:
        base = [rng.choice("abcdeø") for _ in range(length)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy) + 1)
                copy[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
            names.append("".join(copy))
    rows = [(i % 190, name, None, ("C", rng.choice(["s", " S"]), None)) for i, name in enumerate(names)]
    rows += [(None, "a", None, ("C", "s", None)), (900, "a", None, None), (901, "a", None, ("C", "t", None)), rows[0]]
    customers = spark.createDataFrame(rows, SCHEMA)
    for max_edits in (0, 1, 2):
        assert assert_similar_names(customers, max_edits)
    assert similar_customer_names(customers.limit(0)).count() == 0


def test_similar_names_of_stored_customers(spark, sf0001, odd):
    for root in (sf0001, odd):
        assert_similar_names(raw_customers(spark, root))


def test_names_are_matched_by_number(spark):
    keys = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (2, 9), (1, 9)], "id bigint, key bigint")
    assert set(map(tuple, _sharing_key(keys, keys).collect())) == {(1, 2)}
