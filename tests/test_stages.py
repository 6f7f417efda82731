import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeed import schemas
from tidyfeed.plans import checks, reports, stages

from tests.samples import T, sample_customers, sample_orders


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_sample_dedupe_and_clean(spark):
    deduped = stages.dedupe_orders(sample_orders(spark))
    assert deduped.count() == 8
    assert as_dict(deduped, "order_id")[101]["status"] == "shipped"
    clean = stages.clean_orders(deduped)
    rows = as_dict(clean, "order_id")
    assert {k: round(v["line_total"], 2) for k, v in rows.items()} == {
        101: 25.2, 102: 30.0, 103: 2150.75, 106: 45.0, 107: 60.2, 108: 10.5,
    }
    assert rows[103]["order_date"] == dt.date(2023, 10, 21) and rows[103]["status"] == "completed"
    assert rows[107]["status"] == "unknown"
    assert (clean.schema["quantity"].dataType.simpleString(), clean.schema["price"].dataType.simpleString()) == ("int", "double")


def test_sample_summary_both_modes(spark):
    clean = stages.clean_orders(stages.dedupe_orders(sample_orders(spark)))
    latest = stages.latest_customers(sample_customers(spark))
    kept = stages.customer_order_summary(clean, latest)
    assert sorted(map(tuple, kept.collect())) == [
        (0, None, 1, 45.0),
        (31, "Noor Halim", 2, 55.2),
        (32, "Ida Brandt", 1, 2150.75),
        (34, "Teo Marsh", 1, 60.2),
        (39, None, 1, 10.5),
    ]
    matched = stages.customer_order_summary(clean, latest, keep_unmatched=False)
    assert sorted(r.customer_id for r in matched.collect()) == [31, 32, 34]
    assert [r.customer_id for r in stages.customer_order_summary(clean, latest, min_orders=2).collect()] == [31]


def test_sample_tag_revenue_and_reconcile(spark):
    clean = stages.clean_orders(stages.dedupe_orders(sample_orders(spark)))
    latest = stages.latest_customers(sample_customers(spark))
    summary = stages.customer_order_summary(clean, latest)
    tags = {r.tag: r.revenue for r in stages.tag_revenue(summary, latest).collect()}
    assert tags == {"b2b": 2205.95, "loyalty": 115.4, "student": 60.2}
    rec = checks.reconcile_revenue(clean, latest).first()
    assert (rec.clean_revenue, rec.attributed, rec.unassigned, rec.balanced) == (2321.65, 2276.65, 45.0, True)
    doubled = checks.reconcile_revenue(clean, latest.union(latest.where("customer_id = 31"))).first()
    assert not doubled.balanced and doubled.difference == -55.2


def test_revenue_of_a_very_large_account_balances(spark):
    clean = spark.range(2_000_000).selectExpr("id AS order_id", "7L AS customer_id", "8123.1D + id % 10 / 100 AS line_total")
    latest = stages.latest_customers(sample_customers(spark))
    assert checks.reconcile_revenue(clean, latest).first().balanced


def test_oversized_quantity_and_price_with_a_line_break_are_set_aside(spark):
    # Made-up corrupted rows.
    rows = [
        (1, 31, "A", 3_000_000_000, "$5.00", "x", "2024-01-01", T(2024, 1, 1), 1),
        (2, 31, "A", 1, "2.00\n", "x", "2024-01-01", T(2024, 1, 1), 1),
        (3, 31, "A", 1, "2.00", "x", "2024-01-01", T(2024, 1, 1), 1),
    ]
    deduped = stages.dedupe_orders(spark.createDataFrame(rows, schemas.RAW_ORDERS))
    assert [r.order_id for r in stages.clean_orders(deduped).collect()] == [3]
    reasons = {r.order_id: r.reason for r in checks.quarantine_orders(deduped).collect()}
    assert reasons == {1: "quantity_missing", 2: "price_unreadable"}


def test_ties_nulls_and_odd_rows(spark):
    # Made-up rows: a tie on updated_at, NULL times and ids, junk prices, a dropped newest copy.
    rows = [
        (10, 1, "A", 1, "$5.00", "x", "2024-01-01", T(2024, 1, 1), 1),
        (10, 1, "A", 1, "$6.00", "y", "2024-01-01", T(2024, 1, 1), 2),
        (11, 1, "B", 1, "$5.00", "x", "2024-01-01", None, 1),
        (11, 1, "B", 1, "$7.00", "x", "2024-01-01", T(2023, 1, 1), 1),
        (12, 2, "C", 1, "$9.00", "x", "2024-01-01", T(2024, 1, 1), 1),
        (12, 2, "C", 1, None, "x", "2024-01-01", T(2024, 2, 1), 2),
        (None, 3, "D", 2, "$1.00", "x", "31-Feb-2024", T(2024, 1, 1), 1),
        (None, 3, "D", 3, "$1.00", "x", "31-Feb-2024", T(2024, 1, 2), 1),
        (13, 4, "E", 0, "-$3.00", "   ", "TBD", T(2024, 1, 1), 1),
        (14, 4, "E", 1, "n/a", "x", "2024-01-01", T(2024, 1, 1), 1),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    deduped = as_dict(stages.dedupe_orders(raw), "order_id")
    assert deduped[10]["price"] == "$6.00"
    assert deduped[11]["price"] == "$7.00"
    assert deduped[None]["quantity"] == 3
    for parts in (1, 3, 7):
        again = as_dict(stages.dedupe_orders(raw.repartition(parts)), "order_id")
        assert again == deduped
    clean = as_dict(stages.clean_orders(stages.dedupe_orders(raw)), "order_id")
    assert 12 not in clean and 14 not in clean
    assert clean[13]["line_total"] == 0.0 and clean[13]["status"] == "" and clean[13]["order_date"] is None
    assert clean[None]["order_date"] is None
    summary = as_dict(stages.customer_order_summary(stages.clean_orders(stages.dedupe_orders(raw)), stages.latest_customers(sample_customers(spark)), min_orders=0), "customer_id")
    assert summary[3]["order_count"] == 0 and summary[3]["total_revenue"] == 3.0
    quarantine = as_dict(checks.quarantine_orders(stages.dedupe_orders(raw)), "order_id")
    assert {k: v["reason"] for k, v in quarantine.items()} == {12: "price_missing", 14: "price_unreadable"}


def test_latest_customers_version_rules(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, "old", None, d, 1, None, ["a"], 1),
        (1, "new", None, d, 2, None, ["b"], 1),
        (1, "none", None, d, None, None, ["c"], 2),
        (2, "only-null", None, d, None, None, None, 1),
        (None, "n1", None, d, 1, None, None, 1),
        (None, "n2", None, d, 3, None, None, 1),
    ]
    latest = as_dict(stages.latest_customers(spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)), "customer_id")
    assert latest[1]["name"] == "new" and latest[2]["name"] == "only-null" and latest[None]["name"] == "n2"


def test_tags_exact_text_and_repeats(spark):
    d = dt.date(2024, 1, 1)
    customers = spark.createDataFrame(
        [(1, "a", None, d, 1, None, ["x", "x", "", None, "X", " x"], 1), (2, "b", None, d, 1, None, None, 1), (3, "c", None, d, 1, None, [], 1)],
        schemas.RAW_CUSTOMERS,
    )
    orders = spark.createDataFrame(
        [(i, c, "S", 1, "$10.00", "x", "2024-01-01", T(2024, 1, 1), 1) for i, c in [(1, 1), (2, 2), (3, 3)]], schemas.RAW_ORDERS
    )
    clean = stages.clean_orders(stages.dedupe_orders(orders))
    latest = stages.latest_customers(customers)
    summary = stages.customer_order_summary(clean, latest)
    tags = {r.tag: r.revenue for r in stages.tag_revenue(summary, latest).collect()}
    assert tags == {"x": 20.0, "X": 10.0, " x": 10.0}
    positions = sorted((r.tag, r.tag_position) for r in reports.customer_tags(latest).collect())
    assert positions == [(" x", 6), ("X", 5), ("x", 1), ("x", 2)]
    pairs = {(r.tag_a, r.tag_b): r.customers for r in reports.tag_pair_revenue(latest, summary).collect()}
    assert pairs == {(" x", "X"): 1, (" x", "x"): 1, ("X", "x"): 1}


def test_copy_ranks_for_hot_keys_match_brute_force(spark):
    from tidyfeed.operators.dedup import rank_copies

    # Made-up copies: a NULL-id group and one id with many rows, ties and NULL times included.
    rows = [(None, T(2024, 1, 1 + i % 9) if i % 7 else None, i) for i in range(40)]
    rows += [(5, T(2024, 2, 1 + i % 5), 100 + i) for i in range(30)]
    rows += [(6, T(2024, 3, 1), 200), (6, None, 201)]
    df = spark.createDataFrame(rows, "order_id bigint, updated_at timestamp_ntz, batch_id bigint").repartition(4)
    for parts in (1, 8):
        got = rank_copies(df.repartition(parts), ["order_id"], ["updated_at"]).collect()
        assert len(got) == len(rows)
        groups = {}
        for r in got:
            groups.setdefault(r.order_id, []).append(r)
        for key, members in groups.items():
            members.sort(key=lambda r: r.copy_rank)
            assert [r.copy_rank for r in members] == list(range(1, len(members) + 1))
            times = [r.updated_at for r in members]
            present = [t for t in times if t is not None]
            assert present == sorted(present, reverse=True)
            assert times[len(present):] == [None] * (len(times) - len(present))


def test_an_absurd_price_stops_no_other_total(spark):
    # Made-up prices: one of 24 digits, one of 40, and one that is less than half a cent.
    rows = [
        (1, 1, "A", 1, "$10.00", "x", "2024-01-01", T(2024, 1, 1), 1),
        (2, 2, "A", 3, "9" * 24, "x", "2024-01-01", T(2024, 1, 1), 1),
        (3, 3, "A", 1, "9" * 40, "x", "2024-01-01", T(2024, 1, 1), 1),
        (4, 4, "A", 1, "0.004", "x", "2024-01-01", T(2024, 1, 1), 1),
        (5, 1, "A", 1, "0.001", "x", "2024-01-01", T(2024, 1, 1), 1),
    ]
    clean = stages.clean_orders(stages.dedupe_orders(spark.createDataFrame(rows, schemas.RAW_ORDERS)))
    customers = stages.latest_customers(spark.createDataFrame([], schemas.RAW_CUSTOMERS))
    totals = {r.customer_id: r.total_revenue for r in stages.customer_order_summary(clean, customers).collect()}
    assert totals == {1: 10.001, 2: pytest.approx(3e24), 3: pytest.approx(1e40), 4: 0.004}
    assert checks.reconcile_revenue(clean, customers).first().balanced
