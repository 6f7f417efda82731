"""Approximate reports checked against exact brute-force answers and their error bounds."""

import datetime as dt

from pyspark.sql import functions as F

from tidyfeed.plans import buyers, reports, stages


def test_distinct_buyers_within_bounds(spark, sf001):
    clean = stages.clean_orders_job(spark, sf001)
    exact = {r[0]: r[1] for r in clean.where("order_date IS NOT NULL").groupBy("order_date").agg(F.count_distinct("customer_id")).collect()}
    est = {r[0]: r[1] for r in reports.approx_distinct_buyers_daily(clean).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 25 else 0.08 * n), (day, n, est[day])


def test_quantiles_within_rank_bounds(spark, sf001):
    clean = stages.clean_orders_job(spark, sf001)
    values = {}
    for r in clean.select("status", "line_total").collect():
        values.setdefault(r.status, []).append(r.line_total)
    got = {r.status: r for r in reports.approx_line_total_quantiles(clean).collect()}
    assert set(got) == set(values)
    for status, xs in values.items():
        n = len(xs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[status], name)
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_top_skus_within_bounds(spark, sf001):
    clean = stages.clean_orders_job(spark, sf001)
    exact = {r[0]: r[1] for r in clean.groupBy("sku").count().collect()}
    n = sum(exact.values())
    top = reports.approx_top_skus(clean).collect()
    assert len(top) == min(20, len(exact)) and len({r.sku for r in top}) == len(top)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for r in top:
        assert abs(r.orders_estimate - exact[r.sku]) <= 0.005 * n
        assert exact[r.sku] >= twentieth - 0.01 * n


def within_bounds(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 25 else 0.08 * exact)


def test_buyers_of_month_spans_within_bounds(spark, sf001, odd):
    for root in (sf001, odd):
        dated = stages.clean_orders_job(spark, root).where("order_date IS NOT NULL").select("order_date", "customer_id").distinct().collect()
        by_month = {}
        for day, buyer in dated:
            by_month.setdefault(day.replace(day=1), set()).add(buyer)
        got = {(r.first_month, r.last_month): r.buyers_estimate for r in buyers.buyers_in_any_range_job(spark, root).collect()}
        assert set(got) == {(a, b) for a in by_month for b in by_month if a <= b}
        for (first, last), estimate in got.items():
            exact = set().union(*(found for month, found in by_month.items() if first <= month <= last)) - {None}
            assert within_bounds(estimate, len(exact)), (first, last, len(exact), estimate)


def test_buyers_of_any_days(spark):
    start = dt.date(2024, 2, 27)
    rows = [(start + dt.timedelta(days=i % 5), i if i % 5 else None) for i in range(4000)] + [(None, 7)]
    sketches = buyers.buyer_sketches(spark.createDataFrame(rows, "order_date date, customer_id bigint"))
    days = [start + dt.timedelta(days=i) for i in range(-2, 8)]
    spans = [(a, b) for a in days for b in days]
    got = buyers.buyers_in_spans(sketches, spark.createDataFrame(spans + spans[:3], "first_day date, last_day date")).collect()
    assert len(got) == len(spans)
    for first, last, estimate in got:
        exact = {i for day, i in rows if day and i is not None and first <= day <= last}
        assert within_bounds(estimate, len(exact)), (first, last, len(exact), estimate)
