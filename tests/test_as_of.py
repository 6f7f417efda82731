"""Reports as of a time, on hand-built landings with the results worked out by hand."""

import datetime as dt

from tidyfeed import schemas
from tidyfeed.plans import as_of, landings, stages

T, D = dt.datetime, dt.date


def manifest(spark, rows):
    return spark.createDataFrame([(b, feed, f"{feed}/{b}", at, "csv", None) for b, feed, at in rows], schemas.FEED_BATCHES)


def test_restatement_takes_the_newest_copy_of_each_month_end(spark):
    # Made-up orders: 1 is corrected after the month, 2 moves to February late, 3 lands late, and
    # 4 becomes unusable before the month ends.
    rows = [
        (1, 7, "A", 1, "10.00", "x", "2024-01-05", T(2024, 1, 5), 1),
        (1, 7, "A", 2, "10.00", "x", "2024-01-05", T(2024, 1, 6), 2),
        (2, 7, "B", 1, "5.00", "x", "2024-01-09", T(2024, 1, 9), 1),
        (2, 7, "B", 1, "5.00", "x", "2024-02-01", T(2024, 1, 10), 2),
        (3, 7, "C", 1, "3.00", "x", "2024-01-20", T(2024, 1, 20), 3),
        (4, 7, "D", 1, "9.00", "x", "2024-01-02", T(2024, 1, 2), 1),
        (4, 7, "D", None, "9.00", "x", "2024-01-02", T(2024, 1, 3), 4),
    ]
    landed = manifest(
        spark,
        [(1, "orders", T(2024, 1, 15)), (2, "orders", T(2024, 2, 1)), (3, "orders", T(2024, 3, 9)), (4, "orders", T(2024, 1, 31, 23))],
    )
    got = as_of.monthly_revenue_restatement(spark.createDataFrame(rows, schemas.RAW_ORDERS), landed).collect()
    assert sorted(map(tuple, got)) == [(D(2024, 1, 1), 2, 15.0, 2, 23.0), (D(2024, 2, 1), 1, 5.0, 1, 5.0)]


def test_orders_take_the_version_of_their_day(spark):
    # Version 2 lands after version 3, so it is never the highest known one.
    people = [(1, f"v{v}", None, None, v, (None, s, None), ["t"], b) for v, s, b in [(1, "OR", 1), (3, "VT", 2), (2, "ME", 3)]]
    landed = manifest(spark, [(1, "customers", T(2024, 1, 1, 23)), (2, "customers", T(2024, 1, 3)), (3, "customers", T(2024, 1, 5))])
    orders = [(i, c, "S", 1, "1.00", "x", day, T(2024, 1, 9), 9) for i, c, day in [
        (1, 1, "2023-12-31"), (2, 1, "2024-01-01"), (3, 1, "2024-01-02"), (4, 1, "2024-01-03"), (5, 1, "2024-01-08"), (6, 2, "2024-01-08"), (7, 1, "TBD")]]
    history = landings.customer_version_history(spark.createDataFrame(people, schemas.RAW_CUSTOMERS), landed)
    clean = stages.clean_orders(stages.dedupe_orders(spark.createDataFrame(orders, schemas.RAW_ORDERS)))
    got = {r.order_id: (r.record_version, r.state) for r in as_of.orders_with_customer_version(clean, history).collect()}
    assert got == {1: (None, None), 2: (1, "OR"), 3: (1, "OR"), 4: (3, "VT"), 5: (3, "VT"), 6: (None, None), 7: (None, None)}


def test_late_versions_count_each_order_once(spark):
    people = [(c, "n", None, None, v, None, None, b) for c, v, b in [(1, 1, 1), (1, 2, 4), (1, 2, 5), (2, 1, 4), (3, 1, 2), (4, 1, 4)]]
    orders = [(i, c, None, None, None, None, None, None, b) for i, c, b in [
        (10, 1, 2), (10, 1, 3), (11, 1, 3), (12, 1, 5), (None, 2, 2), (13, 3, 2)]]
    landed = manifest(spark, [(b, "orders", T(2024, 1, b)) for b in range(1, 6)])
    got = as_of.late_customer_versions(
        spark.createDataFrame(orders, schemas.RAW_ORDERS), spark.createDataFrame(people, schemas.RAW_CUSTOMERS), landed
    ).collect()
    assert sorted(map(tuple, got)) == [(1, 2, T(2024, 1, 4), T(2024, 1, 2), 2), (2, 1, T(2024, 1, 4), T(2024, 1, 2), 0)]
