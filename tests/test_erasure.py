"""Erased customers lose their personal data in every stored table, for good; everything else stays."""

import os

from tidyfeed.plans import refresh
from tidyfeed.plans.erasure import PERSONAL_COLUMNS, erase_customers
from tidyfeed.session import work_dir
from tidyfeed.sources import files, tables

LISTED = "customer_id bigint"


def stored_tables(spark, root):
    """All rows of every table in the folder, whatever its name."""
    path = root.removeprefix("file:")
    return {name: sorted((r.asDict(True) for r in spark.read.parquet(f"{root}/{name}").collect()), key=repr) for name in os.listdir(path)}


def test_erased_customers_stay_erased(spark, odd):
    root, landed = work_dir(spark, "erasure-test"), work_dir(spark, "erasure-feeds")
    files.write_orders_csv(tables.raw_orders(spark, odd).drop("batch_id"), f"{landed}/orders")
    files.write_customers_json_lines(tables.raw_customers(spark, odd).drop("batch_id"), f"{landed}/customers")

    def refreshed():
        refresh.feed_refresh_run(spark, f"{landed}/orders", f"{landed}/customers", root, customers_layout="json_lines")
        return stored_tables(spark, root)

    before = refreshed()
    named = sorted({r["customer_id"] for r in before["customer_order_summary"] if r["name"]})
    listed = {*named[::3], -5}
    requests = spark.createDataFrame([(i,) for i in [*listed, *listed, None]], LISTED)

    def erased(row):
        return {c: None if c in PERSONAL_COLUMNS and row["customer_id"] in listed else v for c, v in row.items()}

    want = {name: sorted((erased(r) if "customer_id" in r else r for r in rows), key=repr) for name, rows in before.items()}
    assert want != before
    erase_customers(requests, root)
    for _ in range(2):
        after = stored_tables(spark, root)
        assert {r["customer_id"] for r in after.pop("erased_customers")} == listed
        assert after == want
        erase_customers(requests, root)
    after = refreshed()
    for name in ("raw_orders", "raw_customers", "orders_deduped", "clean_orders", "customer_order_summary"):
        assert after[name] == want[name], name

    # Which of several contents of one version is the newest may change for erased customers, and with it their tags.
    def others(rows):
        return [r for r in rows if r["customer_id"] not in listed]

    newest = after["latest_customers"]
    assert others(newest) == others(want["latest_customers"])
    assert len(newest) == len(want["latest_customers"])
    assert all(r[c] is None for r in newest if r["customer_id"] in listed for c in PERSONAL_COLUMNS)
