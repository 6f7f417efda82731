"""Stage tables are published together or not at all."""

import pytest

from tidyfeed.plans import publish, stages
from tidyfeed.session import work_dir

from tests.samples import sample_customers, sample_orders


def contents(spark, root):
    return {name: sorted(map(repr, df.collect())) for name, df in publish.published_tables(spark, root).items()}


def test_failed_check_keeps_the_earlier_tables(spark, monkeypatch):
    root = work_dir(spark, "publish")
    assert publish.published_tables(spark, root) == {}
    counts = publish.publish_checked_tables(sample_orders(spark), sample_customers(spark), root)
    assert counts == {"orders_deduped": 8, "clean_orders": 6, "customer_order_summary": 5, "tag_revenue": 3}
    before = contents(spark, root)
    assert {name: len(rows) for name, rows in before.items()} == counts

    whole = stages.latest_customers
    monkeypatch.setattr(stages, "latest_customers", lambda raw: whole(raw).union(whole(raw)))
    with pytest.raises(publish.FailedCheckError, match="unique keys: customer_order_summary"):
        publish.publish_checked_tables(sample_orders(spark), sample_customers(spark), root)
    assert contents(spark, root) == before

    monkeypatch.setattr(publish, "TABLE_KEYS", {"clean_orders": "order_id"})
    with pytest.raises(publish.FailedCheckError, match="revenue balance"):
        publish.publish_checked_tables(sample_orders(spark), sample_customers(spark), root)
    assert contents(spark, root) == before
