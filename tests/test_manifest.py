"""Manifest jobs on hand-built landings with ties, redeliveries and unknown landings."""

import datetime as dt
import pathlib

import pytest
from pyspark.errors import AnalysisException

from tidyfeed import schemas
from tidyfeed.plans import landings, refresh
from tidyfeed.session import work_dir
from tidyfeed.sources import manifest as M

T = dt.datetime


def manifest(spark):
    # Made-up manifest: object a landed twice at the same time (the smaller batch_id is first),
    # object b three times, object c once.
    rows = [
        (11, "orders", "a", T(2024, 1, 1), "csv", 10),
        (10, "orders", "a", T(2024, 1, 1), "csv", None),
        (20, "orders", "b", T(2024, 1, 3), "csv", 5),
        (21, "orders", "b", T(2024, 1, 2), "csv", 5),
        (22, "orders", "b", T(2024, 1, 4), "csv", 5),
        (30, "customers", "c", T(2024, 1, 5), "json", 7),
    ]
    return spark.createDataFrame(rows, schemas.FEED_BATCHES)


def orders(spark, batches):
    return spark.createDataFrame(
        [(i, 1, "S", 1, "$1.00", "x", "2024-01-01", T(2023, 12, 1), b) for i, b in enumerate(batches)], schemas.RAW_ORDERS
    )


def test_resolve_objects_takes_the_first_landing(spark):
    got = {r.object_key: r for r in M.resolve_feed_objects(manifest(spark), "s3a://shop-landing/").collect()}
    assert got["a"].batch_id == 10 and got["a"].deliveries == 2 and got["a"].uri == "s3a://shop-landing/a"
    assert got["b"].batch_id == 21 and got["b"].landed_at == T(2024, 1, 2) and got["b"].deliveries == 3
    assert got["c"].file_format == "json"


def test_first_delivery_rows_drop_redeliveries_and_keep_unknown_landings(spark):
    rows = orders(spark, [10, 10, 11, 20, 21, 22, 99])
    kept = sorted(r.batch_id for r in M.first_delivery_rows(rows, manifest(spark)).collect())
    assert kept == [10, 10, 21, 99]


def test_duplicate_deliveries_and_landing_counts(spark):
    dup = {r.object_key: (r.deliveries, r.batch_ids) for r in M.duplicate_deliveries(manifest(spark)).collect()}
    assert dup == {"a": (2, [10, 11]), "b": (3, [20, 21, 22])}
    customers = spark.createDataFrame([(1, None, None, None, 1, None, None, 30)] * 3, schemas.RAW_CUSTOMERS)
    counts = {r.batch_id: r.row_count for r in M.landing_row_counts(manifest(spark), orders(spark, [10, 10, 22, 30]), customers).collect()}
    assert counts == {10: 2, 11: 0, 20: 0, 21: 0, 22: 1, 30: 3}


def test_customer_version_history(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, "v1", None, d, 1, None, None, 30),
        (1, "v1", None, d, 1, None, None, 31),
        (1, "v2", None, d, 2, None, ["a"], 32),
        (1, "none", None, d, None, None, None, 30),
        (2, "only", None, d, 3, None, None, 99),
    ]
    landed = spark.createDataFrame(
        [(30, "customers", "x", T(2024, 1, 5), "json", None), (31, "customers", "y", T(2024, 1, 3), "json", None),
         (32, "customers", "z", T(2024, 2, 1), "json", None)],
        schemas.FEED_BATCHES,
    )
    history = {(r.customer_id, r.record_version): r for r in landings.customer_version_history(
        spark.createDataFrame(rows, schemas.RAW_CUSTOMERS), landed).collect()}
    assert set(history) == {(1, 1), (1, 2), (2, 3)}
    assert history[(1, 1)].valid_from == T(2024, 1, 3) and history[(1, 1)].valid_to == T(2024, 2, 1)
    assert not history[(1, 1)].is_current and history[(1, 2)].is_current and history[(1, 2)].valid_to is None
    assert history[(2, 3)].valid_from is None and history[(2, 3)].is_current


def test_every_named_object_is_loaded_once(spark):
    # Made-up objects: a was delivered twice, b is empty, and stray is not in the manifest.
    folder = work_dir(spark, "objects")
    header, line = ",".join(schemas.ORDERS_FEED.names), "7,1,S,1,$1.00,,2024-01-01,2024-01-01 00:00:00"
    objects = {"a b+c": [header, line, line], "b": [header], "stray": [header, line], "c": ['{"customer_id": 1, "tags": ["x"]}']}
    for key, lines in objects.items():
        (pathlib.Path(folder.removeprefix("file:")) / key).write_text("\n".join(lines) + "\n")
    named = [(1, "orders", "a b+c"), (2, "orders", "a b+c"), (3, "orders", "b"), (4, "customers", "c")]
    landed = spark.createDataFrame([(b, feed, key, T(2024, 1, b), "", None) for b, feed, key in named], schemas.FEED_BATCHES)
    for _ in range(2):
        counts = refresh.load_manifest_objects(landed, folder, f"{folder}/warehouse").collect()
        assert sorted(map(tuple, counts)) == [("customers", "c", 1), ("orders", "a b+c", 2), ("orders", "b", 0)]
        assert spark.read.parquet(f"{folder}/warehouse/raw_orders").count() == 2
        assert spark.read.parquet(f"{folder}/warehouse/raw_customers").first().tags == ["x"]
    missing = landed.union(spark.createDataFrame([(5, "customers", "gone", T(2024, 1, 5), "", None)], schemas.FEED_BATCHES))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.load_manifest_objects(missing, folder, f"{folder}/warehouse")
    assert spark.read.parquet(f"{folder}/warehouse/raw_orders").count() == 2
    customers_only = refresh.load_manifest_objects(landed.where("feed = 'customers'"), folder, f"{folder}/warehouse")
    assert [tuple(r) for r in customers_only.collect()] == [("customers", "c", 1)]
