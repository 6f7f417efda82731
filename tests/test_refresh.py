"""Refresh runs, partitioned writes and the landing-by-landing refresh on small built feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeed import schemas
from tidyfeed.plans import refresh, stages
from tidyfeed.session import work_dir

from tests.samples import T, sample_customers, sample_orders


def manifest(spark, rows):
    return spark.createDataFrame(
        [(b, feed, f"landing/{feed}/{b}", at, "csv" if feed == "orders" else "json", None) for b, feed, at in rows],
        schemas.FEED_BATCHES,
    )


def sample_manifest(spark):
    return manifest(spark, [(1, "orders", T(2024, 7, 1)), (2, "orders", T(2024, 7, 2)), (3, "customers", T(2024, 6, 1)), (4, "customers", T(2024, 7, 3))])


def test_run_transforms_twice_gives_same_tables(spark):
    out = work_dir(spark, "rt")
    first = refresh.run_transforms(sample_orders(spark), sample_customers(spark), out)
    tables_first = {t: sorted(map(tuple, spark.read.parquet(f"{out}/{t}").collect()), key=repr) for t in first}
    second = refresh.run_transforms(sample_orders(spark), sample_customers(spark), out)
    assert first == second == {"orders_deduped": 8, "clean_orders": 6, "customer_order_summary": 5, "tag_revenue": 3}
    for t in first:
        assert sorted(map(tuple, spark.read.parquet(f"{out}/{t}").collect()), key=repr) == tables_first[t]


def test_write_by_month_replaces_only_written_months(spark):
    path = f"{work_dir(spark, 'bymonth')}/clean"
    clean = stages.clean_orders(stages.dedupe_orders(sample_orders(spark)))
    first = {r.order_month: r.row_count for r in refresh.write_by_month(clean, path).collect()}
    assert sum(first.values()) == 6
    august = clean.where(F.col("order_id") == 101).withColumn("line_total", F.lit(1.0))
    again = refresh.write_by_month(august, path).collect()
    assert [(r.order_month, r.row_count, r.revenue) for r in again] == [(dt.date(2023, 8, 1), 1, 1.0)]
    stored = spark.read.parquet(path)
    assert stored.count() == 6
    assert stored.where("order_month = DATE'2023-10-01'").count() == 1


def test_command_line_refresh_from_landed_files(spark):
    from tidyfeed.__main__ import main
    from tidyfeed.sources import files

    folder = work_dir(spark, "cli")
    files.write_orders_csv(sample_orders(spark).drop("batch_id"), f"{folder}/orders")
    files.write_customers_json_lines(sample_customers(spark).drop("batch_id"), f"{folder}/customers")
    counts = main(
        ["refresh", "--orders", f"{folder}/orders", "--customers", f"{folder}/customers",
         "--customers-layout", "json_lines", "--output", f"{folder}/warehouse"]
    )
    assert counts == {
        "raw_orders": 9, "raw_customers": 5, "orders_deduped": 8, "clean_orders": 6,
        "customer_order_summary": 5, "tag_revenue": 3,
    }


def rows_of(df):
    return sorted(map(repr, df.collect()))
