"""Timestamps without time zone keep wall-clock arithmetic in any session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from tidyfeed import schemas
from tidyfeed.functions.timestamps import hour_start, micros_between
from tidyfeed.sources import manifest as M

T = dt.datetime


def test_wall_clock_arithmetic_in_a_daylight_saving_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:58 on 2023-03-12 does not exist in Los Angeles (clocks jump to 03:00).
        start, end = T(2023, 3, 12, 2, 58, 37, 80236), T(2023, 4, 12, 13, 4, 26, 217466)
        df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
        row = df.select(micros_between(F.col("a"), F.col("b")).alias("m"), hour_start(F.col("a")).alias("h")).first()
        assert row.m == (end - start) // dt.timedelta(microseconds=1)
        assert row.h == T(2023, 3, 12, 2)
        orders = spark.createDataFrame([(1, None, None, None, None, None, None, start, 7)], schemas.RAW_ORDERS)
        landed = spark.createDataFrame([(7, "orders", "k", end, "csv", None)], schemas.FEED_BATCHES)
        late = M.late_arrivals(orders, landed).first()
        assert late.lag_hours == (end - start) // dt.timedelta(hours=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
