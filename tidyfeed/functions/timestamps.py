"""Arithmetic on timestamps without time zone that never goes through the session time zone.

Spark converts TIMESTAMP_NTZ values to the session zone in some functions, which moves times
that fall in a daylight-saving gap. These helpers work on the wall-clock values only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (NULL if either is NULL)."""
    interval = end - start
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), interval).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), interval).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), interval).cast("decimal(20,6)")
    )
    return (seconds * 1_000_000).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
