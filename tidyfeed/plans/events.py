"""What users do over time: visits, and how far they get towards a purchase.

Both jobs cut time into slices before they look at a user's events in order, so a user with very many
events is never one task's group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.sources.tables import read_table

FUNNEL = ("view", "click", "purchase")


def _slice(ts: Column, minutes: int) -> Column:
    """The number of the time slice that holds ``ts``, counted from the year 1."""
    return F.floor(F.timestamp_diff("SECOND", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"), ts) / (60 * minutes))


def event_sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each user's visits: a new one starts after more than ``idle_minutes`` without an event.

    Events less than ``idle_minutes`` apart always belong together, so all events of a slice of that
    length are one step. Only the slices are looked at in order, at most one per user and slice.
    Rows without user or time are left out; repeated rows change nothing.
    """
    timed = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "event_id", "ts", _slice(F.col("ts"), idle_minutes).alias("slice"))
    slices = timed.groupBy("user_id", "slice").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > F.expr(f"INTERVAL {idle_minutes} MINUTES"), F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = slices.withColumn("start", F.when(starts, F.col("first"))).withColumn("session_start", F.max("start").over(so_far))
    counted = timed.join(placed.select("user_id", "slice", "session_start"), ["user_id", "slice"])
    return counted.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("event_count")
    )


def event_funnel(events: DataFrame, steps: tuple[str, str, str] = FUNNEL, hours: int = 24) -> DataFrame:
    """How many of three steps each user with a first step took in order, the last within ``hours`` of the first.

    The best way to reach an event starts from the latest chain before it. Users' events are looked at
    per slice of ``hours``, each together with the slice before. Events at the same time are in no
    order; rows without user, time or type are left out; repeated rows change nothing.
    """
    first, second, third = steps
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
    own = _slice(F.col("ts"), 60 * hours)
    moments = known.groupBy("user_id", "ts").agg(*[F.bool_or(F.col("event_type") == step).alias(f"is_{i}") for i, step in enumerate(steps)])
    seen = moments.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("slice"))
    before = Window.partitionBy("user_id", "slice").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.expr(f"INTERVAL {hours} HOURS")
    chained = seen.withColumn("from_first", F.max(F.when(F.col("is_0"), F.col("ts"))).over(before)).withColumn(
        "from_second", F.max(F.when(F.col("is_1"), F.col("from_first"))).over(before)
    )
    two = F.col("is_1") & (F.col("ts") - F.col("from_first") <= limit)
    three = F.col("is_2") & (F.col("ts") - F.col("from_second") <= limit)
    reached = F.when(three, 3).when(two, 2).when(F.col("is_0"), 1)
    return (
        chained.where("own = slice")
        .groupBy("user_id")
        .agg(F.bool_or("is_0").alias("started"), F.max(reached).alias("steps_reached"), F.min(F.when(three, F.col("ts"))).alias("completed_at"))
        .where("started")
        .drop("started")
    )


def event_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return event_sessions(read_table(spark, root, "events"))


def event_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return event_funnel(read_table(spark, root, "events"))


EVENT_SESSIONS_SQL = """WITH timed AS (
  SELECT user_id, event_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS idle
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE idle > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM timed)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY user_id, session"""

EVENT_FUNNEL_SQL = """WITH known AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
views AS (SELECT user_id, ts FROM known WHERE event_type = 'view'),
clicks AS (
  SELECT c.user_id, c.ts, max(v.ts) AS viewed FROM known c JOIN views v ON v.user_id = c.user_id AND v.ts < c.ts
  WHERE c.event_type = 'click' GROUP BY 1, 2),
purchases AS (
  SELECT p.user_id, p.ts, max(c.viewed) AS viewed FROM known p JOIN clicks c ON c.user_id = p.user_id AND c.ts < p.ts
  WHERE p.event_type = 'purchase' GROUP BY 1, 2),
done AS (SELECT user_id, min(ts) AS completed_at FROM purchases WHERE ts - viewed <= INTERVAL 24 HOUR GROUP BY 1),
clicked AS (SELECT DISTINCT user_id FROM clicks WHERE ts - viewed <= INTERVAL 24 HOUR)
SELECT u.user_id, CASE WHEN d.user_id IS NOT NULL THEN 3 WHEN c.user_id IS NOT NULL THEN 2 ELSE 1 END AS steps_reached, d.completed_at
FROM (SELECT DISTINCT user_id FROM views) u LEFT JOIN done d USING (user_id) LEFT JOIN clicked c USING (user_id)"""
