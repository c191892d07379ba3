"""Visits of web users: runs of events without a long pause.

A single user, such as a crawler, may hold a large share of all events. Events are
therefore put in order per user and hour, and a table with one row per user
and hour tells how many visits began before. No window spans all events of a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import staged

PAUSE_MINUTES = 30


def _micros(ts: str) -> Column:
    """Microseconds since 1970 of a time, whatever the session's time zone."""
    whole = F.datediff(F.to_date(ts), F.lit("1970-01-01")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")


def web_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(user_id, visit_no, started_at, duration_seconds, path) per visit.

    A visit goes on as long as each event comes at most `pause_minutes` after the
    one before. `visit_no` counts a user's visits from 1, and `path` lists the
    types of its events in order. Events without a user or a time are left out, and
    events equal in every column count once.
    """
    pause = pause_minutes * 60_000_000
    kept = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    timed = kept.select(
        "user_id", _micros("ts").alias("at"), F.struct("ts", "event_id", "event_type", "value", "props").alias("event")
    ).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    ordered = Window.partitionBy("user_id", "hour").orderBy("event")
    # Whether an event opens a visit; for the first one of an hour, the hours before tell.
    opens = F.coalesce(F.col("at") - F.lag("at").over(ordered) > pause, F.lit(False)).cast("long")
    running = timed.withColumn("opens", opens).withColumn("inner", F.sum("opens").over(ordered))
    running = staged(running.drop("opens"), "ordered-events")

    hours = running.groupBy("user_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("inner").alias("more"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    new = F.coalesce(F.col("first") - F.lag("last").over(by_hour) > pause, F.lit(True)).cast("long")
    so_far = F.sum(F.col("new") + F.col("more")).over(by_hour) - F.col("more")
    begun = hours.withColumn("new", new).select("user_id", "hour", so_far.alias("begun"))

    numbered = running.join(begun, ["user_id", "hour"]).withColumn("visit_no", F.col("begun") + F.col("inner"))
    visits = numbered.groupBy("user_id", "visit_no").agg(
        F.min("event.ts").alias("started_at"),
        ((F.max("at") - F.min("at")) / 1_000_000).alias("duration_seconds"),
        F.sort_array(F.collect_list("event")).alias("events"),
    )
    return visits.select("user_id", "visit_no", "started_at", "duration_seconds", F.col("events.event_type").alias("path"))
