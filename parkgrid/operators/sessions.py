"""Meter activity sessions and feed latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import local_day


def meter_activity_sessions(readings: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Each segment's readings grouped into sessions split by gaps of ``gap_minutes`` or more.

    ``session_start`` is the first reading, ``session_end`` the last plus the
    gap.  Before the shuffle Spark aggregates readings per segment and event
    time, so a segment with a large share of the feed reaches its reducer as
    at most one row per distinct timestamp (one per minute for the feed),
    however many pay stations report; sessions are then merged in time order.
    """
    # Spark joins two readings exactly one gap apart into one session; a gap
    # one microsecond shorter makes such a pair start a new session instead.
    gap_micros = gap_minutes * 60 * 1_000_000
    sessions = readings.groupBy(
        "source_element_key",
        F.session_window("event_time", f"{gap_micros - 1} microseconds").alias("session"),
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum(F.col("paid_occupancy").cast("bigint")).alias("paid_sum"),
    )
    return sessions.select(
        "source_element_key",
        F.col("session.start").alias("session_start"),
        F.timestamp_micros(F.unix_micros("session.end") + F.lit(1)).alias("session_end"),
        "reading_count",
        "paid_sum",
    )


def late_arrival_report(readings: DataFrame, zone: str = "America/Los_Angeles", late_after: int = 600) -> DataFrame:
    """How late readings reach the feed, per local day of their event time.

    Latency is arrival minus event time in whole seconds, rounded down.  The
    exact lower median comes from a histogram of latencies per day: readings
    are reduced to (day, latency, count) map-side, and a running count over
    the distinct latencies finds the value at position ceil(n / 2), so no day
    is ever collected into a single buffer.
    """
    latency = F.floor(
        (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    ).cast("bigint")
    histogram = (
        readings.select(local_day(F.col("event_time"), zone).alias("local_day"), latency.alias("latency"))
        .groupBy("local_day", "latency")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("local_day").orderBy("latency").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole_day = Window.partitionBy("local_day")
    ranked = histogram.select(
        "local_day",
        "latency",
        "n",
        F.sum("n").over(running).alias("through"),
        F.sum("n").over(whole_day).alias("readings"),
    )
    median_position = F.ceil(F.col("readings") / F.lit(2))
    return ranked.groupBy("local_day").agg(
        F.first("readings").alias("readings"),
        F.sum(F.when(F.col("latency") > late_after, F.col("n"))).alias("late_readings"),
        F.max("latency").alias("max_latency_seconds"),
        F.min(F.when(F.col("through") >= median_position, F.col("latency"))).alias(
            "median_latency_seconds"
        ),
    ).select(
        "local_day",
        F.col("readings").cast("bigint"),
        F.coalesce(F.col("late_readings"), F.lit(0)).cast("bigint").alias("late_readings"),
        "max_latency_seconds",
        "median_latency_seconds",
    )
