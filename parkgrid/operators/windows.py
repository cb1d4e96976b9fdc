"""Event-time windows: sliding 15-minute windows and local calendar days."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import local_day, local_midnight
from parkgrid.settings import WINDOW_SIZE, WINDOW_SLIDE


def millis(length: str) -> int:
    """A length of time such as ``15 minutes`` in milliseconds."""
    return int(pd.Timedelta(length).total_seconds() * 1000)


def sliding_window(size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> F.Column:
    """The half-open, epoch-aligned sliding windows containing ``event_time``."""
    return F.window("event_time", size, slide)


def window_stretch(time: str, size: str, slide: str) -> tuple[F.Column, int, int]:
    """Start (ms) of the longest stretch around ``time`` that no window cuts, and the windows' size and slide in ms."""
    length, step = millis(size), millis(slide)
    stretch = F.lit(math.gcd(length, step))
    return F.floor(F.unix_millis(time) / stretch) * stretch, length, step


def window_ends(start_ms: str, length: int, step: int) -> F.Column:
    """The ends (ms) of all sliding windows that hold the stretch beginning at ``start_ms``."""
    # Windows begin at multiples of the slide.
    first = (F.floor((F.col(start_ms) - length) / F.lit(step)) + 1) * F.lit(step) + length
    last = F.floor(F.col(start_ms) / F.lit(step)) * F.lit(step) + length
    return F.when(first <= last, F.sequence(first, last, F.lit(step).cast("bigint")))


def sliding_windows(readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """One row per reading and sliding window containing it (three by default)."""
    return readings.select(
        "source_element_key",
        "event_time",
        "paid_occupancy",
        sliding_window(size, slide).alias("window"),
    ).select(
        "source_element_key",
        "event_time",
        "paid_occupancy",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def calendar_day_windows(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each reading with the tumbling window of its local calendar day.

    ``day_start`` and ``day_end`` are the instants of local midnight, so a
    daylight-saving day lasts 23 or 25 hours.
    """
    day = local_day(F.col("event_time"), zone)
    with_day = readings.select("event_time", "paid_occupancy", day.alias("local_day"))
    return with_day.select(
        "event_time",
        "paid_occupancy",
        "local_day",
        local_midnight(F.col("local_day"), zone).alias("day_start"),
        local_midnight(F.date_add(F.col("local_day"), 1), zone).alias("day_end"),
    )
