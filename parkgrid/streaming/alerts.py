"""Watching street segments fill up and empty again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parkgrid.operators.cleaning import clean_readings

CHANGES = "bucket int, segment bigint, event_micros bigint, is_full boolean, paid_occupancy int, space_count int"
#: What the stream remembers of each segment in a bucket: the latest counted reading and whether it was full.
STATE = "segments array<bigint>, event_micros array<bigint>, is_full array<boolean>"
ORDER = ["arrival_time", "event_micros", "paid_occupancy", "space_count"]
#: Segments are followed together, a bucket at a time, since every call of a Python function has its price.
BUCKETS = 1024


def full_segment_changes(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row whenever a segment is found full after not being so, or free again.

    A reading finds its segment full if the paid vehicles reach the spaces.
    Readings count in order of arrival, and only if they are newer than every
    one counted before, so late and repeated readings change nothing.  A
    segment starts as not full.  The state is a few bytes a segment, and the
    result does not depend on how the feed is cut into micro-batches.
    """
    readings = clean_readings(raw, zone).where("space_count > 0")
    # Readings without a segment's key belong together and have a bucket of their own.
    key = F.col("source_element_key")
    bucket = F.when(key.isNull(), -1).otherwise(F.pmod(F.xxhash64(key), F.lit(BUCKETS))).cast("int")
    readings = readings.select(
        bucket.alias("bucket"), F.coalesce(key, F.lit(0)).alias("segment"), F.unix_micros("event_time").alias("event_micros"), "paid_occupancy", "space_count", "arrival_time"
    )

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, held_latest, held_full = state.get if state.exists else ([], [], [])
        rows = pd.concat(frames).sort_values(["segment", *ORDER])
        segments = np.union1d(np.array(known, np.int64), rows.segment)
        latest, full = np.full(len(segments), np.iinfo(np.int64).min), np.zeros(len(segments), bool)
        held = np.searchsorted(segments, np.array(known, np.int64))
        latest[held], full[held] = held_latest, held_full

        at, micros = np.searchsorted(segments, rows.segment), rows.event_micros.to_numpy()
        earlier = np.roll(rows.groupby("segment").event_micros.cummax().to_numpy(), 1)
        counts = micros > np.where(_starts(at), latest[at], np.maximum(latest[at], earlier))
        rows, at, micros = rows[counts], at[counts], micros[counts]
        if not len(rows):
            return
        is_full = (rows.paid_occupancy >= rows.space_count).to_numpy()
        starts = _starts(at)
        changed = is_full != np.where(starts, full[at], np.roll(is_full, 1))
        last = np.roll(starts, -1)
        latest[at[last]], full[at[last]] = micros[last], is_full[last]
        state.update((segments.tolist(), latest.tolist(), full.tolist()))
        rows = rows.assign(bucket=key[0], is_full=is_full)[changed]
        yield rows[["bucket", "segment", "event_micros", "is_full", "paid_occupancy", "space_count"]]

    changes = readings.groupBy("bucket").applyInPandasWithState(follow, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.select(
        F.when(F.col("bucket") >= 0, F.col("segment")).alias("source_element_key"), F.timestamp_micros("event_micros").alias("event_time"), "is_full", "paid_occupancy", "space_count"
    )


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where in sorted ``groups`` a new one begins."""
    return np.concatenate(([True], groups[1:] != groups[:-1]))
