"""When most street segments of a neighbourhood are full at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.operators.running import running_sum

#: How long a segment counts as full after a reading, unless it reports again.
HOLD_SECONDS = 15 * 60


def peak_full_segments(readings: DataFrame, areas: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Per area the most segments full at one moment, and the first stretch of time in which they were.

    ``readings`` are clean readings; those without spaces don't count.  ``areas``
    gives each segment's ``paid_parking_area``; null is an area of its own.  A
    segment is full from a reading that says so until its next one.  Beginnings
    and ends of these spans are added up along time, so spans are never compared
    with each other, and a busy area is summed day by day in separate tasks.
    """
    full = F.max((F.col("paid_occupancy") >= F.col("space_count")).cast("int"))
    moments = readings.where("space_count > 0").groupBy("source_element_key", "event_time").agg(full.alias("is_full"))
    following = F.lead("event_time").over(Window.partitionBy("source_element_key").orderBy("event_time"))
    at, until = F.unix_micros("event_time"), F.unix_micros("next")
    end = F.least(until, at + F.lit(hold_seconds * 1_000_000))
    spans = moments.withColumn("next", following).withColumns({"from": at, "to": end}).join(areas.select("source_element_key", "paid_parking_area"), "source_element_key", "left")

    edge = F.explode(F.array(F.struct(F.col("from").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("to").alias("moment"), F.lit(-1).alias("change"))))
    edges = spans.where("is_full = 1").select("paid_parking_area", edge.alias("e")).groupBy("paid_parking_area", F.col("e.moment").alias("moment"))
    edges = edges.agg(F.sum("e.change").alias("change")).where("change <> 0").withColumn("day", F.floor(F.col("moment") / 86_400_000_000))
    counted = running_sum(edges, ["paid_parking_area"], "day", "moment", "change")
    peaks = counted.groupBy("paid_parking_area").agg(F.max(F.struct("total", -F.col("moment"), "next")).alias("p"))
    peaks = peaks.select(F.col("paid_parking_area").alias("area"), "p.*").toDF("area", "full_segments", "start", "end")

    segments = spans.select("paid_parking_area", "source_element_key").distinct().groupBy("paid_parking_area").agg(F.count(F.lit(1)).alias("segments"))
    return segments.join(peaks, F.col("paid_parking_area").eqNullSafe(F.col("area"))).select(
        "paid_parking_area", "segments", "full_segments", F.timestamp_micros(-F.col("start")).alias("peak_start"), F.timestamp_micros("end").alias("peak_end")
    )
