"""Capacity and price of street segments through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMS = ["space_count", "paid_parking_rate"]


def terms_in_force(readings: DataFrame) -> DataFrame:
    """Capacity and rate at every moment at which a segment reports, with its readings and paid vehicles.

    ``readings`` are clean readings with their ``paid_parking_rate``.  Readings
    of one moment are added up first, so a segment with many pay stations has no
    more rows here than any other.  The largest value of a moment counts; a
    moment without one takes over the latest earlier value, or else the first later one.
    """
    moments = readings.groupBy("source_element_key", "event_time").agg(
        *[F.max(c).alias(c) for c in TERMS], F.count(F.lit(1)).alias("readings"), F.sum(F.col("paid_occupancy").cast("bigint")).alias("paid")
    )
    segment = Window.partitionBy("source_element_key").orderBy("event_time")
    whole = segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    settled = {c: F.coalesce(F.last(c, True).over(segment), F.first(c, True).over(whole)) for c in TERMS}
    return moments.withColumns(settled)


def segment_terms_history(readings: DataFrame) -> DataFrame:
    """Each stretch of time in which a segment's capacity and rate stayed the same, and how full it was.

    ``valid_to`` is where the next stretch begins, null for the last.
    ``occupancy_ratio`` is null where the capacity is unknown or 0.
    """
    segment = Window.partitionBy("source_element_key").orderBy("event_time")
    terms = F.struct(*TERMS)
    starts = ~F.lag(terms).over(segment).eqNullSafe(terms)
    periods = terms_in_force(readings).withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(segment))
    spaces = F.sum(F.col("space_count").cast("bigint") * F.col("readings"))
    periods = periods.groupBy("source_element_key", "period", *TERMS).agg(
        F.min("event_time").alias("valid_from"), F.sum("readings").alias("all_readings"), F.sum("paid").alias("paid"), spaces.alias("spaces")
    )
    ratio = F.when(F.col("spaces") > 0, F.col("paid").cast("double") / F.col("spaces"))
    following = F.lead("valid_from").over(Window.partitionBy("source_element_key").orderBy("valid_from"))
    return periods.select("source_element_key", "valid_from", following.alias("valid_to"), *TERMS, F.col("all_readings").alias("readings"), ratio.alias("occupancy_ratio"))
