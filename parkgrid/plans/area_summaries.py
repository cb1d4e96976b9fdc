"""Stored daily summaries that answer any range of dates.

A summary holds, for one area and local day, the number of readings and two
mergeable sketches: of the segments seen and of the paid occupancy.  A range of
days merges its summaries and never reads the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import local_day

#: Sizes of the sketches: about 1.6% error in segments and 0.5% in ranks.
SEGMENT_BITS = 12
RANK_SIZE = 800


def write_daily_summaries(readings: DataFrame, path: str, zone: str = "UTC") -> None:
    """Write the summaries of all areas and local days in ``readings`` to the table at ``path``.

    Summaries of these days that the table already has are replaced, all others
    stay.  ``readings`` are clean readings with their ``paid_parking_area``.
    """
    daily = readings.groupBy("paid_parking_area", local_day(F.col("event_time"), zone).alias("local_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg("source_element_key", SEGMENT_BITS).alias("segments"),
        F.kll_sketch_agg_bigint(F.col("paid_occupancy").cast("bigint"), RANK_SIZE).alias("occupancy"),
    )
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("local_day").parquet(path)


def area_summary_for_dates(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Readings, distinct segments, median and 90th percentile of paid occupancy per area, from stored summaries.

    Both days are included; without them the range is open.
    """
    daily = spark.read.parquet(path)
    if first_day:
        daily = daily.where(F.col("local_day") >= F.lit(first_day))
    if last_day:
        daily = daily.where(F.col("local_day") <= F.lit(last_day))
    merged = daily.groupBy("paid_parking_area").agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("segments").alias("segments"), F.kll_merge_agg_bigint("occupancy").alias("occupancy")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("occupancy", F.lit(q)).cast("int")
    return merged.select(
        "paid_parking_area", "readings", F.hll_sketch_estimate("segments").alias("approx_segments"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )
