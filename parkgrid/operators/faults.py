"""Meters that fell silent or got stuck on one value.

What counts as odd depends on the segment and the hour of day: a quiet night is
no fault, and neither is an empty street that is always empty then.  Each fault
has a surprise: how many powers of ten it is less likely than what is usual.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import local_day, local_hour_of_day, to_wall_clock

FAULT_COLUMNS = ["source_element_key", "kind", "fault_start", "fault_end", "surprise"]
_HOUR = 3600


def _clock_hour(instant: Column, zone: str) -> Column:
    """Seconds since 1970 at which the clock hour of ``instant`` began; also apart where an hour repeats."""
    return F.unix_seconds(instant) - F.pmod(F.unix_seconds(to_wall_clock(instant, zone)), F.lit(_HOUR))


def _in_hour() -> WindowSpec:
    return Window.partitionBy("source_element_key", "at", "hour")


def _in_order() -> WindowSpec:
    return _in_hour().orderBy("event_time", "paid_occupancy")


def _once_by_hour(readings: DataFrame, zone: str) -> DataFrame:
    """Each reading once, with its hour of day ``at`` and its clock ``hour``.

    All readings of a segment at one hour of day end up in one task.
    """
    at = local_hour_of_day(F.col("event_time"), zone)
    known = readings.where(F.col("source_element_key").isNotNull()).select("source_element_key", "event_time", "paid_occupancy", at.alias("at"))
    timed = known.repartition("source_element_key", "at").withColumn("hour", _clock_hour(F.col("event_time"), zone))
    # Copies of a reading are neighbours in this order.
    same_time = F.lag("event_time").over(_in_order()) == F.col("event_time")
    copy = same_time & F.lag("paid_occupancy").over(_in_order()).eqNullSafe(F.col("paid_occupancy"))
    return timed.withColumn("copy", copy).where("copy is not true").drop("copy")


def silent_meters(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every run of hours without a reading of a segment, while the feed ran.

    The surprise adds up the segment's usual readings at these hours of day.
    """
    day = F.unix_date(local_day(F.col("event_time"), zone))
    first, last, days = readings.agg(F.min(_clock_hour(F.col("event_time"), zone)), F.max(_clock_hour(F.col("event_time"), zone)), F.count_distinct(day)).first()
    usual = _once_by_hour(readings, zone).groupBy("source_element_key", "at").agg(F.count(F.lit(1)).alias("n"))
    usual = usual.groupBy("source_element_key").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("usual"))

    # The hours before a segment's first reading and after its last are gaps too.
    along = Window.partitionBy("source_element_key").orderBy("hour")
    hours = readings.select("source_element_key", _clock_hour(F.col("event_time"), zone).alias("hour")).distinct().select(
        "source_element_key", "hour", F.lag("hour").over(along).alias("previous"),
        F.coalesce(F.lead("hour").over(along), F.lit(last).cast("bigint") + _HOUR).alias("next"),
    )
    after = F.struct("hour", "next")
    before = F.struct((F.lit(first).cast("bigint") - _HOUR).alias("hour"), F.col("hour").alias("next"))
    gaps = hours.select("source_element_key", F.inline(F.when(F.col("previous").isNull(), F.array(before, after)).otherwise(F.array(after))))
    gaps = gaps.where(F.col("next") > F.col("hour") + _HOUR).join(usual, "source_element_key")
    hour_of_day = lambda seconds: local_hour_of_day(F.timestamp_seconds(seconds), zone)
    missed = F.aggregate(
        F.sequence(F.col("hour") + _HOUR, F.col("next") - _HOUR, F.lit(_HOUR).cast("bigint")),
        F.lit(0).cast("bigint"),
        lambda total, hour: total + F.coalesce(F.try_element_at("usual", hour_of_day(hour)), F.lit(0)),
    )
    return gaps.select(
        "source_element_key", F.lit("silent").alias("kind"), F.timestamp_seconds(F.col("hour") + _HOUR).alias("fault_start"),
        F.timestamp_seconds("next").alias("fault_end"), (missed / (days * math.log(10))).alias("surprise"),
    )


def _is_fault(surprise: Column, min_surprise: float) -> Column:
    return F.round(surprise, 2) >= min_surprise


def stuck_meters(readings: DataFrame, zone: str = "UTC", min_surprise: float = 0.0) -> DataFrame:
    """Every run of a segment's readings with the same paid occupancy that may reach ``min_surprise``.

    The surprise adds up, for all but the first reading, how rare the value is
    for the segment at that hour of day.  Runs are followed hour by hour in
    separate tasks and then joined where one goes on into the next hour, so a
    busy segment needs no task that holds all its readings.
    """
    previous = lambda name: F.lag(name).over(_in_order())
    following = lambda name: F.lead(name).over(_in_order())
    once = _once_by_hour(readings, zone).withColumn("all", F.count(F.lit(1)).over(Window.partitionBy("source_element_key", "at")))
    once = once.where("paid_occupancy is not null")

    # A run lasts until the next one starts, so its first reading can stand for it.
    placed = once.withColumns({
        "place": F.row_number().over(_in_order()), "in_hour": F.count(F.lit(1)).over(_in_hour()), "hour_end": F.max("event_time").over(_in_hour()),
        "before": previous("event_time"), "unchanged": previous("paid_occupancy") == F.col("paid_occupancy"),
    })
    runs = placed.where("unchanged is not true").select(
        "source_element_key", "at", "paid_occupancy", "all", F.col("event_time").alias("start"), F.coalesce(following("before"), "hour_end").alias("end"),
        (F.coalesce(following("place"), F.col("in_hour") + 1) - F.col("place")).alias("n"),
        (F.col("place") == 1).alias("opens"), following("place").isNull().alias("closes"),
    )
    same = F.sum("n").over(Window.partitionBy("source_element_key", "at", "paid_occupancy"))
    runs = runs.withColumn("first_rarity", -F.log10(same / F.col("all"))).withColumn("rarity", F.col("n") * F.col("first_rarity")).drop("at", "all", "n")
    surprise = F.col("rarity") - F.col("first_rarity")

    # Only an hour's last run and the next one's first can be one.  All others are complete, and few of them are faults.
    along = Window.partitionBy("source_element_key").orderBy("start", "paid_occupancy")
    goes_on = F.col("opens") & F.lag("closes").over(along) & (F.lag("paid_occupancy").over(along) == F.col("paid_occupancy"))
    kept = runs.where(F.col("opens") | F.col("closes") | _is_fault(surprise, min_surprise)).withColumn("fresh", F.when(goes_on, 0).otherwise(1))
    joined = kept.withColumn("chain", F.sum("fresh").over(along)).groupBy("source_element_key", "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rarity").alias("rarity"), F.min_by("first_rarity", "start").alias("first_rarity")
    )
    return joined.select(
        "source_element_key", F.lit("stuck").alias("kind"), F.col("start").alias("fault_start"), F.col("end").alias("fault_end"), surprise.alias("surprise")
    )


def meter_fault_report(readings: DataFrame, zone: str = "UTC", min_surprise: float = 3.0) -> DataFrame:
    """Silent and stuck meters whose surprise, to two decimals, is at least ``min_surprise``.

    Readings sent again count once.
    """
    faults = silent_meters(readings, zone).unionByName(stuck_meters(readings, zone, min_surprise))
    return faults.where(_is_fault(F.col("surprise"), min_surprise)).select(*FAULT_COLUMNS)
