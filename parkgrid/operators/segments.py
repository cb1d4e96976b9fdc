"""Street segments: their directory, their revenue and where to park instead."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkgrid.functions.parsing import parse_point, parse_unsigned_int
from parkgrid.functions.timeparts import local_day
from parkgrid.operators.cleaning import clean_readings, dedupe_readings

#: Points of the compass that name a side of the street.
SIDES = ["N", "S", "E", "W", "NE", "NW", "SE", "SW"]
EARTH_RADIUS_M = 6_371_008.8


def segment_directory(raw: DataFrame) -> DataFrame:
    """One row per street segment with its settled name, area, capacity, price and position.

    Each attribute is the usable value that most of the segment's rows give;
    ties go to the smallest.  Blank texts, unknown street sides, and capacities
    or positions that do not parse are not usable.  Rows are counted by equal
    attributes first, so that busy segments send no more than quiet ones.
    """
    texts = ["blockface_name", "paid_parking_area", "paid_parking_sub_area", "parking_category"]
    side = F.upper(F.trim("side_of_street"))
    latitude, longitude = parse_point(F.col("location"))
    values = {c: F.when(F.trim(c) != "", F.col(c)) for c in texts} | {
        "side_of_street": F.when(side.isin(SIDES), side),
        "parking_time_limit_category": F.col("parking_time_limit_category"),
        "paid_parking_rate": F.col("paid_parking_rate"),
        "space_count": parse_unsigned_int(F.col("parking_space_count")),
        "position": F.when(latitude.isNotNull(), F.struct(latitude.alias("latitude"), longitude.alias("longitude"))),
    }
    key = "source_element_key"
    rows = raw.select(key, *[value.alias(name) for name, value in values.items()])
    combined = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows"))
    # One row for each attribute, in which all others are null.
    single = [F.struct(*[F.when(F.lit(name == kept), F.col(name)).alias(name) for name in values]) for kept in values]
    counted = combined.select(key, "rows", F.explode(F.array(*single)).alias("one")).groupBy(key, "one").agg(F.sum("rows").alias("rows"))

    def settled(name: str) -> Column:
        value = F.col(f"one.{name}")
        return F.min(F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("rows"), value.alias("value"))))["value"].alias(name)

    return counted.groupBy(key).agg(*[settled(name) for name in values])


def revenue_by_area(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Estimated parking revenue per area and local day.

    A re-sent reading is charged once.  Each reading stands for one minute of
    its paid vehicles at the hourly rate; minutes without a rate are counted
    apart and earn nothing.
    """
    readings = clean_readings(dedupe_readings(raw), zone, ["paid_parking_area", "paid_parking_rate"])
    paid = F.col("paid_occupancy").cast("bigint")
    zero = F.lit(0).cast("bigint")
    return readings.groupBy("paid_parking_area", local_day(F.col("event_time"), zone).alias("local_day")).agg(
        F.sum(paid).alias("vehicle_minutes"),
        F.coalesce(F.sum(F.when(F.col("paid_parking_rate").isNull(), paid)), zero).alias("unpriced_minutes"),
        (F.coalesce(F.sum(paid * F.col("paid_parking_rate")).cast("double"), F.lit(0.0)) / 60).alias("revenue"),
    )


def _distance_m(a: str, b: str) -> Column:
    # Great-circle distance between the points in columns ``a_*`` and ``b_*``, in whole metres.
    lat_a, lat_b = F.radians(f"{a}_latitude"), F.radians(f"{b}_latitude")
    across = F.radians(F.col(f"{b}_longitude") - F.col(f"{a}_longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).cast("int")


def _cube(latitude: str, longitude: str, size_m: float) -> list[Column]:
    # The point's cube of ``size_m`` in space; points closer than that lie in touching cubes.
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_M / size_m)) for axis in axes]


def neighbours(segments: DataFrame, max_distance_m: int = 400) -> DataFrame:
    """Pairs of different segments at most ``max_distance_m`` apart, with their distance.

    Every segment is compared only with those in its own and the touching
    cubes of space, found by an ordinary equality join.
    """
    cube = _cube("latitude", "longitude", max_distance_m + 1.0)
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    own = segments.select(F.col("source_element_key").alias("a_key"), F.col("latitude").alias("a_latitude"), F.col("longitude").alias("a_longitude"), *[c.alias(f"c{i}") for i, c in enumerate(cube)])
    for axis in ("c0", "c1", "c2"):
        own = own.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    others = segments.select(F.col("source_element_key").alias("b_key"), F.col("latitude").alias("b_latitude"), F.col("longitude").alias("b_longitude"), *[c.alias(f"c{i}") for i, c in enumerate(cube)])
    pairs = own.join(others, ["c0", "c1", "c2"]).where("a_key != b_key").select("a_key", "b_key", _distance_m("a", "b").alias("distance_m"))
    return pairs.where(F.col("distance_m") <= math.floor(max_distance_m))


def nearest_free_parking(raw: DataFrame, max_distance_m: int = 400) -> DataFrame:
    """For each hour in which a segment is full, the nearest one that still has free spaces.

    Free spaces are the segment's settled capacity less its mean paid vehicles
    in that UTC hour; below one, it is full.  The last three columns are null
    if no open segment is near enough; ties go to the lower key.
    """
    directory = segment_directory(raw).where("position is not null and space_count > 0")
    segments = directory.select("source_element_key", "space_count", "position.latitude", "position.longitude")
    hour = (F.floor(F.unix_seconds("event_time") / 3600) * 3_600_000).alias("hour_start_ms")
    means = clean_readings(raw).groupBy("source_element_key", hour).agg(F.avg("paid_occupancy").alias("paid"))
    hours = means.join(segments, "source_element_key").select("source_element_key", "hour_start_ms", (F.col("space_count") - F.col("paid")).alias("free"))
    full = hours.where("free < 1").select("source_element_key", "hour_start_ms")
    free = hours.where("free >= 1").select(F.col("source_element_key").alias("b_key"), "hour_start_ms", "free")
    near = full.join(neighbours(segments, max_distance_m), F.col("source_element_key") == F.col("a_key")).join(free, ["b_key", "hour_start_ms"])
    best = near.groupBy("source_element_key", "hour_start_ms").agg(F.min(F.struct("distance_m", "b_key", "free")).alias("best"))
    return full.join(best, ["source_element_key", "hour_start_ms"], "left").select(
        "source_element_key", "hour_start_ms", F.col("best.b_key").alias("nearest_key"),
        F.col("best.distance_m").alias("distance_m"), F.col("best.free").alias("nearest_free_spaces"),
    )
