"""Validating and typing the meter feed.

The feed sends every field as text.  ``clean_readings`` types the three
fields every analysis needs (time, paid vehicles, location) and silently
drops rows where any of them fails; everything downstream starts from it.
The lookup operators show how each distinct raw text value is read, for
auditing the parsers against the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.functions.parsing import (
    event_time_parts,
    event_time_from_parts,
    parse_event_time,
    parse_point,
    parse_signed_int,
    parse_unsigned_int,
    point_from_parts,
    point_parts,
)

READING_COLUMNS = [
    "source_element_key",
    "event_time",
    "paid_occupancy",
    "latitude",
    "longitude",
    "space_count",
    "arrival_time",
]

FEED_COLUMNS = [
    "occupancy_date_time",
    "paid_occupancy",
    "blockface_name",
    "side_of_street",
    "source_element_key",
    "parking_time_limit_category",
    "parking_space_count",
    "paid_parking_area",
    "paid_parking_sub_area",
    "paid_parking_rate",
    "parking_category",
    "location",
]


def parse_readings(raw: DataFrame, zone: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Every feed row with its typed fields; NULL where a field does not parse.

    Two projections: the first runs each regex and split once per row, the
    second types the pieces.  Spark keeps them apart rather than inlining
    the expensive first stage into every field that uses it.
    """
    time_parts = event_time_parts(F.col("occupancy_date_time"))
    lon_text, lat_text = point_parts(F.col("location"))
    pieces = raw.select(
        *[F.col(c) for c in keep],
        "source_element_key",
        "arrival_time",
        time_parts.alias("_time_parts"),
        lon_text.alias("_lon_text"),
        lat_text.alias("_lat_text"),
        parse_signed_int(F.col("paid_occupancy")).alias("paid_occupancy"),
        parse_unsigned_int(F.col("parking_space_count")).alias("space_count"),
    )
    latitude, longitude = point_from_parts(F.col("_lon_text"), F.col("_lat_text"))
    return pieces.select(
        *keep,
        "source_element_key",
        event_time_from_parts(F.col("_time_parts"), zone).alias("event_time"),
        "paid_occupancy",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        "space_count",
        "arrival_time",
    )


def clean_readings(
    raw: DataFrame, zone: str = "UTC", keep: Sequence[str] = (), columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Typed readings whose time, paid occupancy and location all parse.

    Rows failing any of the three are dropped; repeated rows stay.
    ``space_count`` is the capacity when it is a plain unsigned integer and
    NULL otherwise, never a reason to drop a row.  ``keep`` names further feed
    columns to carry along unchanged (for example ``paid_parking_area``).
    ``columns`` names the typed columns to return; the scan reads only the feed
    columns that these and the three checks need.

    Works on batch and streaming DataFrames.
    """
    parsed = parse_readings(raw, zone, keep)
    valid = (
        F.col("event_time").isNotNull()
        & F.col("paid_occupancy").isNotNull()
        & F.col("latitude").isNotNull()
    )
    return keep_rows(parsed, valid, [*keep, *columns])


def keep_rows(df: DataFrame, condition: F.Column, columns: Sequence[str]) -> DataFrame:
    """``df.where(condition).select(columns)``, evaluated after the projections below it.

    Each row expands into zero or one rows.  Unlike a filter, a generator is
    never pushed below the projections that compute its inputs, so costly
    parsing there runs once per row instead of once in the filter and again
    in the projection.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def event_time_lookup(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """How each distinct time text reads: its instant, or NULL if it does not parse."""
    texts = raw.select("occupancy_date_time").where(F.col("occupancy_date_time").isNotNull()).distinct()
    return texts.select(
        "occupancy_date_time",
        parse_event_time(F.col("occupancy_date_time"), zone).alias("event_time"),
    )


def paid_occupancy_lookup(raw: DataFrame) -> DataFrame:
    """How each distinct paid-occupancy text reads as a 32-bit integer."""
    texts = raw.select("paid_occupancy").where(F.col("paid_occupancy").isNotNull()).distinct()
    return texts.select("paid_occupancy", parse_signed_int(F.col("paid_occupancy")).alias("paid_int"))


def location_lookup(raw: DataFrame) -> DataFrame:
    """How each distinct location text reads as (latitude, longitude)."""
    texts = raw.select("location").where(F.col("location").isNotNull()).distinct()
    latitude, longitude = parse_point(F.col("location"))
    return texts.select("location", latitude.alias("latitude"), longitude.alias("longitude"))


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct reading, keeping its first arrival.

    Rows are the same reading when every feed column is equal (NULLs equal,
    text compared exactly).  ``arrival_time`` becomes the earliest among the
    copies and ``copies_seen`` counts them.  No validation is done.

    Most columns describe the street segment and repeat in nearly all of its
    readings.  Readings are therefore compared by their time, their paid
    vehicles and a 128-bit digest of the rest, which is put back afterwards.
    """
    described = [c for c in FEED_COLUMNS if c not in ("occupancy_date_time", "paid_occupancy")]
    # The hash skips NULLs, so it also takes in where they are.
    marked = [part for c in described for part in (F.isnull(c), F.col(c))]
    digest = {f"_digest{n}": F.xxhash64(F.lit(n), *marked) for n in (1, 2)}
    digested = raw.withColumns(digest)
    descriptions = digested.select(*digest, *described).distinct()
    same = [*digest, "occupancy_date_time", "paid_occupancy"]
    once = digested.groupBy(*same).agg(
        F.min("arrival_time").alias("arrival_time"),
        F.count(F.lit(1)).alias("copies_seen"),
    )
    return once.join(descriptions, [*digest]).select(*FEED_COLUMNS, "arrival_time", "copies_seen")


def occupancy_over_capacity(readings: DataFrame) -> DataFrame:
    """Clean readings reporting more paid vehicles than the segment has spaces."""
    return readings.where(
        F.col("space_count").isNotNull() & (F.col("paid_occupancy") > F.col("space_count"))
    ).select(
        "source_element_key",
        "event_time",
        "paid_occupancy",
        "space_count",
        (F.col("paid_occupancy") - F.col("space_count")).alias("excess"),
    )


def segment_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Segments whose descriptive attributes disagree between rows.

    Counts distinct values per segment, exactly as stored, with NULL counted
    as a value of its own; keeps segments where any count exceeds 1.
    """
    def distinct_values(column: str) -> F.Column:
        # A struct is never NULL itself, so a NULL field counts as one value.
        return F.count_distinct(F.struct(F.col(column)))

    # Reduce the feed to its distinct attribute combinations first (combined
    # map-side); the four distinct counts then expand only that small table
    # instead of every reading.
    attributes = ["blockface_name", "side_of_street", "parking_space_count", "location"]
    combos = raw.groupBy("source_element_key", *attributes).agg(F.count(F.lit(1)).alias("n"))
    counted = combos.groupBy("source_element_key").agg(
        F.sum("n").alias("rows"),
        distinct_values("blockface_name").alias("names"),
        distinct_values("side_of_street").alias("sides"),
        distinct_values("parking_space_count").alias("space_counts"),
        distinct_values("location").alias("locations"),
    )
    return counted.where(
        (F.col("names") > 1)
        | (F.col("sides") > 1)
        | (F.col("space_counts") > 1)
        | (F.col("locations") > 1)
    )
