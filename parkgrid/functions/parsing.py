"""Parsers for the feed's text fields.

The feed sends every field as text.  These expressions type them and give
NULL for anything that is not exactly in the expected form, so a caller can
drop invalid rows with one null check and never fails a job on bad input
(Spark's ANSI mode would otherwise throw on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import wall_clock_to_instant

# month/day/year hour:minute:second marker, e.g. '3/4/2024 8:05:00 pm'.
# \z anchors at the very end so a trailing line break does not match.
EVENT_TIME_PATTERN = (
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]\z"
)
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_INT_PATTERN = r"^[0-9]+\z"
# First 'POINT (X Y)' anywhere in the text; X is the longitude.
POINT_PATTERN = r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)"


def event_time_parts(text: Column) -> Column:
    """The seven fields of a well-formed time text as an array, NULL otherwise.

    This is the expensive half of time parsing (one regex match and one
    split); ``event_time_from_parts`` types the fields cheaply.  Computing the
    parts once in their own projection keeps Spark from repeating the regex
    for every field that uses them.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.split(text, "[/ :]"))


def event_time_from_parts(parts: Column, zone: str = "UTC") -> Column:
    """Instant of the fields produced by ``event_time_parts``; see ``parse_event_time``."""
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    hour12 = F.get(parts, 3).try_cast("int")
    minute = F.get(parts, 4).try_cast("int")
    second = F.get(parts, 5).try_cast("int")
    is_pm = F.upper(F.get(parts, 6)) == F.lit("PM")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(is_pm, F.lit(12)).otherwise(F.lit(0))
    in_range = hour12.between(1, 12) & (minute < 60) & (second < 60)
    wall = F.try_make_timestamp(year, month, day, hour24, minute, second, F.lit("UTC"))
    return F.when(in_range, wall_clock_to_instant(wall, zone))


def parse_event_time(text: Column, zone: str = "UTC") -> Column:
    """Instant of a twelve-hour local time text such as ``03/04/2024 08:05:00 PM``.

    Month, day, hour, minute and second take one or two digits, the year
    exactly four, the marker AM or PM in any case, separated by single spaces
    and nothing around.  The hour runs 1-12 and the date must exist.  The wall
    clock is read in ``zone``: a time skipped by a daylight-saving change is
    NULL, a repeated one takes the earlier instant.
    """
    return event_time_from_parts(event_time_parts(text), zone)


def parse_signed_int(text: Column) -> Column:
    """32-bit integer of a text made only of an optional sign and ASCII digits."""
    return F.when(text.rlike(SIGNED_INT_PATTERN), text.try_cast("int"))


def parse_unsigned_int(text: Column) -> Column:
    """32-bit integer of a text made only of ASCII digits."""
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("int"))


def parse_unsigned_bigint(text: Column) -> Column:
    """64-bit integer of a text made only of ASCII digits."""
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def point_parts(text: Column) -> tuple[Column, Column]:
    """(longitude text, latitude text) of the first WKT ``POINT (lon lat)``; '' if none."""
    return F.regexp_extract(text, POINT_PATTERN, 1), F.regexp_extract(text, POINT_PATTERN, 2)


def point_from_parts(lon_text: Column, lat_text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) from ``point_parts``; both NULL off the globe."""
    longitude = lon_text.try_cast("double")
    latitude = lat_text.try_cast("double")
    on_globe = latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)
    return F.when(on_globe, latitude), F.when(on_globe, longitude)


def parse_point(text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) of the first WKT ``POINT (lon lat)`` in the text.

    Both are NULL when no point is found or when it lies off the globe
    (latitude beyond +-90 or longitude beyond +-180), which also keeps swapped
    coordinates out.
    """
    return point_from_parts(*point_parts(text))
