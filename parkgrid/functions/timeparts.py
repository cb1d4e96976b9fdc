"""Local-time helpers that do not depend on the session time zone.

Spark's ``from_utc_timestamp`` and ``to_utc_timestamp`` shift raw instants
between UTC and a named zone without consulting ``spark.sql.session.timeZone``.
The helpers below stay in that arithmetic so results are the same whatever
zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _is_utc(zone: str) -> bool:
    return zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT", "+00:00")


def to_wall_clock(instant: Column, zone: str) -> Column:
    """The local wall-clock reading of an instant, carried as a UTC timestamp."""
    return instant if _is_utc(zone) else F.from_utc_timestamp(instant, zone)


def wall_clock_to_instant(wall: Column, zone: str) -> Column:
    """The instant at which clocks in ``zone`` show ``wall``.

    NULL when the wall time does not exist there (skipped by a daylight-saving
    change); a wall time that occurs twice gives the earlier instant.
    """
    if _is_utc(zone):
        return wall
    instant = F.to_utc_timestamp(wall, zone)
    return F.when(F.from_utc_timestamp(instant, zone) == wall, instant)


def local_hour_start(instant: Column, zone: str) -> Column:
    """Instant at which the local hour containing ``instant`` began.

    For an hour that occurs twice in the autumn both occurrences share the
    label of the earlier one.
    """
    wall = F.unix_micros(to_wall_clock(instant, zone))
    wall_hour = F.timestamp_micros(wall - F.pmod(wall, F.lit(_MICROS_PER_HOUR)))
    return wall_hour if _is_utc(zone) else F.to_utc_timestamp(wall_hour, zone)


def local_day(instant: Column, zone: str) -> Column:
    """Calendar date of ``instant`` on the local clock."""
    wall = F.unix_micros(to_wall_clock(instant, zone))
    return F.date_from_unix_date(F.floor(wall / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_hour_of_day(instant: Column, zone: str) -> Column:
    """Hour 0-23 of ``instant`` on the local clock."""
    wall = F.unix_micros(to_wall_clock(instant, zone))
    return F.floor(F.pmod(wall, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def local_weekday(instant: Column, zone: str) -> Column:
    """ISO day of week on the local clock, 1 = Monday to 7 = Sunday."""
    days = F.floor(F.unix_micros(to_wall_clock(instant, zone)) / F.lit(_MICROS_PER_DAY))
    # 1970-01-01 was a Thursday (ISO 4).
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def local_midnight(day: Column, zone: str) -> Column:
    """Instant of the local midnight that starts calendar date ``day``."""
    wall = F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(_MICROS_PER_DAY))
    return wall if _is_utc(zone) else F.to_utc_timestamp(wall, zone)
