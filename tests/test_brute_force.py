"""Checks against plain-Python versions of the same rules."""

import csv
import datetime as dt
import json
import re
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

import parkgrid.queries as queries
from parkgrid.operators import cleaning, windows

UTC = dt.timezone.utc
TIME_FORM = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]")
POINT_FORM = re.compile(r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _time(text):
    if text is None or not TIME_FORM.fullmatch(text):
        return None
    month, day, year, hour, minute, second, marker = re.split(r"[/ :]", text)
    hour, minute, second = int(hour), int(minute), int(second)
    if not 1 <= hour <= 12 or minute > 59 or second > 59:
        return None
    hour = hour % 12 + (12 if marker.upper() == "PM" else 0)
    try:
        return dt.datetime(int(year), int(month), int(day), hour, minute, second)
    except ValueError:
        return None


def _int(text, signed=True):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+" if signed else r"[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _point(text):
    m = POINT_FORM.search(text or "")
    if not m:
        return None
    lon, lat = float(m.group(1)), float(m.group(2))
    return (lat, lon) if -90 <= lat <= 90 and -180 <= lon <= 180 else None


def test_calendar_day_windows_in_pacific_time(spark, tables):
    zone = ZoneInfo("America/Los_Angeles")
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    readings = cleaning.clean_readings(raw, "America/Los_Angeles")
    got = windows.calendar_day_windows(readings, "America/Los_Angeles").collect()
    assert len(got) == readings.count()
    for row in got:
        instant = row.event_time.replace(tzinfo=UTC)
        day = instant.astimezone(zone).date()
        start = dt.datetime.combine(day, dt.time(), zone).astimezone(UTC).replace(tzinfo=None)
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), zone).astimezone(UTC).replace(tzinfo=None)
        assert (row.local_day, row.day_start, row.day_end) == (day, start, end)
        assert row.day_start <= row.event_time < row.day_end
