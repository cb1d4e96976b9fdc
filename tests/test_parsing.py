import datetime as dt

import pytest
from pyspark.sql import functions as F

from parkgrid.functions.parsing import parse_event_time, parse_point, parse_signed_int
from parkgrid.operators.cleaning import clean_readings
from tests.feed_rows import FEED_SCHEMA, feed_row

UTC = dt.timezone.utc


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3/4/2024 8:5:0 pm", dt.datetime(2024, 3, 4, 20, 5)),
        ("03/04/2024 08:00:00 AM", dt.datetime(2024, 3, 4, 8, 0)),
        ("03/04/2024 12:00:00 AM", dt.datetime(2024, 3, 4, 0, 0)),
        ("03/04/2024 12:30:00 PM", dt.datetime(2024, 3, 4, 12, 30)),
        ("02/29/2024 01:00:59 am", dt.datetime(2024, 2, 29, 1, 0, 59)),
        ("03/04/24 08:00:00 AM", None),
        ("11/04/2019 13:30:00 PM", None),
        ("11/04/2019 00:30:00 AM", None),
        ("02/30/2024 08:00:00 AM", None),
        ("2024-03-04T08:00:00", None),
        (" 03/04/2024 08:00:00 AM", None),
        ("03/04/2024 08:00:00 AM ", None),
        ("03/04/2024  08:00:00 AM", None),
        ("03/04/2024 08:60:00 AM", None),
        ("03/04/2024 08:00:60 AM", None),
        ("03/04/2024 08:00:00 AM\n", None),
        ("", None),
        (None, None),
    ],
)
def test_event_time_text(spark, text, expected):
    got = _one(spark, lambda c: F.unix_micros(parse_event_time(c)), text)
    want = None if expected is None else int(expected.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert got == want


@pytest.mark.parametrize(
    "text, expected_utc",
    [
        ("11/04/2019 08:00:00 AM", dt.datetime(2019, 11, 4, 16, 0)),
        ("11/03/2019 01:30:00 AM", dt.datetime(2019, 11, 3, 8, 30)),  # repeated hour: earlier instant
        ("03/10/2019 02:30:00 AM", None),  # skipped by the spring change
        ("03/10/2024 02:00:00 AM", None),
        ("03/10/2024 03:00:00 AM", dt.datetime(2024, 3, 10, 10, 0)),
    ],
)
def test_event_time_in_pacific_zone(spark, text, expected_utc):
    got = _one(spark, lambda c: F.unix_micros(parse_event_time(c, "America/Los_Angeles")), text)
    want = None if expected_utc is None else int(expected_utc.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert got == want


@pytest.mark.parametrize(
    "text, expected",
    [("5", 5), ("+5", 5), ("-1", -1), ("0", 0), (" 5", None), ("5 ", None), ("5.0", None),
     ("", None), ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
     ("١", None), (None, None)],
)
def test_paid_occupancy_text(spark, text, expected):
    assert _one(spark, parse_signed_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("POINT (-122.3402 47.6093)", (47.6093, -122.3402)),
        ('"POINT (-122.3402 47.6093)"', (47.6093, -122.3402)),
        ("POINT (-122.3402 47.6093),extra", (47.6093, -122.3402)),
        ("POINT (-122 47)", (47.0, -122.0)),
        ("x POINT (1 2) POINT (3 4)", (2.0, 1.0)),
        ("POINT(-122.3402 47.6093)", (None, None)),
        ("point (-122.3402 47.6093)", (None, None)),
        ("POINT (12e3 47.6093)", (None, None)),
        ("POINT (47.6093 -122.3402)", (None, None)),  # swapped: latitude off the globe
        ("POINT (-122.3402 47.6093)\r", (47.6093, -122.3402)),
        ("POINT (-122.3402  47.6093)", (None, None)),
        ("", (None, None)),
    ],
)
def test_point_text(spark, text, expected):
    row = (
        spark.createDataFrame([(text,)], "v string")
        .select(*[c.alias(n) for c, n in zip(parse_point(F.col("v")), ["lat", "lon"])])
        .first()
    )
    assert (row["lat"], row["lon"]) == expected


def test_clean_readings_keeps_only_fully_parsed_rows(spark):
    good = "POINT (-122.3402 47.6093)"
    rows = [
        feed_row("11/04/2019 08:00:00 AM", "3", good, spaces="n/a"),  # capacity text never rejects
        feed_row("11/04/2019 08:00:00 AM", "3", good),
        feed_row("11/04/2019 08:00:00 AM", "3", good),  # a repeated row stays
        feed_row("11/04/19 08:00:00 AM", "3", good),
        feed_row("11/04/2019 08:00:00 AM", " 5", good),
        feed_row("11/04/2019 08:00:00 AM", "3", "POINT(-122.3402 47.6093)"),
        feed_row(None, "3", good),
        feed_row("11/04/2019 08:00:00 AM", None, good),
        feed_row("11/04/2019 08:00:00 AM", "3", None),
    ]
    out = clean_readings(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert len(out) == 3
    assert sorted([r["space_count"] for r in out], key=lambda v: (v is None, v)) == [6, 6, None]


def test_sample_does_not_depend_on_the_scan(spark, tmp_path):
    from parkgrid.sources.meter_feed import read_table, sample_rows

    path = str(tmp_path / "rows")
    spark.range(20_000).write.option("parquet.block.size", 20_000).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in (before, "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(r.id for r in sample_rows(read_table(spark, path), 0.1).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]
    assert 1800 < len(samples[0]) < 2200
