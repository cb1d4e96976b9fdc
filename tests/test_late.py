import datetime as dt
import os
import tempfile

import pytest
from parkgrid.streaming.late import late_readings

SCHEMA = "source_element_key bigint, event_time timestamp, paid_occupancy int, arrival_time timestamp"


def _ms(value: dt.datetime) -> int:
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_windows_closed_before_the_batch_are_reported(spark):
    arrival = dt.datetime(2019, 11, 4, 9, 0)
    # Made-up readings judged against a high mark of 08:16 (watermark 08:06).
    rows = [
        (1, dt.datetime(2019, 11, 4, 8, 1), 2, arrival),  # windows end 08:05, 08:10, 08:15: one closed
        (1, dt.datetime(2019, 11, 4, 7, 40), 1, arrival),  # ends 07:45, 07:50, 07:55: all closed
        (1, dt.datetime(2019, 11, 4, 8, 20), 3, arrival),  # nothing closed
    ]
    readings = spark.createDataFrame(rows, SCHEMA)
    mark = _ms(dt.datetime(2019, 11, 4, 8, 16))
    got = late_readings(readings, mark, mark).collect()
    cells = {r.event_time.minute: r.windows_dropped for r in got if r.stream == "cell_activity"}
    assert cells == {1: 1, 40: 3}
    assert all(r.watermark == dt.datetime(2019, 11, 4, 8, 6) for r in got)
    assert not [r for r in got if r.stream == "hourly_occupancy"]


def test_a_closed_day_drops_its_hourly_reading(spark):
    arrival = dt.datetime(2019, 11, 6, 0, 0)
    rows = [(1, dt.datetime(2019, 11, 4, 23, 0), 2, arrival), (1, dt.datetime(2019, 11, 5, 23, 55), 1, arrival)]
    readings = spark.createDataFrame(rows, SCHEMA)
    mark = _ms(dt.datetime(2019, 11, 5, 23, 59))
    got = late_readings(readings, mark, mark).collect()
    hourly = [r.event_time for r in got if r.stream == "hourly_occupancy"]
    assert hourly == [dt.datetime(2019, 11, 4, 23, 0)]


def test_nothing_is_late_before_the_first_batch_completes(spark):
    rows = [(1, dt.datetime(2019, 11, 4, 8, 1), 2, dt.datetime(2019, 11, 4, 9, 0))]
    readings = spark.createDataFrame(rows, SCHEMA)
    assert late_readings(readings, None, None).count() == 0
