"""Work and memory that must not grow faster than the feed."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from parkgrid.operators import activity, faults, spatial
from parkgrid.operators.cleaning import FEED_COLUMNS, dedupe_readings
from parkgrid.settings import CITY_GRID


def _snake(rows):
    """Cells of one long winding district: full rows joined at alternating ends."""
    cells = []
    for row in range(rows):
        columns = range(20) if row % 2 == 0 else ([19] if row % 4 == 1 else [0])
        cells += [row * CITY_GRID.columns + column for column in columns]
    return cells


def test_a_winding_district_takes_few_jobs(spark):
    cells = _snake(21)
    centres = spatial.with_cell_centre(spark.createDataFrame([(c,) for c in cells], "cell_id bigint")).drop("cell_id")
    spark.sparkContext.setJobGroup("winding", "one winding district")
    got = spatial.hotspot_clusters(spark, centres, min_readings=1).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("winding"))
    spark.sparkContext.setJobGroup("", "")
    assert {(r.cell_id, r.cluster_id, r.cluster_size) for r in got} == {(c, min(cells), len(cells)) for c in cells}
    assert jobs < 120


def test_readings_are_compared_without_their_descriptions(spark):
    row = dict.fromkeys(FEED_COLUMNS) | {"occupancy_date_time": "03/04/2024 12:00:00 AM", "paid_occupancy": "1", "source_element_key": 7}
    schema = ", ".join(f"{c} {'bigint' if c == 'source_element_key' else 'string'}" for c in FEED_COLUMNS) + ", arrival_time timestamp"
    # Equal texts in different columns are different readings.
    kinds = [row, row, row | {"blockface_name": "x"}, row | {"side_of_street": "x"}]
    at = [dt.datetime(2024, 3, 4, 9, n) for n in (2, 1, 3, 4)]
    raw = spark.createDataFrame([(*[k[c] for c in FEED_COLUMNS], t) for k, t in zip(kinds, at, strict=True)], schema)
    got = dedupe_readings(raw)
    seen = {(r.blockface_name, r.side_of_street): (r.copies_seen, r.arrival_time.minute) for r in got.collect()}
    assert seen == {(None, None): (2, 1), ("x", None): (1, 3), (None, "x"): (1, 4)}
    keys = re.findall(r"Aggregate \[([^\]]*)\], \[[^\n]*min\(arrival_time", got._jdf.queryExecution().optimizedPlan().toString())
    assert keys and not any("location" in k for k in keys)


@pytest.mark.parametrize("size, slide", [("15 minutes", "5 minutes"), ("10 minutes", "4 minutes")])
def test_readings_are_added_up_before_they_expand_into_windows(spark, size, slide):
    times = spark.range(40).select(F.timestamp_seconds(F.col("id") * 97 - 1000).alias("event_time"), F.lit(47.6).alias("latitude"), F.lit(-122.3).alias("longitude"))
    got = activity.cell_activity(times, size=size, slide=slide)
    want = times.groupBy(F.unix_millis(F.window("event_time", size, slide)["end"]).alias("end")).count()
    assert {(r.window_end_ms, r.reading_count) for r in got.collect()} == {tuple(r) for r in want.collect()}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2 and plan.index("Generate") < plan.rindex("Aggregate")


def test_readings_are_moved_once_to_follow_their_runs(spark):
    readings = spark.range(9).select(F.col("id").alias("source_element_key"), F.timestamp_seconds(F.col("id") * 600).alias("event_time"), F.col("id").cast("int").alias("paid_occupancy"))
    plan = faults.stuck_meters(readings)._jdf.queryExecution().executedPlan().toString()
    # Once by hour of day, then what is left of them by segment.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
