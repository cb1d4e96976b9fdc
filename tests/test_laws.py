"""Laws and brute-force checks for queries that have no reference SQL."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import parkgrid.queries as queries
from parkgrid.operators import ranking, spatial
from parkgrid.operators.cleaning import clean_readings
from parkgrid.settings import CELL_INDEX, HOURLY_INDEX


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def clean(spark, tables):
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    frame = spatial.assign_grid_cells(clean_readings(raw, keep=["paid_parking_area"])).toPandas()
    return frame


def test_cell_activity_counts_each_reading_three_times(spark, tables, clean):
    total = queries.cell_activity(spark, tables).agg(F.sum("reading_count")).first()[0]
    assert total == 3 * len(clean)


def test_approx_popular_cells_bounds(spark, tables, clean):
    exact = clean.groupby("cell_id").paid_occupancy.sum().astype("int64")
    total = clean.paid_occupancy.sum()
    k = min(10, len(exact))
    t_k = exact.sort_values(ascending=False).iloc[k - 1]
    got = queries.approx_popular_cells(spark, tables).toPandas()
    assert list(got["rank"]) == list(range(1, k + 1))
    for row in got.itertuples():
        assert abs(row.approx_total - exact[row.cell_id]) <= 0.001 * total
        assert exact[row.cell_id] >= t_k - 0.002 * total
    must = set(exact[exact > t_k + 0.002 * total].index)
    assert must <= set(got.cell_id)


def test_misra_gries_summary_is_bounded_and_close():
    rng = np.random.default_rng(3)
    cells = rng.zipf(1.5, 20_000) % 5000
    batch = pd.DataFrame({"cell_id": cells, "weight": rng.integers(0, 30, len(cells))})
    exact = batch.groupby("cell_id").weight.sum()
    (summary,) = list(ranking.misra_gries_summariser(100)(iter([batch.iloc[:7000], batch.iloc[7000:]])))
    assert len(summary) <= 100
    est = summary.set_index("cell_id").weight
    assert ((exact.reindex(est.index) - est) <= exact.sum() / 101 + 1).all()
    assert (est <= exact.reindex(est.index)).all()


def test_approx_segments_within_ten_percent(spark, tables):
    approx = queries.approx_segments_per_cell_day(spark, tables).withColumnRenamed("readings", "approx_readings")
    exact = queries.cell_daily_activity(spark, tables)
    joined = approx.join(exact, ["cell_id", "local_day"], "full_outer").toPandas()
    assert joined.approx_segments.notna().all() and joined.segments.notna().all()
    error = (joined.approx_segments - joined.segments).abs()
    assert (error <= np.maximum(1, 0.1 * joined.segments)).all()
    assert (joined.approx_readings == joined.readings).all()


def test_sample_is_a_repeatable_sub_multiset_within_bounds(spark, tables, clean):
    first = queries.sample_readings_by_area(spark, tables)
    again = queries.sample_readings_by_area(spark, tables)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    sample = first.toPandas()
    per_area = clean.groupby(clean.paid_parking_area.fillna("\0")).size()
    kept = sample.groupby(sample.paid_parking_area.fillna("\0")).size()
    for area, n in per_area.items():
        assert abs(kept.get(area, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _grid_neighbours(cell):
    row, col = divmod(cell, 452)
    for dr in (-1, 0, 1):
        for dc in (-1, 0, 1):
            r, c = row + dr, col + dc
            if 0 <= r < 239 and 0 <= c < 452:
                yield r * 452 + c


def test_neighbourhood_activity_matches_brute_force(spark, tables, clean):
    counts = clean[(clean.cell_id >= 0) & (clean.cell_id <= 108027)].groupby("cell_id").size().to_dict()
    got = queries.cell_neighbourhood_activity(spark, tables).toPandas()
    assert len(got) == len(counts)
    for row in got.itertuples():
        near = [n for n in _grid_neighbours(row.cell_id) if n in counts]
        assert row.readings == counts[row.cell_id]
        assert row.neighbourhood_readings == sum(counts[n] for n in near)
        assert row.neighbours_active == len(near) - 1


def test_hotspot_clusters_match_breadth_first_search(spark, tables, clean):
    threshold = 5
    counts = clean[(clean.cell_id >= 0) & (clean.cell_id <= 108027)].groupby("cell_id").size()
    busy = set(counts[counts >= threshold].index)
    expected = {}
    for start in sorted(busy):
        if start in expected:
            continue
        members, frontier = {start}, [start]
        while frontier:
            cell = frontier.pop()
            for n in _grid_neighbours(cell):
                if n in busy and n not in members:
                    members.add(n)
                    frontier.append(n)
        for m in members:
            expected[m] = (min(members), len(members), int(sum(counts[x] for x in members)))
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    got = spatial.hotspot_clusters(spark, clean_readings(raw), min_readings=threshold).toPandas()
    assert {r.cell_id: (r.cluster_id, r.cluster_size, r.cluster_readings) for r in got.itertuples()} == expected


def _problem(entry):
    expected = {CELL_INDEX: ["location", "count", "time"], HOURLY_INDEX: ["time", "paidOccupancyRatio"]}
    try:
        body = json.loads(entry.source)
    except ValueError:
        return "bad_json"
    if not isinstance(body, dict):
        return "bad_json"
    fields = expected.get(entry.index_name, [])
    if any(not isinstance(body.get(f), str) for f in fields):
        return "missing_field"
    if entry.doc_id is None:
        return "no_id"
    if entry.index_name == CELL_INDEX:
        m = re.fullmatch(r"-?[0-9]+:([0-9]+)", entry.doc_id)
        if not m or m.group(1) != body["time"]:
            return "bad_id"
    if entry.index_name == HOURLY_INDEX:
        if not re.fullmatch(r"[0-9]+", entry.doc_id) or entry.doc_id != body["time"]:
            return "bad_id"
    return None
