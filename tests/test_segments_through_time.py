"""Analyses of segments and areas through time against plain computations over the same clean readings."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import parkgrid.queries as queries
from parkgrid.operators import adaptive_cells, faults, peaks, terms
from parkgrid.operators.cleaning import clean_readings
from parkgrid.operators.segments import segment_directory
from parkgrid.plans import area_summaries

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, tables):
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    return clean_readings(raw, keep=["paid_parking_rate", "paid_parking_area"]).collect()


def by_segment(rows):
    grouped = defaultdict(list)
    for r in rows:
        grouped[r.source_element_key].append(r)
    return grouped


def brute_terms(rows):
    out = set()
    for key, own in by_segment(rows).items():
        times = sorted({r.event_time for r in own})
        settled = []
        for name in ("space_count", "paid_parking_rate"):
            largest = {}
            for r in own:
                if r[name] is not None:
                    largest[r.event_time] = max(r[name], largest.get(r.event_time, r[name]))
            value = next((largest[t] for t in times if t in largest), None)
            column = [value := largest.get(t, value) for t in times]
            settled.append(column)
        at = dict(zip(times, zip(*settled)))
        periods = [list(group) for _, group in itertools.groupby(times, key=at.get)]
        for period, after in itertools.zip_longest(periods, periods[1:]):
            inside = [r for r in own if period[0] <= r.event_time <= period[-1]]
            spaces, rate = at[period[0]]
            ratio = round(sum(r.paid_occupancy for r in inside) / (spaces * len(inside)), 9) if spaces else None
            out.add((key, period[0], after[0] if after else None, spaces, rate, len(inside), ratio))
    return out


def test_terms_history_matches_brute_force(spark, tables, rows):
    got = queries.segment_terms_history(spark, tables).collect()
    assert {(*r[:6], r[6] if r[6] is None else round(r[6], 9)) for r in got} == brute_terms(rows) and len(got) == len(brute_terms(rows))


READINGS = "source_element_key bigint, event_time timestamp, paid_occupancy int, space_count int, paid_parking_rate decimal(6,2), paid_parking_area string"


def made_up(spark, rows):
    # Invented readings: (segment, minutes after midnight, paid, spaces, rate, area).
    return spark.createDataFrame([(k, dt.datetime(2024, 3, 4) + dt.timedelta(minutes=m), p, s, r, a) for k, m, p, s, r, a in rows], READINGS)


def test_a_change_of_capacity_counts_from_its_reading_on(spark):
    frame = made_up(spark, [(1, 5, 2, None, None, "x"), (1, 6, 4, 8, None, "x"), (1, 7, 4, None, None, "x"), (1, 8, 4, 4, None, "x"), (1, 8, 2, None, None, "x")])
    got = terms.segment_terms_history(frame).orderBy("valid_from").collect()
    assert [(r.space_count, r.readings, round(r.occupancy_ratio, 6), r.valid_to and r.valid_to.minute) for r in got] == [(8, 3, round(10 / 24, 6), 8), (4, 2, 0.75, None)]
    assert {r.event_time.minute: r.space_count for r in terms.terms_in_force(frame).collect()} == {5: 8, 6: 8, 7: 8, 8: 4}


def brute_faults(rows, least):
    once = {(r.source_element_key, r.event_time, r.paid_occupancy) for r in rows}
    floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
    first, last = floor(min(t for _, t, _ in once)), floor(max(t for _, t, _ in once))
    days, out = len({t.date() for _, t, _ in once}), set()
    grouped = defaultdict(list)
    for key, time, paid in once:
        grouped[key].append((time, paid))
    for key, own in grouped.items():
        own.sort()
        usual, values, held = Counter(t.hour for t, _ in own), Counter((t.hour, p) for t, p in own), {floor(t) for t, _ in own}
        hours = [first + HOUR * i for i in range(int((last - first) / HOUR) + 1)]
        for silent, run in itertools.groupby(hours, key=lambda h: h not in held):
            run = list(run)
            surprise = sum(usual[h.hour] for h in run) / (days * math.log(10))
            if silent and round(surprise, 2) >= least:
                out.add((key, "silent", run[0], run[-1] + HOUR, round(surprise, 6)))
        for _, run in itertools.groupby(own, key=lambda x: x[1]):
            run = list(run)
            surprise = sum(-math.log10(values[t.hour, p] / usual[t.hour]) for t, p in run[1:])
            if round(surprise, 2) >= least:
                out.add((key, "stuck", run[0][0], run[-1][0], round(surprise, 6)))
    return out


@pytest.mark.parametrize("least", [3.0, 0.5])
def test_faults_match_brute_force(spark, tables, rows, least):
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    got = [(*r[:4], round(r.surprise, 6)) for r in faults.meter_fault_report(clean_readings(raw), min_surprise=least).collect()]
    assert len(got) == len(set(got)) > 0
    want = brute_faults(rows, least)
    assert {g[:4] for g in got} == {w[:4] for w in want}
    assert sorted(g[4] for g in got) == pytest.approx(sorted(w[4] for w in want), abs=1e-5)


def test_broken_meters_are_found_and_quiet_nights_are_not(spark):
    # Invented meters report every 10 minutes from 8 to 20; one is silent for a day, one sticks for a day and into the next (from the last value of the day before).
    minutes = [d * 1440 + m for d in range(12) for m in range(480, 1200, 10)]
    value = lambda m: (m // 10 * 7 + m // 1440) % 5
    rows = [(1, m, value(m), 5, None, "x") for m in minutes if m // 1440 != 6]
    rows += [(2, m, 3 if 6 * 1440 <= m < 7 * 1440 + 600 else value(m), 5, None, "x") for m in minutes]
    got = {(r.source_element_key, r.kind, r.fault_start.day, r.fault_end.day) for r in faults.meter_fault_report(made_up(spark, rows), min_surprise=8).collect()}
    assert got == {(1, "silent", 9, 11), (2, "stuck", 9, 11)}


def test_copies_and_readings_without_a_value_do_not_break_a_run(spark):
    # Invented: a meter shows 1 and 0 in turn from 8 to 9 for nine days, then stays at 1 from 8:00 to 9:50; readings come twice and some lack a value or a meter.
    rows = [(1, d * 1440 + 480 + m, (m // 10 + 1) % 2, 5, None, "x") for d in range(9) for m in range(0, 60, 10)]
    rows += [(1, 9 * 1440 + 480 + m, 1, 5, None, "x") for m in range(0, 120, 10)]
    gaps = [(1, 9 * 1440 + 485, None, 5, None, "x"), (1, 9 * 1440 + 540, None, 5, None, "x")]
    nobody = [(None, m, 1, 5, None, "x") for m in range(480, 1440, 10)]
    stuck = faults.meter_fault_report(made_up(spark, rows + rows + gaps + nobody), min_surprise=1).where("kind = 'stuck'").collect()
    assert [(r.source_element_key, r.fault_start, r.fault_end) for r in stuck] == [(1, dt.datetime(2024, 3, 13, 8), dt.datetime(2024, 3, 13, 9, 50))]
    # At 8 o'clock 33 of 61 readings are 1, at 9 o'clock 6 of 7.
    assert stuck[0].surprise == pytest.approx(5 * math.log10(61 / 33) + 6 * math.log10(7 / 6))


def brute_peaks(rows, area_of):
    spans, segments = defaultdict(list), defaultdict(set)
    for key, own in by_segment([r for r in rows if r.space_count and r.space_count > 0]).items():
        full = defaultdict(bool)
        for r in own:
            full[r.event_time] |= r.paid_occupancy >= r.space_count
        times = sorted(full)
        segments[area_of[key]].add(key)
        for time, after in itertools.zip_longest(times, times[1:]):
            if full[time]:
                end = time + dt.timedelta(minutes=15)
                spans[area_of[key]].append((time, min(end, after) if after else end))
    out = set()
    for area, held in spans.items():
        count = lambda t: sum(a <= t < b for a, b in held)
        edges = sorted({t for span in held for t in span})
        most = max(map(count, edges))
        start = next(t for t in edges if count(t) == most)
        out.add((area, len(segments[area]), most, start, next(t for t in edges if t > start and count(t) < most)))
    return out


def test_peaks_match_brute_force(spark, tables, rows):
    area_of = {r.source_element_key: r.paid_parking_area for r in segment_directory(spark.read.parquet(f"{tables}/meter_readings.parquet")).collect()}
    got = [tuple(r) for r in queries.peak_full_segments_by_area(spark, tables).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == brute_peaks(rows, area_of)


def test_peaks_across_midnight_and_without_an_area(spark):
    # Invented: two segments full together from 23:55 to 0:05, in no named area.
    rows = [(1, 1430, 5, 5, None, None), (1, 1445, 0, 5, None, None), (2, 1435, 9, 5, None, None), (2, 1500, 0, 5, None, None), (3, 1435, 0, 5, None, None)]
    frame = made_up(spark, rows)
    row, = peaks.peak_full_segments(frame, frame.select("source_element_key", "paid_parking_area").distinct()).collect()
    assert tuple(row)[1:] == (3, 2, dt.datetime(2024, 3, 4, 23, 55), dt.datetime(2024, 3, 5, 0, 5))


def brute_cells(points, box, most, deepest, path=""):
    north, south, east, west = box
    if not points:
        return set()
    if len(points) <= most or len(path) == deepest:
        return {(path, len(path), *box, len(points))}
    lat, lon = (north + south) / 2, (east + west) / 2
    quarters = [(north, lat, lon, west), (north, lat, east, lon), (lat, south, lon, west), (lat, south, east, lon)]
    held = defaultdict(list)
    for p in points:
        held[2 * (p[0] <= lat) + (p[1] >= lon)].append(p)
    return set().union(*[brute_cells(held[i], quarters[i], most, deepest, path + str(i)) for i in range(4)])


@pytest.mark.parametrize(("most", "deepest"), [(1000, 12), (30, 6), (10**9, 12), (1, 0)])
def test_adaptive_cells_match_brute_force(spark, tables, rows, most, deepest):
    box = (47.736636, 47.497270, -122.226870, -122.452929)
    points = [(r.latitude, r.longitude) for r in rows if box[1] <= r.latitude <= box[0] and box[3] <= r.longitude <= box[2]]
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    got = [tuple(r) for r in adaptive_cells.adaptive_map_cells(clean_readings(raw), most, deepest).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_cells(points, box, most, deepest)


def test_summaries_answer_any_range_within_their_bounds(spark, tables, rows, tmp_path):
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    readings = clean_readings(raw, keep=["paid_parking_area"])
    path = f"{tmp_path}/summaries"
    area_summaries.write_daily_summaries(readings, path)
    # A day that is written again is replaced.
    area_summaries.write_daily_summaries(readings.where("event_time >= '2024-03-08' and event_time < '2024-03-09'"), path)
    for first, last in ((None, None), (dt.date(2024, 3, 6), dt.date(2024, 3, 9))):
        chosen = defaultdict(list)
        for r in rows:
            if (first is None or first <= r.event_time.date()) and (last is None or r.event_time.date() <= last):
                chosen[r.paid_parking_area].append(r)
        got = {r.paid_parking_area: r for r in area_summaries.area_summary_for_dates(spark, path, first, last).collect()}
        assert set(got) == set(chosen)
        for area, own in chosen.items():
            segments = len({r.source_element_key for r in own})
            assert got[area].readings == len(own) and abs(got[area].approx_segments - segments) <= max(1, 0.1 * segments)
            values = sorted(r.paid_occupancy for r in own)
            for q, value in ((0.5, got[area].p50), (0.9, got[area].p90)):
                assert min(abs(i + 1 - q * len(own)) for i, v in enumerate(values) if v == value) <= 0.02 * len(own) + 1
