"""Street segments on made-up readings."""

import math
from decimal import Decimal

from parkgrid.operators import segments
from tests.feed_rows import FEED_SCHEMA, feed_row


def _row(minute, paid, key, place, rate=None, **more):
    row = list(feed_row(f"11/04/2019 08:{minute:02d}:00 AM", str(paid), f"POINT ({place})", key, **more))
    row[9] = rate and Decimal(rate)
    return tuple(row)


def test_directory_takes_the_most_frequent_usable_value(spark):
    rows = [_row(0, 1, 1, "-122.3 47.6", name=n, spaces=s) for n, s in [("B", "4"), ("A", "x"), ("  ", "x"), (None, "x")]]
    found = segments.segment_directory(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert found[0].paid_parking_area == "Core"
    assert [(r.blockface_name, r.space_count, r.side_of_street, r.paid_parking_rate) for r in found] == [("A", 4, "NE", None)]
    assert found[0].position.latitude == 47.6


def test_a_segment_without_any_usable_value_stays(spark):
    bare = (None,) * 4 + (5,) + (None,) * 8
    found = segments.segment_directory(spark.createDataFrame([bare], FEED_SCHEMA)).collect()
    assert [(r.source_element_key, r.blockface_name, r.position) for r in found] == [(5, None, None)]


def test_resent_readings_are_charged_once(spark):
    rows = [_row(0, 6, 1, "-122.3 47.6", "2.50"), _row(0, 6, 1, "-122.3 47.6", "2.50"), _row(1, 4, 1, "-122.3 47.6")]
    found = segments.revenue_by_area(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert [(r.vehicle_minutes, r.unpriced_minutes, r.revenue) for r in found] == [(10, 4, 0.25)]


def test_nearest_free_segment_equals_brute_force(spark):
    places = {k: (-122.34 + 0.0011 * (k * 7 % 13), 47.60 + 0.0009 * (k * 5 % 11)) for k in range(1, 41)}
    rows = [_row(0, 6 if k % 3 else 2, k, f"{x:.4f} {y:.4f}") for k, (x, y) in places.items()]

    def distance(a, b):
        (x1, y1), (x2, y2) = [tuple(math.radians(round(v, 4)) for v in places[k]) for k in (a, b)]
        half = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return round(2 * 6371008.8 * math.asin(math.sqrt(half)))

    want = {}
    for k in places:
        if k % 3:
            near = min((distance(k, o), o) for o in places if o % 3 == 0)
            want[k] = near if near[0] <= 90 else (None, None)
    found = segments.nearest_free_parking(spark.createDataFrame(rows, FEED_SCHEMA), 90).collect()
    assert {r.source_element_key: (r.distance_m, r.nearest_key) for r in found} == want
    assert {None} < {d for d, _ in want.values()}
