import json

import pytest

from parkgrid.operators import activity, cleaning, ranking
from tests.feed_rows import FEED_SCHEMA, GOLDEN


@pytest.fixture(scope="module")
def readings(spark):
    return cleaning.clean_readings(spark.createDataFrame(GOLDEN, FEED_SCHEMA)).cache()


CELL_WINDOWS = [
    (54956, 1572855000000, 1, 7),
    (54956, 1572855300000, 1, 7),
    (54956, 1572855600000, 1, 7),
    (54956, 1572912000000, 1, 1),
    (54956, 1572912300000, 2, 3),
    (54956, 1572912600000, 2, 3),
    (54956, 1572912900000, 1, 2),
    (57629, 1572854700000, 2, 3),
    (57629, 1572855000000, 2, 3),
    (57629, 1572855300000, 2, 3),
    (57629, 1572869100000, 1, 6),
    (57629, 1572869400000, 1, 6),
    (57629, 1572869700000, 1, 6),
]


def test_cell_activity_and_paid_sum(readings):
    counts = {(r.cell_id, r.window_end_ms): r.reading_count for r in activity.cell_activity(readings).collect()}
    sums = {(r.cell_id, r.window_end_ms): r.paid_sum for r in activity.cell_paid_occupancy(readings).collect()}
    assert counts == {(c, w): n for c, w, n, _ in CELL_WINDOWS}
    assert sums == {(c, w): s for c, w, _, s in CELL_WINDOWS}


def test_popular_cells_by_paid_sum_and_by_readings(readings):
    by_paid = [(r["rank"], r.cell_id, r.total) for r in ranking.popular_cells(readings).collect()]
    by_count = [(r["rank"], r.cell_id, r.total) for r in ranking.popular_cells(readings, measure="readings").collect()]
    assert sorted(by_paid) == [(1, 54956, 10), (2, 57629, 9)]
    assert sorted(by_count) == [(1, 54956, 3), (2, 57629, 3)]  # tie: lower id first
