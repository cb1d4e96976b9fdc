"""Made-up meter feed rows for the tests, in the feed table's layout."""

from __future__ import annotations

import datetime as dt

FEED_SCHEMA = (
    "occupancy_date_time string, paid_occupancy string, blockface_name string, "
    "side_of_street string, source_element_key bigint, parking_time_limit_category int, "
    "parking_space_count string, paid_parking_area string, paid_parking_sub_area string, "
    "paid_parking_rate decimal(6,2), parking_category string, location string, "
    "arrival_time timestamp"
)

ARRIVAL = dt.datetime(2019, 11, 6, 0, 0, 0)


def feed_row(time, paid, location, key=1001, spaces="6", area="Core", sub_area="Retail", name="A ST"):
    return (time, paid, name, "NE", key, 120, spaces, area, sub_area, None, "Paid Parking", location, ARRIVAL)


# Six invented readings: two meters in one cell, zero occupancy, a reading on
# a window boundary, noon, midnight and windows that cross into the next day.
GOLDEN = [
    feed_row("11/04/2019 08:00:00 AM", "3", "POINT (-122.3402 47.6093)", 1001, "6"),
    feed_row("11/04/2019 08:04:00 AM", "0", "POINT (-122.3401 47.6094)", 1002, "4"),
    feed_row("11/04/2019 08:05:00 AM", "7", "POINT (-122.3208 47.6150)", 2001, "10", "Hill", None),
    feed_row("11/04/2019 12:00:00 PM", "6", "POINT (-122.3402 47.6093)", 1001, "6"),
    feed_row("11/04/2019 11:59:00 PM", "1", "POINT (-122.3208 47.6150)", 2001, "10", "Hill", None),
    feed_row("11/05/2019 12:00:00 AM", "2", "POINT (-122.3208 47.6150)", 2001, "10", "Hill", None),
]
