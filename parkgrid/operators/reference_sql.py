"""Reference SQL for the queries whose result is fully determined.

Written for DuckDB over the Parquet tables registered as views under their
table names (``meter_readings``, ``meter_lines``, ``index_documents``).  The
test-suite runs each statement and compares it with the Spark operator, so
this is a second, independent statement of every rule: parsing, grid
arithmetic, windows and aggregation.  Timestamps are naive UTC.
"""

from __future__ import annotations

# Parsing rules of the feed's text fields, as DuckDB expressions.
_TIME_FORM = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]$'"
_POINT_FORM = r"'POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)'"


def _wall_clock(text: str) -> str:
    # Wall-clock TIMESTAMP of a feed time text, NULL when malformed or nonexistent.
    parts = f"string_split_regex({text}, '[/ :]')"
    hour = f"CAST({parts}[4] AS INT)"
    return f"""CASE WHEN regexp_matches({text}, {_TIME_FORM})
      AND {hour} BETWEEN 1 AND 12
      AND CAST({parts}[5] AS INT) < 60 AND CAST({parts}[6] AS INT) < 60
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
        CAST({parts}[3] AS INT), CAST({parts}[1] AS INT), CAST({parts}[2] AS INT),
        {hour} % 12 + CASE WHEN upper({parts}[7]) = 'PM' THEN 12 ELSE 0 END,
        CAST({parts}[5] AS INT), CAST({parts}[6] AS INT)), '%Y-%m-%d %H:%M:%S') END"""


def _instant(wall: str, zone: str) -> str:
    # Naive-UTC instant of a wall-clock time in zone; NULL inside a DST gap.
    if zone == "UTC":
        return wall
    return f"""CASE WHEN timezone('{zone}', timezone('{zone}', {wall})) = {wall}
      THEN timezone('UTC', timezone('{zone}', {wall})) END"""


def _signed_int(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+$') THEN TRY_CAST({text} AS INTEGER) END"


def _unsigned_int(text: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({text}, '^[0-9]+$') THEN TRY_CAST({text} AS {kind}) END"


def _point_part(text: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({text}, {_POINT_FORM}, {group}), '') AS DOUBLE)"


def _typed_readings(zone: str, extra: str = "") -> str:
    return f"""
SELECT {extra} source_element_key,
  {_instant(_wall_clock('occupancy_date_time'), zone)} AS event_time,
  {_signed_int('paid_occupancy')} AS paid_occupancy,
  {_point_part('location', 3)} AS lat0,
  {_point_part('location', 1)} AS lon0,
  {_unsigned_int('parking_space_count')} AS space_count,
  timezone('UTC', arrival_time) AS arrival_time
FROM meter_readings"""


def clean_readings_sql(zone: str = "UTC", extra: str = "") -> str:
    """Clean readings: rows whose time, paid occupancy and location all parse."""
    return f"""
SELECT {extra} source_element_key, event_time, paid_occupancy,
  lat0 AS latitude, lon0 AS longitude, space_count, arrival_time
FROM ({_typed_readings(zone, extra)}) t
WHERE event_time IS NOT NULL AND paid_occupancy IS NOT NULL
  AND lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180"""


# Grid constants as doubles: north, west, cell height and width, columns.
_N, _W, _H, _CW, _COLS = "47.736636::DOUBLE", "-122.452929::DOUBLE", "0.0010::DOUBLE", "0.0005::DOUBLE", 452


def _cell_id(lat: str = "latitude", lon: str = "longitude", clip: bool = False) -> str:
    col = f"CAST(floor(({lon} - {_W}) / {_CW}) AS BIGINT)"
    if clip:
        col = f"least({col}, {_COLS - 1})"
    return f"(CAST(floor(({_N} - {lat}) / {_H}) AS BIGINT) * {_COLS} + {col})"


def _centre(cell: str = "cell_id") -> tuple[str, str]:
    col = f"({cell} % {_COLS})"
    row = f"(({cell} - {col}) // {_COLS})"
    lat = f"CAST(CAST({_N} - ({row} * {_H} + 0.0005::DOUBLE) AS FLOAT) AS DOUBLE)"
    lon = f"CAST(CAST({_W} + ({col} * {_CW} + 0.00025::DOUBLE) AS FLOAT) AS DOUBLE)"
    return lat, lon


_LAT, _LON = _centre()

CLEAN_READINGS_SQL = clean_readings_sql()

NORMALIZE_EVENT_TIMES_SQL = f"""
SELECT occupancy_date_time, {_wall_clock('occupancy_date_time')} AS event_time
FROM (SELECT DISTINCT occupancy_date_time FROM meter_readings WHERE occupancy_date_time IS NOT NULL)"""

NORMALIZE_PAID_OCCUPANCY_SQL = f"""
SELECT paid_occupancy, {_signed_int('paid_occupancy')} AS paid_int
FROM (SELECT DISTINCT paid_occupancy FROM meter_readings WHERE paid_occupancy IS NOT NULL)"""

EXTRACT_METER_LOCATIONS_SQL = f"""
SELECT location,
  CASE WHEN lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180 THEN lat0 END AS latitude,
  CASE WHEN lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180 THEN lon0 END AS longitude
FROM (SELECT location, {_point_part('location', 3)} AS lat0, {_point_part('location', 1)} AS lon0
      FROM (SELECT DISTINCT location FROM meter_readings WHERE location IS NOT NULL))"""

DEDUPE_READINGS_SQL = """
SELECT occupancy_date_time, paid_occupancy, blockface_name, side_of_street, source_element_key,
  parking_time_limit_category, parking_space_count, paid_parking_area, paid_parking_sub_area,
  paid_parking_rate, parking_category, location,
  timezone('UTC', min(arrival_time)) AS arrival_time, count(*) AS copies_seen
FROM meter_readings
GROUP BY ALL"""

SEGMENT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT source_element_key, count(*) AS rows,
    count(DISTINCT row(blockface_name)) AS names,
    count(DISTINCT row(side_of_street)) AS sides,
    count(DISTINCT row(parking_space_count)) AS space_counts,
    count(DISTINCT row(location)) AS locations
  FROM meter_readings GROUP BY source_element_key)
WHERE names > 1 OR sides > 1 OR space_counts > 1 OR locations > 1"""

OCCUPANCY_OVER_CAPACITY_SQL = f"""
SELECT source_element_key, event_time, paid_occupancy, space_count,
  paid_occupancy - space_count AS excess
FROM ({CLEAN_READINGS_SQL})
WHERE space_count IS NOT NULL AND paid_occupancy > space_count"""

FILTER_BOUNDING_BOX_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL})
WHERE latitude BETWEEN 47.497270::DOUBLE AND 47.736636::DOUBLE
  AND longitude BETWEEN -122.452929::DOUBLE AND -122.226870::DOUBLE"""

ASSIGN_GRID_CELLS_SQL = f"""
SELECT source_element_key, event_time, paid_occupancy, latitude, longitude, {_cell_id()} AS cell_id
FROM ({CLEAN_READINGS_SQL})"""

LOCATE_CELL_CENTRES_SQL = f"""
SELECT cell_id, {_LAT} AS latitude, {_LON} AS longitude
FROM (SELECT DISTINCT cell_id FROM ({ASSIGN_GRID_CELLS_SQL}))"""

SLIDING_WINDOWS_SQL = f"""
SELECT source_element_key, event_time, paid_occupancy,
  make_timestamp((epoch_ms(event_time) // 300000 + k - 3) * 300000 * 1000) AS window_start,
  make_timestamp((epoch_ms(event_time) // 300000 + k) * 300000 * 1000) AS window_end
FROM ({CLEAN_READINGS_SQL}), (SELECT unnest([1, 2, 3]) AS k)"""


def _cell_windows(measure: str, name: str, source: str = CLEAN_READINGS_SQL, clip: bool = False) -> str:
    return f"""
SELECT cell_id, window_end_ms, {_LAT} AS latitude, {_LON} AS longitude, {name}
FROM (
  SELECT {_cell_id(clip=clip)} AS cell_id,
    (epoch_ms(event_time) // 300000 + k) * 300000 AS window_end_ms,
    {measure} AS {name}
  FROM ({source}), (SELECT unnest([1, 2, 3]) AS k)
  GROUP BY ALL)"""


CELL_ACTIVITY_SQL = _cell_windows("count(*)", "reading_count")
CELL_PAID_OCCUPANCY_SQL = _cell_windows("CAST(sum(paid_occupancy) AS BIGINT)", "paid_sum")
CLIPPED_CELL_ACTIVITY_SQL = _cell_windows("count(*)", "reading_count", FILTER_BOUNDING_BOX_SQL, clip=True)

BUSIEST_WINDOW_PER_CELL_SQL = f"""
SELECT cell_id, window_end_ms, latitude, longitude, reading_count, windows_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY reading_count DESC, window_end_ms) AS rn,
    count(*) OVER (PARTITION BY cell_id) AS windows_seen
  FROM ({CELL_ACTIVITY_SQL}))
WHERE rn = 1"""

CELL_ACTIVITY_CHANGE_SQL = f"""
SELECT cell_id, window_end_ms, reading_count,
  lag(window_end_ms) OVER w AS prev_window_end_ms,
  lag(reading_count) OVER w AS prev_count,
  reading_count - lag(reading_count) OVER w AS change
FROM ({CELL_ACTIVITY_SQL})
WINDOW w AS (PARTITION BY cell_id ORDER BY window_end_ms)"""


def _hour_start(ts: str = "event_time") -> str:
    return f"epoch_ms(date_trunc('hour', {ts}))"


def hourly_mean_occupancy_sql(zone: str = "UTC") -> str:
    if zone == "UTC":
        label = _hour_start()
    else:
        # The local hour's start, back to an instant (earlier one on a repeat).
        label = f"epoch_ms(timezone('{zone}', date_trunc('hour', timezone('{zone}', event_time::TIMESTAMPTZ))))"
    return f"""
SELECT {label} AS hour_start_ms,
  CAST(CAST(sum(paid_occupancy) AS DOUBLE) / count(*) AS FLOAT) AS mean_paid_occupancy
FROM ({clean_readings_sql(zone)})
GROUP BY 1"""


HOURLY_MEAN_OCCUPANCY_SQL = hourly_mean_occupancy_sql()
HOURLY_MEAN_OCCUPANCY_LOCAL_SQL = hourly_mean_occupancy_sql("America/Los_Angeles")

HOURLY_OCCUPANCY_RATIO_SQL = f"""
SELECT {_hour_start()} AS hour_start_ms,
  CAST(sum(paid_occupancy) FILTER (WHERE space_count > 0) AS DOUBLE)
    / CAST(sum(space_count) FILTER (WHERE space_count > 0) AS DOUBLE) AS occupancy_ratio
FROM ({CLEAN_READINGS_SQL})
GROUP BY 1"""

AREA_HOURLY_OCCUPANCY_RATIO_SQL = f"""
SELECT paid_parking_area, {_hour_start()} AS hour_start_ms, count(*) AS readings,
  CAST(sum(paid_occupancy) FILTER (WHERE space_count > 0) AS DOUBLE)
    / CAST(sum(space_count) FILTER (WHERE space_count > 0) AS DOUBLE) AS occupancy_ratio
FROM ({clean_readings_sql(extra='paid_parking_area,')})
GROUP BY 1, 2"""

OCCUPANCY_BY_HOUR_OF_DAY_SQL = f"""
SELECT event_time, CAST(hour(event_time) AS INT) AS hour_of_day, paid_occupancy
FROM ({CLEAN_READINGS_SQL})"""

PEAK_HOUR_PER_DAY_SQL = f"""
SELECT local_day, hour_start_ms AS peak_hour_start_ms, mean_paid_occupancy, hours_seen FROM (
  SELECT CAST(make_timestamp(hour_start_ms * 1000) AS DATE) AS local_day, hour_start_ms, mean_paid_occupancy,
    row_number() OVER (PARTITION BY CAST(make_timestamp(hour_start_ms * 1000) AS DATE)
                       ORDER BY mean_paid_occupancy DESC, hour_start_ms) AS rn,
    CAST(count(*) OVER (PARTITION BY CAST(make_timestamp(hour_start_ms * 1000) AS DATE)) AS INT) AS hours_seen
  FROM ({HOURLY_MEAN_OCCUPANCY_SQL}))
WHERE rn = 1"""

ROLLING_THREE_HOUR_OCCUPANCY_SQL = f"""
SELECT h.hour_start_ms, count(*) AS rolling_readings, avg(r.paid_occupancy::DOUBLE) AS rolling_mean
FROM (SELECT DISTINCT {_hour_start()} AS hour_start_ms FROM ({CLEAN_READINGS_SQL})) h
JOIN ({CLEAN_READINGS_SQL}) r
  ON epoch_ms(r.event_time) >= h.hour_start_ms - 7200000 AND epoch_ms(r.event_time) < h.hour_start_ms + 3600000
GROUP BY h.hour_start_ms"""

SEGMENT_DAILY_OCCUPANCY_RATIO_SQL = f"""
SELECT source_element_key, CAST(event_time AS DATE) AS local_day, count(*) AS readings,
  CAST(sum(paid_occupancy) AS BIGINT) AS paid_sum,
  CAST(sum(paid_occupancy) FILTER (WHERE space_count > 0) AS DOUBLE)
    / CAST(sum(space_count) FILTER (WHERE space_count > 0) AS DOUBLE) AS occupancy_ratio
FROM ({CLEAN_READINGS_SQL})
GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT CAST(isodow(event_time) AS INT) AS weekday, CAST(hour(event_time) AS INT) AS hour_of_day,
  count(*) AS readings, CAST(count(DISTINCT CAST(event_time AS DATE)) AS INT) AS days_seen,
  avg(paid_occupancy::DOUBLE) AS mean_paid_occupancy
FROM ({CLEAN_READINGS_SQL})
GROUP BY 1, 2"""

ACTIVITY_ROLLUP_BY_AREA_SQL = f"""
SELECT CAST(2 - grouping(paid_parking_area, paid_parking_sub_area) + grouping(paid_parking_area) AS INT) AS level,
  paid_parking_area, paid_parking_sub_area, count(*) AS readings, CAST(sum(paid_occupancy) AS BIGINT) AS paid_sum
FROM ({clean_readings_sql(extra='paid_parking_area, paid_parking_sub_area,')})
GROUP BY ROLLUP (paid_parking_area, paid_parking_sub_area)"""

CELL_DAILY_ACTIVITY_SQL = f"""
SELECT cell_id, local_day, {_LAT} AS latitude, {_LON} AS longitude, readings, paid_sum, segments FROM (
  SELECT {_cell_id()} AS cell_id, CAST(event_time AS DATE) AS local_day, count(*) AS readings,
    CAST(sum(paid_occupancy) AS BIGINT) AS paid_sum, count(DISTINCT source_element_key) AS segments
  FROM ({CLEAN_READINGS_SQL}) GROUP BY 1, 2)"""

DISTINCT_SEGMENTS_PER_CELL_SQL = f"""
SELECT cell_id, {_LAT} AS latitude, {_LON} AS longitude, segments, readings FROM (
  SELECT {_cell_id()} AS cell_id, count(DISTINCT source_element_key) AS segments, count(*) AS readings
  FROM ({CLEAN_READINGS_SQL}) GROUP BY 1)"""

METERS_OUTSIDE_BOX_SQL = f"""
SELECT * FROM (
  SELECT source_element_key,
    count(*) FILTER (WHERE outside) AS outside_readings, count(*) AS total_readings,
    min(latitude) FILTER (WHERE outside) AS min_latitude, max(latitude) FILTER (WHERE outside) AS max_latitude,
    min(longitude) FILTER (WHERE outside) AS min_longitude, max(longitude) FILTER (WHERE outside) AS max_longitude
  FROM (SELECT *, NOT (latitude BETWEEN 47.497270::DOUBLE AND 47.736636::DOUBLE
                       AND longitude BETWEEN -122.452929::DOUBLE AND -122.226870::DOUBLE) AS outside
        FROM ({CLEAN_READINGS_SQL}))
  GROUP BY source_element_key)
WHERE outside_readings > 0"""


def _popular(total: str, key: str = "cell", k: int = 10) -> str:
    if key == "cell":
        return f"""
SELECT CAST(rank AS INT) AS rank, cell_id, {_LAT} AS latitude, {_LON} AS longitude, total FROM (
  SELECT cell_id, total, row_number() OVER (ORDER BY total DESC, cell_id) AS rank
  FROM (SELECT {_cell_id()} AS cell_id, {total} AS total FROM ({CLEAN_READINGS_SQL}) GROUP BY 1))
WHERE rank <= {k}"""
    return f"""
SELECT CAST(rank AS INT) AS rank, source_element_key, reading_count, paid_sum FROM (
  SELECT *, row_number() OVER (ORDER BY paid_sum DESC, source_element_key) AS rank
  FROM (SELECT source_element_key, count(*) AS reading_count, CAST(sum(paid_occupancy) AS BIGINT) AS paid_sum
        FROM ({CLEAN_READINGS_SQL}) GROUP BY 1))
WHERE rank <= {k}"""


POPULAR_CELLS_SQL = _popular("CAST(sum(paid_occupancy) AS BIGINT)")
POPULAR_CELLS_BY_READINGS_SQL = _popular("count(*)")
POPULAR_BLOCKFACES_SQL = _popular("", key="segment")

METER_ACTIVITY_SESSIONS_SQL = f"""
SELECT source_element_key, min(event_time) AS session_start,
  max(event_time) + INTERVAL 15 MINUTE AS session_end,
  count(*) AS reading_count, CAST(sum(paid_occupancy) AS BIGINT) AS paid_sum
FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY source_element_key ORDER BY event_time
                                   RANGE UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY source_element_key ORDER BY event_time) IS NULL
                        OR event_time >= lag(event_time) OVER (PARTITION BY source_element_key ORDER BY event_time)
                                        + INTERVAL 15 MINUTE
                       THEN 1 ELSE 0 END AS new_session
        FROM ({CLEAN_READINGS_SQL})))
GROUP BY source_element_key, session_no"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT local_day, count(*) AS readings,
  count(*) FILTER (WHERE latency > 600) AS late_readings,
  max(latency) AS max_latency_seconds,
  CAST(quantile_disc(latency, 0.5) AS BIGINT) AS median_latency_seconds
FROM (
  SELECT CAST(timezone('America/Los_Angeles', event_time::TIMESTAMPTZ) AS DATE) AS local_day,
    CAST(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS latency
  FROM ({clean_readings_sql('America/Los_Angeles')}))
GROUP BY local_day"""

# Raw feed lines, split on every comma.
_FIELDS = "string_split(value, ',')"
_LINE_REASON = f"""CASE
    WHEN value = 'OccupancyDateTime,PaidOccupancy,BlockfaceName,SideOfStreet,SourceElementKey,ParkingTimeLimitCategory,ParkingSpaceCount,PaidParkingArea,PaidParkingSubArea,PaidParkingRate,ParkingCategory,Location' THEN 'header'
    WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
    WHEN len({_FIELDS}) < 12 THEN 'too_few_fields'
    WHEN {_wall_clock(f'{_FIELDS}[1]')} IS NULL THEN 'bad_time'
    WHEN {_signed_int(f'{_FIELDS}[2]')} IS NULL THEN 'bad_occupancy'
    WHEN NOT coalesce({_point_part(f'{_FIELDS}[12]', 3)} BETWEEN -90 AND 90
                  AND {_point_part(f'{_FIELDS}[12]', 1)} BETWEEN -180 AND 180, false) THEN 'bad_location'
  END"""

PROJECT_METER_FIELDS_SQL = f"""
SELECT file_name, line_number, {_FIELDS}[1] AS time_text, {_FIELDS}[2] AS paid_text,
  {_FIELDS}[7] AS space_text, {_FIELDS}[12] AS location_text
FROM meter_lines WHERE len({_FIELDS}) >= 12"""

FEED_QUALITY_REPORT_SQL = f"""
SELECT file_name, coalesce({_LINE_REASON}, 'ok') AS reason, count(*) AS line_count
FROM meter_lines GROUP BY 1, 2"""

QUARANTINE_METER_LINES_SQL = f"""
SELECT * FROM (SELECT file_name, line_number, value, {_LINE_REASON} AS reason FROM meter_lines)
WHERE reason IS NOT NULL"""

INGEST_METER_FILES_SQL = f"""
SELECT file_name, line_number,
  {_unsigned_int(f'{_FIELDS}[5]', 'BIGINT')} AS source_element_key,
  {_wall_clock(f'{_FIELDS}[1]')} AS event_time,
  {_signed_int(f'{_FIELDS}[2]')} AS paid_occupancy,
  {_point_part(f'{_FIELDS}[12]', 3)} AS latitude,
  {_point_part(f'{_FIELDS}[12]', 1)} AS longitude,
  {_unsigned_int(f'{_FIELDS}[7]')} AS space_count
FROM meter_lines WHERE {_LINE_REASON} IS NULL"""

_VALID_JSON_OBJECT = "CASE WHEN json_valid(source) THEN json_type(source::JSON) = 'OBJECT' ELSE false END"

INDEX_CURRENT_STATE_SQL = f"""
SELECT entry_id, index_name, doc_id, timezone('UTC', indexed_at) AS indexed_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY indexed_at DESC, entry_id DESC) AS rn
  FROM index_documents WHERE {_VALID_JSON_OBJECT} AND doc_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT entry_id, index_name, doc_id, timezone('UTC', indexed_at) AS indexed_at, source
FROM index_documents WHERE {_VALID_JSON_OBJECT} AND doc_id IS NULL"""

# Query name -> reference statement, for the queries stated above.
REFERENCE_SQL = {
    "clean_readings": CLEAN_READINGS_SQL,
    "normalize_event_times": NORMALIZE_EVENT_TIMES_SQL,
    "normalize_paid_occupancy": NORMALIZE_PAID_OCCUPANCY_SQL,
    "extract_meter_locations": EXTRACT_METER_LOCATIONS_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "segment_attribute_conflicts": SEGMENT_ATTRIBUTE_CONFLICTS_SQL,
    "occupancy_over_capacity": OCCUPANCY_OVER_CAPACITY_SQL,
    "filter_bounding_box": FILTER_BOUNDING_BOX_SQL,
    "assign_grid_cells": ASSIGN_GRID_CELLS_SQL,
    "locate_cell_centres": LOCATE_CELL_CENTRES_SQL,
    "sliding_windows": SLIDING_WINDOWS_SQL,
    "cell_activity": CELL_ACTIVITY_SQL,
    "cell_paid_occupancy": CELL_PAID_OCCUPANCY_SQL,
    "clipped_cell_activity": CLIPPED_CELL_ACTIVITY_SQL,
    "busiest_window_per_cell": BUSIEST_WINDOW_PER_CELL_SQL,
    "cell_activity_change": CELL_ACTIVITY_CHANGE_SQL,
    "cell_daily_activity": CELL_DAILY_ACTIVITY_SQL,
    "distinct_segments_per_cell": DISTINCT_SEGMENTS_PER_CELL_SQL,
    "meters_outside_box": METERS_OUTSIDE_BOX_SQL,
    "popular_cells": POPULAR_CELLS_SQL,
    "popular_cells_by_readings": POPULAR_CELLS_BY_READINGS_SQL,
    "popular_blockfaces": POPULAR_BLOCKFACES_SQL,
    "meter_activity_sessions": METER_ACTIVITY_SESSIONS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
}
