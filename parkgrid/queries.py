"""Runnable queries: each reads the tables it needs from a folder and returns a DataFrame.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
the feed's Parquet tables (``meter_readings.parquet``, ``meter_lines.parquet``,
``index_documents.parquet``).  They are the library's command-line surface
and what a scheduler calls; the operators they compose live in
``parkgrid.operators`` and ``parkgrid.plans``.

Jobs that write (landing, backfill, the whole batch job) write below the
session's shared checkpoint folder, in a fresh subfolder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.operators import (
    activity,
    adaptive_cells,
    cleaning,
    faults,
    peaks,
    ranking,
    segments,
    sessions,
    spatial,
    terms,
    windows,
)
from parkgrid.plans import area_summaries
from parkgrid.settings import METER_ZONE, checkpoint_root
from parkgrid.sources.meter_feed import read_table, sample_rows


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, f"{tables}/meter_readings.parquet")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, f"{tables}/meter_lines.parquet")


def _log(spark: SparkSession, tables: str) -> DataFrame:
    # A body that repeats a key is still one JSON object; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, f"{tables}/index_documents.parquet")


def _readings(spark: SparkSession, tables: str, zone: str = "UTC", keep=(), columns=cleaning.READING_COLUMNS) -> DataFrame:
    return cleaning.clean_readings(_raw(spark, tables), zone, keep, columns)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/parkgrid/{job}/{uuid.uuid4().hex}"


# -- cleaning and parsing -------------------------------------------------

def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings whose time, paid vehicles and location all parse."""
    return _readings(spark, tables)


def normalize_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct time text with the instant it reads as (NULL if it does not parse)."""
    return cleaning.event_time_lookup(_raw(spark, tables))


def normalize_paid_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct paid-occupancy text with its 32-bit integer value."""
    return cleaning.paid_occupancy_lookup(_raw(spark, tables))


def extract_meter_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct location text with the latitude and longitude it reads as."""
    return cleaning.location_lookup(_raw(spark, tables))


def dedupe_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct reading, with its first arrival and number of copies."""
    return cleaning.dedupe_readings(_raw(spark, tables))


def occupancy_over_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """Readings reporting more paid vehicles than the segment has paid spaces."""
    return cleaning.occupancy_over_capacity(_readings(spark, tables))


def segment_attribute_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Segments whose descriptive attributes disagree between rows."""
    return cleaning.segment_attribute_conflicts(_raw(spark, tables))


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Feed latency per local (Pacific) day: counts, late readings, worst and median."""
    return sessions.late_arrival_report(_readings(spark, tables, METER_ZONE, columns=["event_time", "arrival_time"]), METER_ZONE)


# -- raw feed lines ---------------------------------------------------------


# -- grid and windows -------------------------------------------------------

def filter_bounding_box(spark: SparkSession, tables: str) -> DataFrame:
    """Clean readings inside the city box."""
    return spatial.filter_bounding_box(_readings(spark, tables))


def assign_grid_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Clean readings with their grid cell."""
    return spatial.assign_grid_cells(_readings(spark, tables)).select(
        "source_element_key", "event_time", "paid_occupancy", "latitude", "longitude", "cell_id"
    )


def locate_cell_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Each occupied cell with its rounded centre."""
    return spatial.locate_cell_centres(spatial.assign_grid_cells(_readings(spark, tables, columns=["latitude", "longitude"])))


def meters_outside_box(spark: SparkSession, tables: str) -> DataFrame:
    """Segments with readings outside the city box, and where those lie."""
    return spatial.meters_outside_box(_readings(spark, tables))


def distinct_segments_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct segments and readings per grid cell."""
    return spatial.distinct_segments_per_cell(_readings(spark, tables, columns=["source_element_key", "latitude", "longitude"]))


def cell_neighbourhood_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Each active cell's readings summed over its 3x3 neighbourhood."""
    return spatial.cell_neighbourhood_activity(_readings(spark, tables, columns=["latitude", "longitude"]))


def hotspot_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Busy cells joined into clusters of adjacent cells."""
    return spatial.hotspot_clusters(spark, _readings(spark, tables, columns=["latitude", "longitude"]))


def sliding_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each clean reading in each of its 15-minute sliding windows."""
    return windows.sliding_windows(_readings(spark, tables))


def calendar_day_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each clean reading with its local calendar day window."""
    return windows.calendar_day_windows(_readings(spark, tables))


# -- cell activity ----------------------------------------------------------

def cell_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per grid cell and 15-minute sliding window, at the cell centre."""
    return activity.cell_activity(_readings(spark, tables, columns=["event_time", "latitude", "longitude"]))


def clipped_cell_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Cell activity over in-box readings, the eastern edge kept in its row."""
    return activity.cell_activity(spatial.filter_bounding_box(_readings(spark, tables, columns=["event_time", "latitude", "longitude"])), clip=True)


def cell_activity_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Cell activity split by paid-parking area, to compare neighbourhoods on one map."""
    return activity.cell_activity_by_area(_readings(spark, tables, keep=["paid_parking_area"], columns=["event_time", "latitude", "longitude"]))


def cell_paid_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Paid vehicles per grid cell and sliding window."""
    return activity.cell_paid_occupancy(_readings(spark, tables, columns=["event_time", "paid_occupancy", "latitude", "longitude"]))


def busiest_window_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Each cell's sliding window with the most readings."""
    return activity.busiest_window_per_cell(activity.cell_activity(_readings(spark, tables, columns=["event_time", "latitude", "longitude"])))


def cell_activity_change(spark: SparkSession, tables: str) -> DataFrame:
    """Each cell window's change in readings against the cell's previous window."""
    return activity.cell_activity_change(activity.cell_activity(_readings(spark, tables, columns=["event_time", "latitude", "longitude"])))


def cell_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, paid vehicles and distinct segments per cell and local day."""
    return activity.cell_daily_activity(_readings(spark, tables))


def approx_segments_per_cell_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct segments per cell and local day (HyperLogLog++)."""
    return activity.approx_segments_per_cell_day(_readings(spark, tables))


# -- occupancy over time ----------------------------------------------------


def meter_activity_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each segment's activity sessions split by 15-minute gaps."""
    return sessions.meter_activity_sessions(_readings(spark, tables))


# -- street segments ----------------------------------------------------------

def segment_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Each street segment with its settled name, area, capacity, price and position."""
    return segments.segment_directory(_raw(spark, tables)).select(
        "source_element_key", "blockface_name", "side_of_street", "paid_parking_area", "paid_parking_sub_area",
        "parking_category", "parking_time_limit_category", "paid_parking_rate", "space_count", "position.latitude", "position.longitude",
    )


def parking_revenue_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated parking revenue per area and day."""
    return segments.revenue_by_area(_raw(spark, tables))


def nearest_free_parking(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest segment with free spaces for each hour in which one is full."""
    return segments.nearest_free_parking(_raw(spark, tables))


# -- rankings and samples ---------------------------------------------------

def popular_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Top cells by paid vehicles."""
    return ranking.popular_cells(_readings(spark, tables, columns=["paid_occupancy", "latitude", "longitude"]), measure="paid")


def popular_cells_by_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Top cells by readings."""
    return ranking.popular_cells(_readings(spark, tables, columns=["latitude", "longitude"]), measure="readings")


def popular_blockfaces(spark: SparkSession, tables: str) -> DataFrame:
    """Top street segments by paid vehicles."""
    return ranking.popular_blockfaces(_readings(spark, tables, columns=["source_element_key", "paid_occupancy"]))


def approx_popular_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Top cells by paid vehicles from a bounded-memory sketch."""
    return ranking.approx_popular_cells(_readings(spark, tables, columns=["paid_occupancy", "latitude", "longitude"]))


def sample_readings_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """A repeatable 1% sample of clean readings: every area has the same expected share."""
    sampled = sample_rows(_raw(spark, tables), 0.01)
    return cleaning.clean_readings(sampled, keep=["paid_parking_area"]).select(
        "paid_parking_area", "source_element_key", "event_time", "paid_occupancy", "latitude", "longitude", "space_count"
    )


# -- documents, export and the index log ------------------------------------


# -- segments and areas through time -----------------------------------------

def segment_terms_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each segment's capacity and rate through time, with how full it was under each."""
    return terms.segment_terms_history(_readings(spark, tables, keep=["paid_parking_rate"]))


def meter_fault_report(spark: SparkSession, tables: str) -> DataFrame:
    """Meters that fell silent or got stuck on one value, judged by what is usual for them."""
    path = f"{run_folder(spark, 'meter_fault_report')}/readings"
    _readings(spark, tables, columns=["source_element_key", "event_time", "paid_occupancy"]).write.parquet(path)
    return faults.meter_fault_report(spark.read.parquet(path))


def peak_full_segments_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """When each area had the most street segments full at the same moment, and how many."""
    readings = _readings(spark, tables, columns=["source_element_key", "event_time", "paid_occupancy", "space_count"])
    return peaks.peak_full_segments(readings, segments.segment_directory(_raw(spark, tables)))


def adaptive_map_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Map cells that are small where readings are dense and large elsewhere."""
    return adaptive_cells.adaptive_map_cells(_readings(spark, tables, columns=["latitude", "longitude"]))


def area_summary_for_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, segments and typical occupancy per area, answered from stored daily summaries."""
    path = f"{run_folder(spark, 'area_summary_for_dates')}/summaries"
    readings = _readings(spark, tables, keep=["paid_parking_area"], columns=["source_element_key", "event_time", "paid_occupancy"])
    area_summaries.write_daily_summaries(readings, path)
    return area_summaries.area_summary_for_dates(spark, path)


# -- models -----------------------------------------------------------------
