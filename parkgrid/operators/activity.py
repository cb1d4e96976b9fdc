"""Activity per grid cell: sliding-window counts and sums, daily roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.functions.timeparts import local_day
from parkgrid.operators.spatial import assign_grid_cells, with_cell_centre
from parkgrid.operators.windows import window_ends, window_stretch
from parkgrid.settings import CITY_GRID, WINDOW_SIZE, WINDOW_SLIDE, Grid

CELL_WINDOW_COLUMNS = ["cell_id", "window_end_ms", "latitude", "longitude"]


def _per_cell_window(
    readings: DataFrame,
    measure: F.Column,
    name: str,
    grid: Grid,
    clip: bool,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    by: tuple[str, ...] = (),
) -> DataFrame:
    # Every window holds a short stretch of time whole or not at all, so readings are
    # added up per stretch first.  Only these sums, of which even a hot cell has few, are
    # brought together by cell and expand into the windows there.
    stretch, length, step = window_stretch("event_time", size, slide)
    sums = assign_grid_cells(readings, grid, clip).groupBy(*by, "cell_id", stretch.alias("start_ms")).agg(measure.alias(name))
    grouped = (
        sums.repartition(*by, "cell_id")
        .select(*by, "cell_id", F.explode(window_ends("start_ms", length, step)).alias("window_end_ms"), name)
        .groupBy(*by, "cell_id", "window_end_ms")
        .agg(F.sum(name).alias(name))
    )
    return with_cell_centre(grouped, grid).select(*by, *CELL_WINDOW_COLUMNS, name)


def cell_activity(
    readings: DataFrame,
    grid: Grid = CITY_GRID,
    clip: bool = False,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Readings per grid cell and 15-minute window sliding by 5 minutes.

    Labelled by the window's exclusive end in epoch milliseconds and placed
    at the cell centre.  A reading with no paid vehicles still counts 1.  With
    ``clip`` the caller should pass only in-box readings; the eastern sliver
    then keeps its own row's last column.
    """
    return _per_cell_window(readings, F.count(F.lit(1)), "reading_count", grid, clip, size, slide)


def cell_activity_by_area(readings: DataFrame, grid: Grid = CITY_GRID, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Cell activity split by the readings' own ``paid_parking_area``; a missing area is one of its own."""
    return _per_cell_window(readings, F.count(F.lit(1)), "reading_count", grid, False, size, slide, ("paid_parking_area",))


def cell_paid_occupancy(
    readings: DataFrame, grid: Grid = CITY_GRID, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Paid vehicles summed per grid cell and sliding window (vehicle-minutes)."""
    return _per_cell_window(
        readings, F.sum(F.col("paid_occupancy").cast("bigint")), "paid_sum", grid, False, size, slide
    )


def busiest_window_per_cell(activity: DataFrame) -> DataFrame:
    """Each cell's window with the most readings, ties to the earliest window.

    A plain aggregation (max over a struct) rather than a ranking window, so a
    cell with very many windows is reduced map-side.
    """
    best = activity.groupBy("cell_id").agg(
        F.max(F.struct(F.col("reading_count"), (-F.col("window_end_ms")).alias("neg_end"))).alias(
            "best"
        ),
        F.count(F.lit(1)).alias("windows_seen"),
        F.first("latitude").alias("latitude"),
        F.first("longitude").alias("longitude"),
    )
    return best.select(
        "cell_id",
        (-F.col("best.neg_end")).alias("window_end_ms"),
        "latitude",
        "longitude",
        F.col("best.reading_count").alias("reading_count"),
        "windows_seen",
    )


def cell_activity_change(activity: DataFrame) -> DataFrame:
    """Each cell window's change in readings against the cell's previous window row.

    The window function partitions by cell; a cell holds at most one row per
    5 minutes of the span, so a partition never grows with the reading volume.
    """
    previous = Window.partitionBy("cell_id").orderBy("window_end_ms")
    return activity.select(
        "cell_id",
        "window_end_ms",
        "reading_count",
        F.lag("window_end_ms").over(previous).alias("prev_window_end_ms"),
        F.lag("reading_count").over(previous).alias("prev_count"),
    ).withColumn("change", F.col("reading_count") - F.col("prev_count"))


def cell_daily_activity(readings: DataFrame, zone: str = "UTC", grid: Grid = CITY_GRID) -> DataFrame:
    """Readings, paid vehicles and distinct segments per cell and local day."""
    daily = (
        assign_grid_cells(readings, grid)
        .withColumn("local_day", local_day(F.col("event_time"), zone))
        .groupBy("cell_id", "local_day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(F.col("paid_occupancy").cast("bigint")).alias("paid_sum"),
            F.count_distinct("source_element_key").alias("segments"),
        )
    )
    return with_cell_centre(daily, grid).select(
        "cell_id", "local_day", "latitude", "longitude", "readings", "paid_sum", "segments"
    )


def approx_segments_per_cell_day(
    readings: DataFrame, zone: str = "UTC", grid: Grid = CITY_GRID, rsd: float = 0.02
) -> DataFrame:
    """Estimated distinct segments per cell and local day from a HyperLogLog++ sketch.

    The sketch keeps a small fixed state per group whatever the number of
    segments, so the aggregation never holds a set of keys.
    """
    return (
        assign_grid_cells(readings, grid)
        .withColumn("local_day", local_day(F.col("event_time"), zone))
        .groupBy("cell_id", "local_day")
        .agg(
            F.approx_count_distinct("source_element_key", rsd).alias("approx_segments"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
