"""Grid operators: bounding box, cell assignment, centres and neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.functions.grid import cell_centre, cell_id, grid_row_col, inside_box
from parkgrid.llm.components import connected_components
from parkgrid.llm.tables import stored
from parkgrid.settings import CITY_GRID, Grid


def filter_bounding_box(readings: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Readings inside the city box, all four edges included."""
    return readings.where(inside_box(F.col("latitude"), F.col("longitude"), grid))


def assign_grid_cells(readings: DataFrame, grid: Grid = CITY_GRID, clip: bool = False) -> DataFrame:
    """Adds ``cell_id``, the reading's grid cell (see ``functions.grid.cell_id``)."""
    return readings.withColumn("cell_id", cell_id(F.col("latitude"), F.col("longitude"), grid, clip))


def with_cell_centre(df: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Adds the centre ``latitude`` and ``longitude`` of each row's ``cell_id``.

    Call it after aggregating, so centres are computed once per cell row
    rather than once per reading.
    """
    lat, lon = cell_centre(F.col("cell_id"), grid)
    return df.withColumn("latitude", lat).withColumn("longitude", lon)


def locate_cell_centres(cells: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """One row per distinct ``cell_id`` with its rounded centre."""
    return with_cell_centre(cells.select("cell_id").distinct(), grid).select(
        "cell_id", "latitude", "longitude"
    )


def meters_outside_box(readings: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Segments with clean readings outside the box, and the span of those readings."""
    outside = ~inside_box(F.col("latitude"), F.col("longitude"), grid)

    def when_outside(column: str) -> F.Column:
        return F.when(outside, F.col(column))

    per_segment = readings.groupBy("source_element_key").agg(
        F.count(F.when(outside, F.lit(1))).alias("outside_readings"),
        F.count(F.lit(1)).alias("total_readings"),
        F.min(when_outside("latitude")).alias("min_latitude"),
        F.max(when_outside("latitude")).alias("max_latitude"),
        F.min(when_outside("longitude")).alias("min_longitude"),
        F.max(when_outside("longitude")).alias("max_longitude"),
    )
    return per_segment.where(F.col("outside_readings") > 0)


def distinct_segments_per_cell(readings: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Per cell: distinct reporting segments and readings, with the cell centre."""
    per_cell = (
        assign_grid_cells(readings, grid)
        .groupBy("cell_id")
        .agg(
            F.count_distinct("source_element_key").alias("segments"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    return with_cell_centre(per_cell, grid).select(
        "cell_id", "latitude", "longitude", "segments", "readings"
    )


def in_grid_cell_counts(readings: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Readings per cell, for cells with ids inside the grid (0 .. whole cells - 1)."""
    return (
        assign_grid_cells(readings, grid)
        .where(F.col("cell_id").between(0, grid.whole_cells - 1))
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def _neighbour_ids(grid: Grid) -> F.Column:
    """The in-grid ids of a cell's 3x3 neighbourhood, itself included, without wrap."""
    row, col = grid_row_col(F.col("cell_id"), grid)
    offsets = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)]
    return F.array(
        *[
            F.when(
                (row + dr).between(0, grid.rows - 1) & (col + dc).between(0, grid.columns - 1),
                (row + dr) * grid.columns + (col + dc),
            )
            for dr, dc in offsets
        ]
    )


def cell_neighbourhood_activity(readings: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Each active in-grid cell's readings summed over its 3x3 neighbourhood.

    Every cell scatters its count to its neighbours and the counts are summed
    where they land, which needs one aggregation and no self-join.
    """
    counts = in_grid_cell_counts(readings, grid)
    scattered = counts.select(
        F.explode(_neighbour_ids(grid)).alias("target"),
        F.col("cell_id").alias("source"),
        "readings",
    ).where(F.col("target").isNotNull())
    gathered = scattered.groupBy(F.col("target").alias("cell_id")).agg(
        F.sum("readings").alias("neighbourhood_readings"),
        F.count(F.when(F.col("source") != F.col("target"), F.lit(1))).cast("int").alias(
            "neighbours_active"
        ),
    )
    return counts.join(gathered, "cell_id").select(
        "cell_id", "readings", "neighbourhood_readings", "neighbours_active"
    )


def hotspot_clusters(
    spark: SparkSession,
    readings: DataFrame,
    min_readings: int = 50,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Busy cells joined into clusters of adjacent cells (diagonals included).

    A busy cell lies inside the grid and has at least ``min_readings``
    readings.  Clusters are the connected components of the adjacency graph.
    Every round's links are stored in the shared checkpoint folder and read
    back, so plans stay short, and the number of rounds grows only with the
    logarithm of the longest cluster.
    """
    busy = stored(in_grid_cell_counts(readings, grid).where(F.col("readings") >= min_readings), "busy_cells")
    links = (
        busy.select(F.col("cell_id").alias("a"), F.explode(_neighbour_ids(grid)).alias("b"))
        .where("b > a")
        .join(busy.select(F.col("cell_id").alias("b")), "b", "left_semi")
    )
    roots = connected_components(links).withColumnRenamed("node", "cell_id")
    # A busy cell without busy neighbours is a cluster of its own.
    sized = busy.join(roots, "cell_id", "left").withColumn("label", F.coalesce("root", "cell_id"))
    clusters = sized.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.sum("readings").alias("cluster_readings"),
    )
    return sized.join(clusters, "label").select(
        "cell_id",
        "readings",
        F.col("label").alias("cluster_id"),
        "cluster_size",
        "cluster_readings",
    )
