"""Map cells that are small where readings are dense and large elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkgrid.operators.spatial import filter_bounding_box
from parkgrid.settings import CITY_GRID, Grid


def _quarter(box: Column, digit: Column) -> Column:
    """The quarter of a box: 0 north-west, 1 north-east, 2 south-west, 3 south-east."""
    lat, lon = (box["north"] + box["south"]) / 2, (box["east"] + box["west"]) / 2
    south, east = digit >= 2, digit % 2 == 1
    return F.struct(
        F.when(south, lat).otherwise(box["north"]).alias("north"),
        F.when(south, box["south"]).otherwise(lat).alias("south"),
        F.when(east, box["east"]).otherwise(lon).alias("east"),
        F.when(east, lon).otherwise(box["west"]).alias("west"),
    )


def _whole(grid: Grid) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in (("north", grid.north), ("south", grid.south), ("east", grid.east), ("west", grid.west))]


def _path(latitude: Column, longitude: Column, levels: int, grid: Grid) -> Column:
    """The quarters that lead to a point, outermost first; a point on a dividing line lies south or east of it."""

    def deeper(state: Column, _: Column) -> Column:
        box = state["box"]
        south = latitude <= (box["north"] + box["south"]) / 2
        east = longitude >= (box["east"] + box["west"]) / 2
        digit = south.cast("int") * 2 + east.cast("int")
        return F.struct(_quarter(box, digit).alias("box"), F.concat(state["path"], digit.cast("string")).alias("path"))

    start = F.struct(F.struct(*_whole(grid)).alias("box"), F.lit("").alias("path"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), start, deeper, lambda state: state["path"]) if levels else F.lit("")


def adaptive_map_cells(readings: DataFrame, max_readings: int = 1000, max_level: int = 12, grid: Grid = CITY_GRID) -> DataFrame:
    """The city box, divided into four again and again wherever a cell holds more than ``max_readings``.

    Returns every undivided cell that has readings: ``cell_path`` (a digit a
    level, see ``_quarter``), its level, edges and readings.  Only cells of
    ``max_level`` can hold more than ``max_readings``.

    Meters stay where they are, so readings are first counted per position; all
    levels are then counted at once, and a cell is kept if it isn't divided but
    the one around it is.
    """
    points = filter_bounding_box(readings, grid).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    smallest = points.select(_path(F.col("latitude"), F.col("longitude"), max_level, grid).alias("path"), "n").groupBy("path").agg(F.sum("n").alias("n"))
    levels = smallest.select("path", "n", F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level"))
    cells = levels.groupBy(F.expr("substring(path, 1, level)").alias("cell_path"), "level").agg(F.sum("n").alias("reading_count"))
    divided = cells.where((F.col("reading_count") > max_readings) & (F.col("level") < max_level)).select(F.col("cell_path").alias("parent"))
    undivided = cells.where((F.col("reading_count") <= max_readings) | (F.col("level") == max_level))
    around = F.when(F.col("level") > 0, F.expr("substring(cell_path, 1, level - 1)"))
    inner = undivided.join(divided, around == F.col("parent"), "left_semi")
    digits = F.filter(F.split("cell_path", ""), lambda digit: digit != "")
    box = F.aggregate(digits, F.struct(*_whole(grid)), lambda box, digit: _quarter(box, digit.cast("int")))
    return inner.unionByName(undivided.where("level = 0")).withColumn("box", box).select("cell_path", "level", "box.north", "box.south", "box.east", "box.west", "reading_count")
