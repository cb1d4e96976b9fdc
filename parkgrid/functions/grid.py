"""Map-grid arithmetic: bounding box, cell ids and cell centres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkgrid.settings import CITY_GRID, Grid


def inside_box(latitude: Column, longitude: Column, grid: Grid = CITY_GRID) -> Column:
    """True for points inside the grid's box, all four edges included."""
    return latitude.between(grid.south, grid.north) & longitude.between(grid.west, grid.east)


def cell_row(latitude: Column, grid: Grid = CITY_GRID) -> Column:
    return F.floor((F.lit(grid.north) - latitude) / F.lit(grid.cell_height))


def cell_column(longitude: Column, grid: Grid = CITY_GRID, clip: bool = False) -> Column:
    col = F.floor((longitude - F.lit(grid.west)) / F.lit(grid.cell_width))
    return F.least(col, F.lit(grid.columns - 1)) if clip else col


def cell_id(latitude: Column, longitude: Column, grid: Grid = CITY_GRID, clip: bool = False) -> Column:
    """Cell number of a point, row by row from the north-west corner.

    There is no bounds check: points north of the box get negative ids and
    points east of it wrap into the next row.  With ``clip`` the column is
    capped at the last whole column, so the eastern sliver stays in its row.
    """
    return (
        cell_row(latitude, grid) * F.lit(grid.columns) + cell_column(longitude, grid, clip)
    ).cast("bigint")


def _split_cell(cell: Column, grid: Grid) -> tuple[Column, Column]:
    # Row and column with truncating division, so negative ids keep their sign
    # in both parts and map back to the point that produced them.
    col = cell % F.lit(grid.columns)
    row = ((cell - col) / F.lit(grid.columns)).cast("bigint")
    return row, col


def cell_centre(cell: Column, grid: Grid = CITY_GRID) -> tuple[Column, Column]:
    """(latitude, longitude) of a cell's centre, rounded through float32.

    Documents carry centres in single precision; rounding here keeps the
    tables and the documents identical.
    """
    row, col = _split_cell(cell, grid)
    lat = F.lit(grid.north) - (row * F.lit(grid.cell_height) + F.lit(grid.cell_height / 2))
    lon = F.lit(grid.west) + (col * F.lit(grid.cell_width) + F.lit(grid.cell_width / 2))
    return lat.cast("float").cast("double"), lon.cast("float").cast("double")


def grid_row_col(cell: Column, grid: Grid = CITY_GRID) -> tuple[Column, Column]:
    """Grid row and column of an in-grid cell id (ids 0 and up)."""
    return (cell / F.lit(grid.columns)).cast("bigint"), cell % F.lit(grid.columns)
