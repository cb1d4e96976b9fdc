import pytest
from pyspark.sql import functions as F

from parkgrid.functions.grid import cell_centre, cell_id, inside_box


@pytest.mark.parametrize(
    "lat, lon, in_box, cell, centre",
    [
        (47.6093, -122.3402, True, 57629, (47.609134674072266, -122.34017944335938)),
        (47.6094, -122.3401, True, 57629, (47.609134674072266, -122.34017944335938)),
        (47.6150, -122.3208, True, 54956, (47.615135192871094, -122.3206787109375)),
        (47.736636, -122.452929, True, 0, (47.73613739013672, -122.45268249511719)),
        (47.736636, -122.226870, True, 452, (47.73513412475586, -122.45268249511719)),
        (47.497270, -122.452929, True, 108028, (47.497135162353516, -122.45268249511719)),
        (47.497270, -122.226870, True, 108480, (47.49613571166992, -122.45268249511719)),
        (47.74, -122.3402, False, -1583, (47.7391357421875, -122.56617736816406)),
        (47.6093, -122.2, False, 57909, (47.60813522338867, -122.42617797851562)),
    ],
)
def test_cells_and_centres(spark, lat, lon, in_box, cell, centre):
    df = spark.createDataFrame([(lat, lon)], "latitude double, longitude double")
    c_lat, c_lon = cell_centre(cell_id(F.col("latitude"), F.col("longitude")))
    row = df.select(
        inside_box(F.col("latitude"), F.col("longitude")).alias("inside"),
        cell_id(F.col("latitude"), F.col("longitude")).alias("cell"),
        c_lat.alias("lat"),
        c_lon.alias("lon"),
    ).first()
    assert (row["inside"], row["cell"], (row["lat"], row["lon"])) == (in_box, cell, centre)


def test_clipped_eastern_edge_stays_in_its_row(spark):
    df = spark.createDataFrame([(47.736636, -122.226870)], "latitude double, longitude double")
    row = df.select(cell_id(F.col("latitude"), F.col("longitude"), clip=True).alias("c")).first()
    assert row["c"] == 451


def test_in_grid_centre_maps_back_to_its_cell(spark):
    cells = spark.range(0, 108028, 97).select(F.col("id").alias("cell_id"))
    lat, lon = cell_centre(F.col("cell_id"))
    back = cells.select("cell_id", cell_id(lat, lon).alias("again"))
    assert back.where(F.col("cell_id") != F.col("again")).count() == 0
