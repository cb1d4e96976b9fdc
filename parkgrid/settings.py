"""Defaults shared by the whole library.

All of them are ordinary keyword-argument defaults of the operators; nothing
here is read from the environment.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Grid:
    """The city's map grid: a bounding box cut into equal cells.

    Cells are numbered row by row from the north-west corner, starting at 0.
    ``columns`` is the floored number of whole cells across the box, so the
    narrow strip along the eastern edge shares ids with the first column of
    the next row unless a caller clips it.
    """

    north: float = 47.736636
    south: float = 47.497270
    east: float = -122.226870
    west: float = -122.452929
    cell_height: float = 0.0010
    cell_width: float = 0.0005

    @property
    def columns(self) -> int:
        # Floored count of whole cells between the west and east edges.
        return int((self.east - self.west) // self.cell_width)

    @property
    def rows(self) -> int:
        return int((self.north - self.south) // self.cell_height)

    @property
    def whole_cells(self) -> int:
        return self.columns * self.rows


# The city box and cell size the analyses are defined on.
CITY_GRID = Grid()

# Sliding window of the cell-activity analysis and the watermark delay of
# the streaming jobs.
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "10 minutes"

# Zone in which the feed's wall-clock times are read when none is given.
DEFAULT_ZONE = "UTC"
# The meters' own clock.
METER_ZONE = "America/Los_Angeles"

# Search-index names and the field mappings each index is created with.
CELL_INDEX = "parking-cell-activity"
HOURLY_INDEX = "parking-hourly-occupancy"
CELL_INDEX_MAPPINGS = {
    "properties": {
        "count": {"type": "integer"},
        "location": {"type": "geo_point"},
        "time": {"type": "date"},
    }
}
HOURLY_INDEX_MAPPINGS = {
    "properties": {
        "paidOccupancyRatio": {"type": "float"},
        "time": {"type": "date"},
    }
}

# Column names of the feed's twelve-field CSV header, in file order.
FEED_HEADER_FIELDS = [
    "OccupancyDateTime",
    "PaidOccupancy",
    "BlockfaceName",
    "SideOfStreet",
    "SourceElementKey",
    "ParkingTimeLimitCategory",
    "ParkingSpaceCount",
    "PaidParkingArea",
    "PaidParkingSubArea",
    "PaidParkingRate",
    "ParkingCategory",
    "Location",
]
FEED_HEADER = ",".join(FEED_HEADER_FIELDS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it.  Jobs that
    need durable intermediate state write below it so that a lost executor
    never loses work that only lived on its local disk.  Only a local-mode
    session without the setting gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to find; it keeps its
        # checkpoints in a fresh folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
