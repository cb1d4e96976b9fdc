"""Rankings and samples: popular cells and blockfaces, sketches, strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.operators.spatial import assign_grid_cells, with_cell_centre
from parkgrid.settings import CITY_GRID, Grid


def _rank_top(totals: DataFrame, key: str, k: int) -> DataFrame:
    # orderBy + limit plans as a top-k per partition and a k-row merge; the
    # ranking window then runs over those k rows only.
    top = totals.orderBy(F.desc("total"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("total"), F.asc(key))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def popular_cells(
    readings: DataFrame, k: int = 10, measure: str = "paid", grid: Grid = CITY_GRID
) -> DataFrame:
    """The ``k`` cells with the largest total, ties to the lower cell id.

    ``measure`` is 'paid' (sum of paid vehicles) or 'readings' (number of
    readings).  Each reading counts once, not once per sliding window.
    """
    if measure == "paid":
        total = F.sum(F.col("paid_occupancy").cast("bigint"))
    elif measure == "readings":
        total = F.count(F.lit(1))
    else:
        raise ValueError(f"unknown measure {measure!r}")
    totals = assign_grid_cells(readings, grid).groupBy("cell_id").agg(total.alias("total"))
    ranked = with_cell_centre(_rank_top(totals, "cell_id", k), grid)
    return ranked.select("rank", "cell_id", "latitude", "longitude", "total")


def popular_blockfaces(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` segments with the most paid vehicles, ties to the lower key."""
    totals = readings.groupBy("source_element_key").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.sum(F.col("paid_occupancy").cast("bigint")).alias("total"),
    )
    return _rank_top(totals, "source_element_key", k).select(
        "rank", "source_element_key", "reading_count", F.col("total").alias("paid_sum")
    )


def misra_gries_summariser(counters: int):
    """A per-task weighted Misra-Gries summariser of (cell_id, weight) batches.

    Positive and negative weights are summed apart, each for at most
    ``counters`` cells.  When a merge overflows, the largest ``counters`` sums
    stay, less the next one; each sum is then too small by at most the
    weight of its sign / (counters + 1).  It is built as a closure so Spark
    ships it to executors by value.
    """

    def summarise(batches):
        import pandas as pd

        def merge(summary, cells, weights):
            summary = summary.add(weights.groupby(cells).sum(), fill_value=0).astype("int64")
            if len(summary) > counters:
                largest = summary.nlargest(counters + 1)
                summary = largest.iloc[:-1] - largest.iloc[-1]
            return summary

        gained = lost = pd.Series(dtype="int64")
        for batch in batches:
            negative = batch["weight"] < 0
            gained = merge(gained, batch["cell_id"], batch["weight"].clip(lower=0))
            lost = merge(lost, batch["cell_id"][negative], -batch["weight"][negative])
        total = gained.sub(lost, fill_value=0).astype("int64")
        yield pd.DataFrame({"cell_id": total.index.astype("int64"), "weight": total.values})

    return summarise


def approx_popular_cells(
    readings: DataFrame, k: int = 10, counters: int = 5000, grid: Grid = CITY_GRID
) -> DataFrame:
    """The ``k`` cells with the most paid vehicles from a mergeable sketch.

    Each task streams its readings through a weighted Misra-Gries summary of
    at most ``counters`` cells, so task memory stays bounded however many
    cells the feed touches.  Summaries are merged by cell id: the merged
    count differs from a cell's total by at most 1 / (counters + 1) of all
    paid vehicles (0.02 % with the default); the feed's rare negative readings
    have a summary of their own.  Cells without paid vehicles count as 0.
    """
    cells = assign_grid_cells(readings, grid).select(
        "cell_id", F.col("paid_occupancy").cast("bigint").alias("weight")
    )
    summaries = cells.mapInPandas(misra_gries_summariser(counters), "cell_id bigint, weight bigint")
    merged = summaries.groupBy("cell_id").agg(F.sum("weight").alias("total"))
    return _rank_top(merged, "cell_id", k).select(
        "rank", "cell_id", F.col("total").alias("approx_total")
    )
