"""A running ranking of the busiest cells over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkgrid.operators.ranking import _rank_top
from parkgrid.operators.spatial import with_cell_centre
from parkgrid.streaming.state import start_with_state
from parkgrid.streaming.windowed import cell_totals_stream


def start_popular_cells(
    raw: DataFrame, sink: str, checkpoint: str, k: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Keep the top-``k`` cells by paid vehicles, rewritten after every micro-batch.

    Running totals per cell live in the aggregation's checkpointed state
    (one row per cell).  Each batch ranks the complete totals and writes the
    ranking to ``sink/batch_id=N``; the newest folder is the current ranking.
    """

    def write_ranking(totals: DataFrame, batch_id: int) -> None:
        ranked = with_cell_centre(_rank_top(totals, "cell_id", k)).select(
            "rank", "cell_id", "latitude", "longitude", "total"
        )
        ranked.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (
        cell_totals_stream(raw)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_ranking)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state(writer, raw.sparkSession)


def current_ranking(spark: SparkSession, sink: str) -> DataFrame:
    """The ranking written by the latest micro-batch."""
    rankings = spark.read.parquet(sink)
    newest = rankings.agg(F.max("batch_id").alias("batch_id"))
    return rankings.join(newest, "batch_id").select("rank", "cell_id", "latitude", "longitude", "total")
