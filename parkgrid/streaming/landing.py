"""Continuous ingest of landed feed files, exactly once per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkgrid.operators.feed_lines import INGESTED_COLUMNS, classify_lines
from parkgrid.sources.meter_feed import file_metadata, number_lines


def start_feed_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    zone: str = "UTC",
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Ingest feed files as they land in ``landing``, in modification order.

    The file source's checkpoint records which files were read, so a file is
    taken once even across a stop and restart, and a file landing late is
    still taken.  Each micro-batch holds whole files: lines are numbered,
    classified, and written as clean readings to ``table/batch_id=N`` and as
    rejected lines with their reason to ``quarantine/batch_id=N``; a replayed
    batch replaces its own folders.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # Files are never too old to ingest: a late file still counts.
        .option("maxFileAge", max_file_age)
        .text(landing)
        .select("value", *file_metadata())
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(number_lines(batch, landing), zone).persist()
        classified.where(F.col("reason").isNull()).select(*INGESTED_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{table}/batch_id={batch_id}")
        classified.where(F.col("reason").isNotNull()).select(
            "file_name", "line_number", "value", "reason"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
