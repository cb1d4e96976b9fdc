"""The occupancy jobs as streams: both windowed results written and delivered as documents."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkgrid.operators.feed_lines import classify_lines
from parkgrid.plans.documents import cell_activity_documents, hourly_occupancy_documents
from parkgrid.plans.export import Transport, bulk_requests, delivery_receipts, ensure_indexes, index_definitions, rehearsal
from parkgrid.plans.sums import JobSettings
from parkgrid.sources.meter_feed import relative_name
from parkgrid.streaming.late import start_late_reading_report
from parkgrid.streaming.windowed import (
    cell_window_stream,
    cell_windows,
    hourly_occupancy,
    hourly_occupancy_stream,
    latest_versions,
    start_append,
    start_batch_folders,
)


def _start_documents(
    documents: DataFrame, index: str, workdir: str, output_mode: str, available_now: bool, transport_factory: Callable[[], Transport]
) -> StreamingQuery:
    """Keep each micro-batch's documents below ``workdir/index`` and send them on, with a receipt for each request."""

    def send(batch: DataFrame, batch_id: int) -> None:
        requests = bulk_requests(batch.withColumn("index_name", F.lit(index)))
        delivery_receipts(requests, transport_factory).write.mode("overwrite").parquet(f"{workdir}/receipts/{index}/batch_id={batch_id}")

    return start_batch_folders(documents, f"{workdir}/index/{index}", f"{workdir}/checkpoints/{index}", output_mode, available_now, send)


def _node(settings: JobSettings, transport_factory: Callable[[], Transport] | None) -> Callable[[], Transport]:
    """The transport to use, once both indexes are there."""
    factory = transport_factory or rehearsal([settings.cell_index, settings.hourly_index])
    ensure_indexes(factory(), index_definitions(settings.cell_index, settings.hourly_index))
    return factory


def start_occupancy_job(
    raw: DataFrame,
    workdir: str,
    settings: JobSettings = JobSettings(),
    transport_factory: Callable[[], Transport] | None = None,
    available_now: bool = True,
) -> dict[str, StreamingQuery]:
    """Start the cell-activity, hourly-occupancy and late-reading queries over one feed stream.

    Each windowed result is emitted once per closed window (append mode),
    shaped as documents, written to ``workdir/index/<index>/batch_id=N`` and
    sent to its index in bounded batches while the stream runs; a refused item
    fails the query, which resumes from its checkpoint.  Documents keep their
    stable ids, so a batch that is sent again replaces itself.  Without a
    transport the sending is a rehearsal.  Readings dropped as late are written
    by the late-reading report under ``workdir/late``.
    """
    node = _node(settings, transport_factory)
    windows = cell_window_stream(raw, zone=settings.zone, delay=settings.delay, size=settings.window_size, slide=settings.window_slide)
    hours = hourly_occupancy_stream(raw, settings.zone, settings.delay)
    return {
        settings.cell_index: _start_documents(cell_activity_documents(windows), settings.cell_index, workdir, "append", available_now, node),
        settings.hourly_index: _start_documents(hourly_occupancy_documents(hours), settings.hourly_index, workdir, "append", available_now, node),
        "late": start_late_reading_report(
            raw, f"{workdir}/late", f"{workdir}/late_state", f"{workdir}/checkpoints/late", settings, available_now=available_now
        ),
    }


def run_feed_files(
    spark: SparkSession,
    landing: str,
    workdir: str,
    settings: JobSettings = JobSettings(),
    transport_factory: Callable[[], Transport] | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Take in all feed files that have landed since the last call and bring both indexes up to date.

    Files are read once each, plain or compressed, in the order of their
    modification.  Every line ends up in the table ``workdir/lines``, as a typed
    reading (``status=clean``) or unchanged with its reason (``status=rejected``).
    Both document streams and the late-reading report follow that table, each
    from its own checkpoint.  Documents of open windows are sent too and
    replaced as readings arrive.  Returns the documents that the indexes hold.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .text(landing)
        .select("value", relative_name(F.col("_metadata.file_path"), landing).alias("file_name"), F.current_timestamp().alias("arrival_time"))
    )
    rejected = F.col("reason").isNotNull()
    classified = classify_lines(lines, settings.zone).withColumns(
        {"value": F.when(rejected, F.col("value")), "status": F.when(rejected, "rejected").otherwise("clean")}
    )
    # The file sink's own log keeps a repeated batch from being read twice further on.
    start_append(classified, f"{workdir}/lines", f"{workdir}/checkpoints/lines", partition_by=["status"]).awaitTermination()

    readings = spark.readStream.schema(classified.schema).parquet(f"{workdir}/lines").where("status = 'clean'")
    node = _node(settings, transport_factory)
    cells = cell_activity_documents(cell_windows(readings, delay=settings.delay, size=settings.window_size, slide=settings.window_slide))
    hours = hourly_occupancy_documents(hourly_occupancy(readings, settings.zone, settings.delay))
    started = [
        _start_documents(cells, settings.cell_index, workdir, "update", True, node),
        _start_documents(hours, settings.hourly_index, workdir, "update", True, node),
        start_late_reading_report(readings, f"{workdir}/late", f"{workdir}/late_state", f"{workdir}/checkpoints/late", settings, cleaned=True),
    ]
    for query in started:
        query.awaitTermination()
    return indexed_documents(spark, workdir, settings)


def dropped_groups(queries: dict[str, StreamingQuery]) -> dict[str, int]:
    """Window groups each windowed query dropped as late in its recent progress."""
    totals = {}
    for name, query in queries.items():
        dropped = 0
        for progress in query.recentProgress:
            for operator in progress.get("stateOperators", []):
                dropped += operator.get("numRowsDroppedByWatermark", 0)
        totals[name] = dropped
    return totals


def write_run_report(spark: SparkSession, workdir: str, report: dict) -> None:
    """Record a run's late-drop counts next to its output."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1).write.mode(
        "append"
    ).json(f"{workdir}/reports")


def indexed_documents(spark: SparkSession, workdir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Every document the job has written, one per (index, id)."""
    parts = []
    for index in (settings.cell_index, settings.hourly_index):
        docs = latest_versions(spark, f"{workdir}/index/{index}", ["doc_id"])
        parts.append(docs.select(F.lit(index).alias("index_name"), "doc_id", "document"))
    return parts[0].unionByName(parts[1])
