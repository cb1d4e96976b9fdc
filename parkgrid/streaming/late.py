"""A side output of the readings the windowed streams drop as late.

Spark drops a reading from a window that had already closed when the batch
before was finished: one whose end is at or before the largest event time of
all batches but the newest two, minus the delay.  This query replays that rule
on the same micro-batches and writes each clean reading that lost at least one
window, with the watermark it was judged against, so dropped readings are
visible instead of silently missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parkgrid.functions.timeparts import local_day, local_midnight, to_wall_clock
from parkgrid.operators.cleaning import READING_COLUMNS, clean_readings
from parkgrid.plans.sums import JobSettings, millis
from parkgrid.streaming.state import start_with_state

LATE_COLUMNS = [
    "stream",
    "source_element_key",
    "event_time",
    "paid_occupancy",
    "arrival_time",
    "watermark",
    "windows_dropped",
]


def _high_marks(spark: SparkSession, state: str, batch_id: int):
    # Largest event time and local time seen up to and including a batch.
    if batch_id < 0:
        return None, None
    # Every batch leaves its marks; without them nothing would count as late, so let the query fail.
    row = spark.read.parquet(f"{state}/batch_id={batch_id}").first()
    return row["max_event_ms"], row["max_local_ms"]


def late_readings(readings: DataFrame, event_mark_ms, local_mark_ms, settings: JobSettings = JobSettings()) -> DataFrame:
    """Readings of one micro-batch that lose windows, judged against the earlier high marks."""
    ms = F.unix_millis("event_time")
    zone, delay_ms = settings.zone, millis(settings.delay)
    size, slide = millis(settings.window_size), millis(settings.window_slide)

    def mark(value) -> F.Column:
        # Before any batch has completed there is no watermark and no window is closed.
        return F.lit(None).cast("bigint") if value is None else F.lit(value - delay_ms)

    watermark = mark(event_mark_ms)
    # Of the windows that hold the reading, those whose end the watermark has reached.
    first_end = (F.floor(ms / F.lit(slide)) + 1) * F.lit(slide)
    last_closed = F.floor(F.least(ms + F.lit(size), watermark) / F.lit(slide)) * F.lit(slide)
    closed_cells = F.when(watermark.isNotNull(), F.greatest((last_closed - first_end) / F.lit(slide) + 1, F.lit(0))).otherwise(0)
    cell = readings.select(
        F.lit("cell_activity").alias("stream"),
        "source_element_key",
        "event_time",
        "paid_occupancy",
        "arrival_time",
        F.timestamp_millis(watermark).alias("watermark"),
        closed_cells.cast("int").alias("windows_dropped"),
    ).where(F.col("windows_dropped") > 0)
    local_watermark = mark(local_mark_ms)
    day_end_wall = F.unix_millis(to_wall_clock(local_midnight(F.date_add(local_day(F.col("event_time"), zone), 1), zone), zone))
    hourly = readings.select(
        F.lit("hourly_occupancy").alias("stream"),
        "source_element_key",
        "event_time",
        "paid_occupancy",
        "arrival_time",
        F.timestamp_millis(local_watermark).alias("watermark"),
        F.when(day_end_wall <= local_watermark, 1).otherwise(0).alias("windows_dropped"),
    ).where(F.col("windows_dropped") > 0)
    return cell.unionByName(hourly)


def start_late_reading_report(
    raw: DataFrame,
    sink: str,
    state: str,
    checkpoint: str,
    settings: JobSettings = JobSettings(),
    available_now: bool = True,
    cleaned: bool = False,
) -> StreamingQuery:
    """Write the readings each micro-batch loses to closed windows.

    Per batch: the late readings go to ``sink/batch_id=N`` and the running
    high marks to ``state/batch_id=N``, both replaced if the batch is
    replayed, so the report is exact once over restarts.

    It is true for windowed streams that take the same files per batch and are
    started together with it.  With ``cleaned``, ``raw`` already holds clean readings.
    """
    zone = settings.zone
    spark = raw.sparkSession
    # When a feed pauses, Spark runs a batch without data to close windows, which also moves the
    # watermark on.  It does so only for queries that hold windows, so this one has to hold some.
    readings = (raw if cleaned else clean_readings(raw, zone)).select(*READING_COLUMNS).withWatermark("event_time", settings.delay)
    ticks = readings.groupBy(F.window("event_time", "1 day")).agg(F.lit(None).cast("bigint").alias("source_element_key"))
    stream = readings.unionByName(ticks.select("source_element_key"), allowMissingColumns=True)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where("event_time is not null").persist()
        event_mark, local_mark = _high_marks(spark, state, batch_id - 2)
        late_readings(readings, event_mark, local_mark, settings).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}"
        )
        marks = readings.agg(
            F.max(F.unix_millis("event_time")).alias("m"),
            F.max(F.unix_millis(to_wall_clock(F.col("event_time"), zone))).alias("l"),
        )
        event_mark, local_mark = _high_marks(spark, state, batch_id - 1)
        marks.select(
            F.greatest(F.col("m"), F.lit(event_mark).cast("bigint")).alias("max_event_ms"),
            F.greatest(F.col("l"), F.lit(local_mark).cast("bigint")).alias("max_local_ms"),
        ).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        readings.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # The state is one row a day.
    return start_with_state(writer, spark, parts=1)
