"""Reading the meter feed.

Two forms arrive: the feed as a table with one text column per CSV field
(``meter_readings``), and the raw CSV files as they landed.  Raw files are
read as lines with their file and 1-based line number, plain or gzip alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Compression suffixes Spark's text reader decodes by extension.
_COMPRESSED_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy)$"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, such as the typed meter feed or the index write log."""
    return spark.read.parquet(path)


def sample_rows(table: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Rows of a table just read from files, each kept with probability ``fraction``.

    The draw depends on the seed, the file's name and the row's place in it, so
    the sample is the same however the scan is split.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return table.where(F.shiftrightunsigned(draw, 11) / F.lit(2.0**53) < fraction)


def scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, with its file and line number.

    Lines break on ``\\n`` only, so a trailing carriage return stays part of
    the line; header, blank and junk lines are all kept.  ``file_name`` is the
    path relative to ``folder`` without a compression suffix, so plain and
    gzip copies of the same files give the same rows.  ``modified_at`` is the
    file's modification time.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select("value", *file_metadata())
    )
    return number_lines(lines, folder)


def file_metadata() -> list:
    """File path, split start and modification time of each line, for ``number_lines``."""
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Give each line of a text scan its 1-based line number within its file.

    ``lines`` is a (batch) text scan with ``value`` and ``file_metadata()``.
    Numbering never reads a file in one task and moves no line: a line's place
    follows from its scan position within its input split and the line counts
    of the splits before it in the same file.
    """
    # A split's lines have consecutive positions, so its smallest one gives each line's place.
    positioned = lines.withColumn("position", F.monotonically_increasing_id())
    splits = positioned.groupBy("file_path", "block_start").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("split_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("split_lines").over(earlier), F.lit(0))
    offsets = splits.select("file_path", "block_start", (before + 1 - F.col("first")).alias("offset"))
    return positioned.join(offsets, ["file_path", "block_start"]).select(
        relative_name(F.col("file_path"), folder).alias("file_name"),
        (F.col("position") + F.col("offset")).cast("bigint").alias("line_number"),
        "modified_at",
        "value",
    )


def relative_name(file_path: Column, folder: str) -> Column:
    """A scanned file's path below ``folder``, without a compression suffix."""
    return F.regexp_replace(F.regexp_replace(file_path, rf"^.*?{re.escape(_folder_path(folder))}/", ""), _COMPRESSED_SUFFIX, "")


def _folder_path(folder: str) -> str:
    # Path part of the folder as it appears inside qualified file URIs.
    path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", folder)
    path = re.sub(r"^file:", "", path)
    return "/" + path.strip("/")
