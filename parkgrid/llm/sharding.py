"""Dealing documents into training shards that all have the corpus's mixture.

Every source's rows are shuffled by a seeded hash and ranked; a rank divided
by the source's size is the row's place between 0 and 1.  Sorted by place, the
sources interleave in proportion, and any equal cut of the sequence holds each
source's share.  Ranks are counted within slices of a source that hold a few
thousand rows each, plus the rows in the slices before, so that no source has
to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.llm.tables import stored

#: Rows that are ranked together in one task.
SLICE_ROWS = 20_000


def _slice(share: Column, slices: int) -> Column:
    """The slice of a value between 0 and 1."""
    return F.least(F.floor(share * slices), F.lit(slices - 1)).cast("int")


def _counts_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key and slice the rows in earlier slices, and in all."""
    counts = rows.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *keys, order, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy(*keys)).alias("total")
    )


def assign_shards(
    documents: DataFrame, shards: int = 40, seed: int = 17, id_column: str = "doc_id", text: str = "text", source: str = "source",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Every document's shard and its place in it.

    Returns the id, ``size`` (the text's UTF-8 bytes plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0).  Row counts of shards differ by at
    most one.  A null text counts as empty; rows without a source are a source
    of their own.  The same seed and rows give the same shards, however the
    table is partitioned; repeated rows get places of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32")), "shard_rows")
    total = rows.count()
    slices = total // slice_rows + 1

    # The hash's upper 53 bits as a share of all.
    rows = rows.withColumn("slice", _slice(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53), slices))
    unsigned = F.shiftrightunsigned("draw", 1)
    nth = F.row_number().over(Window.partitionBy("source", "slice").orderBy(unsigned, "id", "text_crc32"))
    ranked = rows.withColumn("nth", nth).join(_counts_before(rows, ["source"], "slice"), ["source", "slice"])
    # Sources start at different points, so that many with a row or two don't all meet in the middle.
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(2.0**53)
    placed = ranked.withColumn("place", (F.col("before") + F.col("nth") - shift) / F.col("total")).drop("slice", "before", "total", "nth")

    placed = placed.withColumn("slice", _slice(F.col("place"), slices))
    nth = F.row_number().over(Window.partitionBy("slice").orderBy("place", "draw", "id", "text_crc32"))
    offsets = _counts_before(placed, [], "slice").drop("total")
    position = F.col("before") + F.col("nth") - 1
    dealt = placed.withColumn("nth", nth).join(offsets, "slice").withColumn("position", position)
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - first).cast("long").alias("slot")
    )
