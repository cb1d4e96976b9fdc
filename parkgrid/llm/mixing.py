"""Mixing sources to target weights, in an order that is mixed everywhere.

The mixture is a sequence of slots of about equally many words.  Slot numbers,
read with their bits reversed, are points that fill the interval from 0 to 1
evenly at every moment (the van der Corput sequence); each falls into the share
of one source.  A source's rows are shuffled by a seeded hash, laid end to end
and cut into equal blocks, and its n-th slot takes its n-th block.  A source
that is wanted more than once starts again from its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.llm.arrays import NOT_SPACE, row_tiles, text_bytes, word_spans
from parkgrid.llm.tables import stored

#: Weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
#: A row is taken this many times at most.
REPEATS = 3
#: Words in a slot, at most.
SLOT_WORDS = 10_000
#: Rows added up together in one task.
SLICE_ROWS = 20_000


def _count_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``size``, its number of words."""

    def count(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            sizes = [np.diff(word_spans(NOT_SPACE[data[bounds[a] : bounds[b]]], bounds[a : b + 1] - bounds[a])[2]) for a, b in row_tiles(bounds)]
            size = pa.array(np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), size], ["id", "source", "size"])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in ("id", "source"))
    return texts.mapInArrow(count, f"{kinds}, size bigint")


def _with_start(rows: DataFrame, keys: list[str], slice_: str, order: list[str], amount: str) -> DataFrame:
    """Add ``start``, the sum of ``amount`` over all earlier rows with the same keys.

    Rows are added up within slices, and each slice starts behind the sum of
    the slices before it, so no key has to fit into one task.
    """
    within = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, slice_).agg(F.sum(amount).alias("_sum"))
    sums = sums.select(*keys, slice_, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    start = F.coalesce(F.sum(amount).over(within), F.lit(0)) + F.col("_before")
    return rows.join(sums, [*keys, slice_]).withColumn("start", start).drop("_before")


def source_targets(rows: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Each source's size and the words that the mixture wants of it.

    ``rows`` has ``source`` and ``size``.  All sizes together are shared out by
    weight.  What a source can't give, because that would repeat it more than
    ``repeats`` times, goes to the others by weight, until none is asked for too much.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Strings order by code point; positions count within the parts of a sorted table.
    ordered = sizes.orderBy(F.asc_nulls_last("source")).withColumn("part", F.spark_partition_id()).withColumn("one", F.lit(1))
    ordered = stored(ordered.withColumn("nth", F.monotonically_increasing_id()), "sources")
    placed = _with_start(ordered, [], "part", ["nth"], "one").drop("one")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("start") % len(weights) + 1).cast("int"))
    placed = stored(placed.select("source", "source_size", "part", "nth", weight.alias("weight")), "source_weights")

    limit = F.col("source_size") * float(repeats)
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > limit
        capped, words, given, open_weight = placed.agg(
            F.count_if(over), F.sum("source_size"), F.sum(F.when(over, limit).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if capped == full or not open_weight:
            break
        level, full = (words - given) / open_weight, capped
    target = F.least(F.col("weight") * level, limit)
    return placed.select("source", "source_size", "part", "nth", target.alias("target"))


def _reversed_bits(number: F.Column, bits: int) -> F.Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long") if bits else F.lit(0).cast("long")


def _schedule(targets: DataFrame, slot_words: int) -> tuple[DataFrame, DataFrame]:
    """How many slots each source has, and every slot's place in the mixture with its number within the source."""
    wanted = targets.select("source", "source_size", "target", "part", "nth", F.floor("target").alias("wanted"))
    total = wanted.agg(F.sum("wanted")).first()[0] or 0
    bits = max(total // slot_words, 0).bit_length()
    shares = _with_start(wanted.where("wanted > 0"), [], "part", ["nth"], "wanted")
    # The points i / 2**bits that lie in a source's share; a share without a point still gets a slot.
    point = lambda words: F.ceil(words.cast("double") / max(total, 1) * 2**bits)
    first = F.least(point(F.col("start")), F.lit(2**bits - 1))
    last = F.greatest(first, point(F.col("start") + F.col("wanted")) - 1)
    shares = stored(shares.select("source", "source_size", "wanted", first.alias("first"), last.alias("last")), "source_shares")
    shares = shares.withColumn("slots", F.col("last") - F.col("first") + 1)
    slots = shares.select("source", F.explode(F.sequence("first", "last")).alias("point"))
    slots = slots.select("source", _reversed_bits(F.col("point"), bits).alias("slot"), F.lit(1).alias("one"))
    slots = slots.withColumn("slice", F.floor(F.col("slot") / SLICE_ROWS))
    ranked = _with_start(slots, ["source"], "slice", ["slot"], "one")
    return shares.select("source", "source_size", "wanted", "slots"), ranked.select("source", "slot", F.col("start").alias("block"))


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS, slot_words: int = SLOT_WORDS, seed: int = 17,
    id_column: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mixture as parts of rows: which words of which row stand in which slot.

    Returns for every row its id, ``source``, ``size`` (words), ``source_size`` and
    ``target`` (of its source), and for every part that the mixture takes ``slot``,
    ``copy`` (from 0), ``first_word`` and ``words``.  A row that is not taken has
    one entry without a slot.  ``row`` tells repeated rows apart.

    Null texts and texts without a word have size 0 and are never taken.  Rows
    without a source are a source of their own, the last.  The same seed and rows
    give the same mixture, however the table is partitioned.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(source).alias("source"))
    rows = _count_words(texts).withColumn("row", F.monotonically_increasing_id()).withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
    # A missing source is "", any other has a mark in front, so that both can be joined.
    rows = stored(rows.withColumn("source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))), "mixed_rows")
    named = F.when(F.col("source") != "", F.expr("substring(source, 2)"))
    targets = source_targets(rows.select(named.alias("source"), "size"), weights, repeats)
    targets = stored(targets.withColumn("source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))), "source_targets")
    shares, slots = _schedule(targets, slot_words)

    slices = rows.count() // SLICE_ROWS + 1
    unsigned = F.shiftrightunsigned("draw", 11)
    line = _with_start(rows.withColumn("slice", F.floor(unsigned / F.lit(2.0**53) * slices)), ["source"], "slice", [unsigned, "id", "size"], "size")
    line = line.join(shares.drop("source_size"), "source", "left").join(targets.select("source", "source_size", "target"), "source")

    # A block ends at the first word whose number times slots reaches the next multiple of the words wanted.
    block = lambda word: F.expr(f"cast({word} as decimal(20, 0)) * slots div wanted")
    edge = lambda number: F.expr(f"(cast({number} as decimal(20, 0)) * wanted + slots - 1) div slots")
    copies = line.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy"))
    copies = copies.withColumn("from", F.col("start") + F.col("copy") * F.col("source_size"))
    copies = copies.withColumn("to", F.least(F.col("from") + F.col("size"), "wanted")).where("from < to")
    parts = copies.select("*", F.explode(F.sequence(block("from"), block("(to - 1)"))).alias("block"))
    low, high = F.greatest("from", edge("block")), F.least("to", edge("(block + 1)"))
    parts = parts.select("row", "source", "block", "copy", (low - F.col("from")).alias("first_word"), (high - low).alias("words"))
    taken = parts.join(slots, ["source", "block"]).drop("source", "block")
    every = line.select("row", F.col("id").alias(id_column), named.alias("source"), "size", "source_size", "target")
    return every.join(taken, "row", "left")
