"""Running sums that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, keys: Sequence[str], part: str, order: str, amount: str) -> DataFrame:
    """Add ``total``, the sum of ``amount`` up to and including each row, and ``next``, the following row's ``order``.

    ``order`` is unique within ``keys``.  ``part`` cuts it into stretches that are
    summed in separate tasks; each starts from the sum of the stretches before it.
    """
    parts = rows.groupBy(*keys, part).agg(F.sum(amount).alias("_sum"), F.min(order).alias("_first"))
    along = Window.partitionBy(*keys).orderBy(part)
    before = F.coalesce(F.sum("_sum").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(*[F.col(k).alias(f"_{k}") for k in (*keys, part)], before.alias("_before"), F.lead("_first").over(along).alias("_after"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, part)]
    within = Window.partitionBy(*keys, part).orderBy(order)
    summed = rows.withColumn("_within", F.sum(amount).over(within)).withColumn("_next", F.lead(order).over(within)).join(parts, same)
    return summed.select(*rows.columns, (F.col("_before") + F.col("_within")).alias("total"), F.coalesce("_next", "_after").alias("next"))
