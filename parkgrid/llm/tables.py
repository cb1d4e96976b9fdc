"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.settings import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/parkgrid/{name}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``frame`` written once as Parquet and read back.

    Later steps read the files instead of computing ``frame`` again, also
    after an executor is lost.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, a query's shuffle files go as soon as it ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def computed_once(frame: DataFrame, kept: list[str], computed: dict[str, Column]) -> DataFrame:
    """The columns ``kept`` and ``computed`` of each row, the latter evaluated exactly once.

    The optimizer moves filters below projections by copying what they refer
    to.  It does not look into a generator, so costly expressions pass through
    one that makes a single row.
    """
    return frame.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(F.struct(*[c.alias(n) for n, c in computed.items()]))))


def made_once(shared: Broadcast, make: Callable[..., Any]) -> Any:
    """What ``make`` builds from a broadcast dictionary, kept for later tasks of the same worker process."""
    parts = shared.value
    if "made" not in parts:
        parts["made"] = make(**parts)
    return parts["made"]
