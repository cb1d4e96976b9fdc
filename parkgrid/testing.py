"""Helpers to compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd
from pyspark.sql import DataFrame


def _normalise_value(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return int(pd.Timestamp(value).value // 1000)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return int(value.value // 1000)
    if hasattr(value, "isoformat") and hasattr(value, "year") and hasattr(value, "hour"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if hasattr(value, "item"):
        return _normalise_value(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as tuples of plain Python values, timestamps as epoch microseconds."""
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise_value(v) for v in record))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    return columns, rows_of(df.toPandas(), columns)


def compare(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two multisets of rows, as readable messages (empty if equal)."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        if len(a) != len(e) or not all(_close(x, y, rel) for x, y in zip(a, e)):
            problems.append(f"first differing row: {a} != {e}")
            break
    return problems
