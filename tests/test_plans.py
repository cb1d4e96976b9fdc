"""Physical-plan properties the analyses rely on to scale."""

import contextlib
import io
import re

import pytest

import parkgrid.queries as queries
from parkgrid.operators.cleaning import clean_readings


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_feed_text_is_parsed_once_per_row(spark, tables):
    plan = _plan(queries.clean_readings(spark, tables))
    # Two point extracts and one time pattern, each evaluated once.
    assert len(re.findall(r"regexp_extract\(", plan)) == 2
    assert len(re.findall(r"RLIKE\(occupancy_date_time", plan)) == 1
    assert "Generate" in plan and "Filter" not in plan.split("\n\n")[0]


def test_only_needed_columns_are_read(spark, tables):
    plan = _plan(queries.cell_activity(spark, tables))
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert schema == "occupancy_date_time:string,paid_occupancy:string,location:string"
