"""Each exactly specified query against its DuckDB reference statement."""

import duckdb
import pytest

import parkgrid.queries as queries
from parkgrid.operators.reference_sql import REFERENCE_SQL
from parkgrid.testing import compare, rows_of, spark_rows

TABLES = ["meter_readings", "meter_lines", "index_documents"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, tables, duck, name):
    columns, actual = spark_rows(getattr(queries, name)(spark, tables))
    expected = rows_of(duck.sql(REFERENCE_SQL[name]).df(), columns)
    assert compare(actual, expected) == []


@pytest.mark.parametrize("name", ["late_arrival_report", "cell_daily_activity"])
def test_results_do_not_depend_on_the_session_zone(spark, tables, duck, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        columns, actual = spark_rows(getattr(queries, name)(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = rows_of(duck.sql(REFERENCE_SQL[name]).df(), columns)
    assert compare(actual, expected) == []
