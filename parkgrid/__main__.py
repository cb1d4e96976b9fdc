"""Run one analysis from the command line and write its result as Parquet.

    python -m parkgrid cell_activity /data/parking /out/cell_activity
    python -m parkgrid --list

The tables folder holds ``meter_readings.parquet``, ``meter_lines.parquet`` and
``index_documents.parquet``.  Submit with ``spark-submit -m parkgrid`` or run
under any Python that can start a Spark session; session settings come from
the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from parkgrid import queries


def available() -> dict[str, object]:
    """Every public query function of ``parkgrid.queries`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "run_folder"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parkgrid", description="Run a parking-occupancy analysis.")
    parser.add_argument("query", nargs="?", help="analysis name, e.g. cell_activity")
    parser.add_argument("tables", nargs="?", help="folder holding the feed tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet); must not exist")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    functions = available()
    if args.list:
        for name in sorted(functions):
            summary = (functions[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("query, tables and output are required")
    if args.query not in functions:
        parser.error(f"unknown analysis {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"parkgrid {args.query}").getOrCreate()
    result = functions[args.query](spark, args.tables)
    result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
