"""Run one query from the command line.

    python -m trafficlens QUERY DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]
    spark-submit trafficlens/__main__.py QUERY DATA_DIR --output s3://bucket/out

``QUERY`` is any function of ``trafficlens.plans.queries`` (``--list`` prints
them).  With ``--output`` the result is written there; otherwise the first
rows are printed.  The session is the one ``spark-submit`` provides, or a
local one.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from trafficlens.plans import queries
from trafficlens.session import build_session


def available_queries() -> dict:
    """Query name -> function of (spark, data_dir), from trafficlens.plans.queries."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the query, print or write its result."""
    parser = argparse.ArgumentParser(prog="trafficlens", description="Run one trafficlens query.")
    parser.add_argument("query", nargs="?", help="query name, e.g. link_analysis")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    names = available_queries()
    if args.list:
        print("\n".join(sorted(names)))
        return 0
    if args.query not in names or not args.data_dir:
        parser.error(f"give a query ({', '.join(sorted(names))}) and a data folder")
    active = SparkSession.getActiveSession()
    if active is not None:
        spark = active
    elif "PYSPARK_GATEWAY_PORT" in os.environ:
        spark = build_session(master=None)  # launched by spark-submit: keep its master
    else:
        spark = build_session()
    result = names[args.query](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
