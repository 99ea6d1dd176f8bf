"""Run a named query over a table folder.

    python -m reckon list
    python -m reckon run channel_reconciliation_batch /data/tables [--show 20] [--out /data/out/report]

``--out`` writes the result as Parquet to a new folder (it must not exist).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reckon", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    from reckon.plans.catalog import BATCH_QUERIES

    if args.command == "list":
        for name in sorted(BATCH_QUERIES):
            doc = (BATCH_QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.query not in BATCH_QUERIES:
        print(f"unknown query {args.query!r}; try 'python -m reckon list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"reckon-{args.query}").getOrCreate()
    result = BATCH_QUERIES[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
