"""Command line: run the refresh from landed files, or the stages from stored raw tables.

    python -m tidyfeed refresh --orders URI --customers URI --output URI [--customers-layout json_lines]
    python -m tidyfeed transform --raw ROOT --output URI

Both print the row count of every table they write as one JSON object. Under spark-submit the
session comes from the submitting configuration; set spark.checkpoint.dir to shared storage.
"""

from __future__ import annotations

import argparse
import json
import sys

from tidyfeed.plans import refresh
from tidyfeed.session import build_session
from tidyfeed.sources import tables


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tidyfeed", description="Clean the order and customer feeds with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="load the landed feed files and build every table")
    run.add_argument("--orders", required=True, help="headed CSV files of the orders feed (file, folder or glob)")
    run.add_argument("--customers", required=True, help="JSON files of the customers feed")
    run.add_argument("--customers-layout", default="json_array", choices=["json_array", "json_lines"])
    run.add_argument("--output", required=True, help="folder that receives one Parquet table per name")
    stages = sub.add_parser("transform", help="build the four stage tables from stored raw tables")
    stages.add_argument("--raw", required=True, help="folder holding raw_orders.parquet and raw_customers.parquet")
    stages.add_argument("--output", required=True)
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, int]:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("tidyfeed", master=args.master)
    if args.command == "refresh":
        counts = refresh.feed_refresh_run(spark, args.orders, args.customers, args.output, args.customers_layout)
    else:
        counts = refresh.run_transforms(tables.raw_orders(spark, args.raw), tables.raw_customers(spark, args.raw), args.output)
    print(json.dumps(counts, sort_keys=True))
    return counts


if __name__ == "__main__":
    main()
