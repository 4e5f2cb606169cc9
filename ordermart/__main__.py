"""Command line: run the batch refresh or any job on a feed folder.

    spark-submit --py-files ordermart.zip ordermart/__main__.py refresh --orders ORDERS --restaurants RESTAURANTS \\
        --silver SILVER_PATH --gold GOLD_PATH
    spark-submit --py-files ordermart.zip ordermart/__main__.py run city_dashboard --tables FEED_FOLDER [--out PATH]
    spark-submit --py-files ordermart.zip ordermart/__main__.py run city_dashboard --metrics GOLD_PATH_OR_TABLE
    python -m ordermart list

``run`` prints the job's rows (or writes them as Parquet with ``--out``). The session
comes from the launcher; ``ordermart.session.recommended_conf`` lists the settings the
jobs are tuned for.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from ordermart.plans import analytics, audits, dimension, estimates, export, layers, models, reports
from ordermart.plans.refresh import refresh

MODULES = (layers, reports, audits, analytics, dimension, estimates, models, export)


def jobs() -> dict:
    """Every job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="raw feeds -> enriched orders -> daily metrics")
    r.add_argument("--orders", required=True, nargs="+")
    r.add_argument("--restaurants", required=True, nargs="+")
    r.add_argument("--silver", required=True)
    r.add_argument("--gold", required=True)
    r.add_argument("--format", default="parquet", help="format of the raw feeds")
    j = sub.add_parser("run", help="run one job on a feed folder")
    j.add_argument("job")
    source = j.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the feed tables")
    source.add_argument("--metrics", help="reports only: path or catalog name of the stored daily metrics")
    j.add_argument("--out", help="write the rows as Parquet here instead of printing")
    j.add_argument("--rows", type=int, default=50, help="rows to print")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"ordermart-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = refresh(spark, args.orders, args.restaurants, args.silver, args.gold,
                         fmt=args.format)
        for layer, rows in result.counts.items():
            print(f"{layer}\t{rows}")
        return 0
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if args.metrics:
        if table[args.job].__module__ != reports.__name__:
            parser.error(f"{args.job} is no report over the daily metrics; give --tables")
        df = table[args.job](spark, None, args.metrics)
    else:
        df = table[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
