"""Command line: run a load or a report over a folder of input tables.

    python -m starload run-etl --data DIR --store DIR
    python -m starload load-json --songs DIR --logs DIR --store DIR [--match RULE] [--levels POLICY]
    python -m starload load-deliveries --data DIR --store DIR [--groups N] [--max-groups K]
    python -m starload report NAME --data DIR --out DIR
    python -m starload list

Input tables are Parquet datasets ``DIR/<table>.parquet``. Reports are written as Parquet;
``--out`` must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import (analytics, approx, feed_parsing, folders, incremental, listening, load_reports, loads,
                    maintenance, recommend, reports, star)
from .plans.feeds import Feeds
from .session import configure
from .sources.warehouse import TableStore

REPORT_MODULES = (star, analytics, reports, load_reports, approx, feed_parsing, maintenance, listening, recommend)


def report_jobs() -> dict:
    """Every job of the report modules that takes (spark, data folder) and returns rows."""
    jobs = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[:-4]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("run-etl", help="empty the star tables and load catalog then log")
    etl.add_argument("--data", required=True)
    etl.add_argument("--store", required=True)
    raw = sub.add_parser("load-json", help="empty the star tables and load folders of JSON files")
    raw.add_argument("--songs", required=True)
    raw.add_argument("--logs", required=True)
    raw.add_argument("--store", required=True)
    raw.add_argument("--match", choices=star.MATCH_RULES, default="strict")
    raw.add_argument("--levels", choices=star.LEVEL_POLICIES, default="first")
    inc = sub.add_parser("load-deliveries", help="load deliveries not loaded yet, in order")
    inc.add_argument("--data", required=True)
    inc.add_argument("--store", required=True)
    inc.add_argument("--groups", type=int, default=4)
    inc.add_argument("--max-groups", type=int, default=None)
    rep = sub.add_parser("report", help="run one named report and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    sub.add_parser("list", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_jobs())))
        return 0
    spark = configure(SparkSession.builder.appName(f"starload {args.command}").getOrCreate())
    if args.command == "run-etl":
        f = Feeds(spark, args.data)
        counts = loads.run_etl(TableStore(spark, args.store), f.song_feed, f.listen_log)
        print(counts)
    elif args.command == "load-json":
        print(folders.load_json_folders(spark, TableStore(spark, args.store), args.songs, args.logs,
                                        args.match, args.levels))
    elif args.command == "load-deliveries":
        f = Feeds(spark, args.data)
        store = incremental.incremental_store(spark, args.store)
        n = incremental.load_deliveries(store, f.file_arrivals, f.song_feed, f.listen_log,
                                        args.groups, args.max_groups)
        print(f"applied {n} delivery groups")
    else:
        jobs = report_jobs()
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        jobs[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
