"""Command line: ``python -m quotehouse <command>`` (or through spark-submit).

Commands
--------
``daily-load --tables DIR --lake DIR [--day YYYY-MM-DD]``
    Load one label day (default: today's UTC date) from the landed tables into
    the lake: validate, quarantine, merge markets, replace metadata, log new
    columns. Prints the per-pull report; exits non-zero naming each empty feed.

``run JOB --tables DIR --out PATH``
    Run any job of ``quotehouse.plans.jobs`` and write its result as Parquet
    to a new folder (an existing one is left alone and the command fails).

``list``
    Print the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quotehouse.operators.staging import EmptyBatchError
from quotehouse.plans import jobs
from quotehouse.plans.daily_load import LoadTargets, daily_market_load
from quotehouse.session import build_session
from quotehouse.sources.tables import Warehouse


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("daily-load")
    load.add_argument("--tables", required=True)
    load.add_argument("--lake", required=True)
    load.add_argument("--day")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "daily-load":
        try:
            report = daily_market_load(spark, Warehouse(spark, args.tables),
                                       LoadTargets.under(args.lake), args.day)
        except EmptyBatchError as error:
            print(error, file=sys.stderr)
            return 2
        report.show(truncate=False)
        return 0
    getattr(jobs, args.job)(spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
