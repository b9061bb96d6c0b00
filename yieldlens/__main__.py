"""Command-line runner.

    python -m yieldlens list
    python -m yieldlens run JOB DATA_DIR [--show N] [--output PATH]
    python -m yieldlens daily-run --raw PATH --lookups DIR --curated PATH \
        --dead-letters PATH --result PATH --table NAME [--raw-format json [--day YYYY-MM-DD --summary PATH]]

`run` executes one job of yieldlens.plans.jobs over the tables in DATA_DIR
and prints its first rows or writes it as Parquet.  `daily-run` runs the
daily curation and plant summary over a raw input folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from yieldlens.session import build_session


def _jobs() -> dict:
    from yieldlens.plans import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "Inputs"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yieldlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    daily = sub.add_parser("daily-run")
    for opt in ("--raw", "--lookups", "--curated", "--dead-letters", "--result", "--table"):
        daily.add_argument(opt, required=True)
    daily.add_argument("--raw-format", default="parquet", choices=["parquet", "json"])
    daily.add_argument("--day", type=date.fromisoformat, help="curate only this landing day, YYYY-MM-DD")
    daily.add_argument("--summary", help="folder of the daily summary table, kept up to date with --day")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(_jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    spark = build_session()
    if args.cmd == "run":
        df = _jobs()[args.job](spark, args.data_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0

    from yieldlens.plans import daily_run
    from yieldlens.sources import tables

    lookups = tables.read_chip_families(spark, args.lookups), tables.read_fab_codes(spark, args.lookups)
    results = args.result, args.table, *lookups
    if args.day:
        if args.raw_format != "json" or not args.summary:
            parser.error("--day needs --raw-format json and --summary")
        summary = daily_run.run_landing_day(spark, args.raw, args.day, args.curated, args.dead_letters, args.summary, *results)
    else:
        summary = daily_run.refresh_and_summarize(spark, args.raw, args.curated, args.dead_letters, *results, raw_format=args.raw_format)
    summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
