"""Run one job or report from the command line.

    python -m contrail list
    python -m contrail run top_countries --root /data/landing [--out /data/out/top] [--show 20]

With ``--out`` the result is written as Parquet (overwriting that folder);
otherwise its first rows are printed.  Submit the same way to a cluster
with ``spark-submit``; the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from contrail.plans.catalog import jobs

    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the landed tables as <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m contrail list'")
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
