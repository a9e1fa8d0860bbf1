"""Command line: run one ledger job over a folder of tables and show or save its result.

    python -m ledgerline daily_balance /data/ledger [--out /data/out/daily_balance]
    python -m ledgerline daily_balance /data/ledger --explain
    python -m ledgerline audit /landing/events.csv

Jobs are the functions of `ledgerline.plans.runs`. `audit` checks a delivered CSV file
without loading it and exits with status 1 when a blocking check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline import session
from ledgerline.operators.quality import DQCheckFailed
from ledgerline.plans import runs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("job", help="a job of ledgerline.plans.runs, or 'audit'")
    parser.add_argument("path", help="folder of the tables, or the CSV file to audit")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job")
    args = parser.parse_args(argv)
    spark = session.apply(SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate())
    if args.job == "audit":
        try:
            runs.audit_file(spark, args.path)
        except DQCheckFailed:
            return 1
        return 0
    job = getattr(runs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    result = job(spark, args.path)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
