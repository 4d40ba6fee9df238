"""Command line: run one job, or every report, over a folder of extracts.

    python -m patrolscope all_reports --source DIR [--output DIR]
    python -m patrolscope busiest_months --source DIR [--output DIR]

The Spark session comes from ``spark-submit`` or the local defaults; settings the
cluster already made are left as they are.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from patrolscope import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="patrolscope")
    parser.add_argument("job", help="a job name from patrolscope.jobs, e.g. all_reports")
    parser.add_argument("--source", required=True, help="folder holding incidents, geocodes, income and stations")
    parser.add_argument("--output", default=None, help="folder for result tables (default: the warehouse)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"patrolscope-{args.job}").getOrCreate()
    job(spark, args.source, args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
