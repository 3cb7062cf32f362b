"""Run one job from the command line.

    spark-submit --py-files skewkit.zip -m skewkit JOB SOURCE [--target NAME] [--show N]
    python -m skewkit JOB SOURCE ...

SOURCE is a folder holding ``<table>.parquet`` datasets or a catalog database.  The
session comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from skewkit.cli import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skewkit")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source")
    parser.add_argument("--target", help="table (or output name) the job writes, where it writes one")
    parser.add_argument("--show", type=int, default=20, help="rows to print; 0 prints only the count")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"skewkit-{args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {}
    if args.target and "target" in inspect.signature(job).parameters:
        kwargs["target"] = args.target
    result = job(spark, args.source, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
