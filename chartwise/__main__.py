"""Run one chart job from the command line.

    python -m chartwise <job> <data_dir> [--show N] [--param name=value ...]

``<job>`` is a function of ``chartwise.jobs`` or ``chartwise.plans.basics``
taking ``(spark, data_dir)``.  Parameters are passed as keyword arguments
(integers and floats are converted).  The session comes from the usual Spark
configuration (``spark-submit`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chartwise import jobs
from chartwise.plans import basics


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chartwise", description="Run one chart job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    run = getattr(jobs, args.job, None) or getattr(basics, args.job, None)
    if run is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"chartwise-{args.job}").getOrCreate()
    answer = run(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.show:
        answer.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
