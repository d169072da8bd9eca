"""Run one job from the command line and store its result as Parquet.

    python -m silverline photos.photo_camera_sol_counts --input /data/tables --output /data/out/counts

The job is ``silverline.plans.<module>.<job>``; it reads the tables in
``--input`` and its result replaces ``--output``. Works the same under
``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function for ``module.job``."""
    module, _, job = name.partition(".")
    if not job:
        raise SystemExit("give the job as <module>.<job>, e.g. photos.photo_camera_sol_counts")
    fn = getattr(importlib.import_module(f"silverline.plans.{module}"), job, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in silverline.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m silverline", description="Run one silverline job")
    parser.add_argument("job", help="<module>.<job>, e.g. weather.weather_weekday_report")
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder for the result table")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    job(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
