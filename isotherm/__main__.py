"""Run one job from the command line (also under spark-submit).

    python -m isotherm JOB DATA_DIR [--output PATH] [--show N] [--master URL]
    python -m isotherm --list

The job's result is written as Parquet to ``--output`` (which must not exist) or,
without ``--output``, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from isotherm.plans import (basics, charts, climate, composition, deviation, files, grids, landing, models, quality,
                            refresh, spatial, stations, steps)
from isotherm.session import apply_recommended_settings

PLAN_MODULES = [deviation, composition, refresh, climate, spatial, stations, grids, basics, quality, charts, landing, files,
                models, steps]


def available_jobs() -> dict:
    """Every function ``job(spark, data_dir)`` defined in the plan modules."""
    jobs = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m isotherm", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0]}" for n, f in sorted(jobs.items())))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    builder = SparkSession.builder.appName(f"isotherm-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    apply_recommended_settings(spark)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
