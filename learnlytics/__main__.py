"""Run one job from the command line and write its result as a new Parquet table.

    python -m learnlytics award_badges /data/platform /data/out/badges
    python -m learnlytics completion_leaderboard /data/platform /data/out/top --set k=3
    spark-submit --py-files learnlytics.zip -m learnlytics ...   (or any launcher)

``--list`` prints the jobs with their parameters.  The output path must not exist
yet; the job's result is written there once, never over an existing table.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys

from .plans import jobs
from .session import build_session


def available_jobs() -> dict[str, object]:
    """Job name to function, for every job of :mod:`learnlytics.plans.jobs`."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def job_parameters(job) -> list[str]:
    """Names of what a job can be given besides its tables."""
    return list(inspect.signature(job).parameters)[2:]


def parameter(text: str) -> tuple[str, object]:
    """``NAME=VALUE``, the value as JSON where it is JSON and as text elsewhere."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="learnlytics", description="Run a learnlytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", dest="given",
                        help="a parameter of the job; can be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]} {' '.join(f'[{p}]' for p in job_parameters(fn))}".rstrip())
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    unknown = [name for name, _ in args.given if name not in job_parameters(known[args.job])]
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; see --list")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("learnlytics").setLevel(logging.INFO)
    spark = build_session(args.master)
    known[args.job](spark, args.data_dir, **dict(args.given)).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
