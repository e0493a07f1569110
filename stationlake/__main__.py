"""Run one job over a tables folder and write its result as Parquet.

    python -m stationlake JOB TABLES_ROOT OUTPUT [--master local[8]]
    python -m stationlake --list
"""

from __future__ import annotations

import argparse
import inspect

from stationlake.jobs import air_quality, backfill, landing, readings, requests, runs
from stationlake.session import LANDING_ROOT_CONF, build_session

MODULES = [requests, readings, landing, runs, backfill, air_quality]


def available_jobs() -> dict:
    """Every job function ``(spark, root)`` of the jobs modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stationlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--landing-root", default=None, help="lasting folder of landing jobs, found again by later runs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_root or not args.output:
        parser.error("give a job name (see --list), a tables folder and an output path")
    spark = build_session(args.master)
    if args.landing_root:
        spark.conf.set(LANDING_ROOT_CONF, args.landing_root)
    jobs[args.job](spark, args.tables_root).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
