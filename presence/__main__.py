"""Run one job from the command line and show or save its result.

    python -m presence JOB DATA_DIR [--out PATH] [--rows N] [--cores N]
    python -m presence daily_attendance_strict DATA_DIR --ds 2024-10-15 --table /data/facts/daily
    python -m presence --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from presence.plans.registry import JOBS
from presence.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="presence", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is configured")
    for name, text in (("ds", "day to load"), ("start", "first day of a range"), ("end", "last day of a range")):
        parser.add_argument(f"--{name}", type=dt.date.fromisoformat, help=f"{text}, as YYYY-MM-DD")
    parser.add_argument("--table", help="table that a load keeps; later runs go on with it")
    parser.add_argument("--fact", help="stored fact table that a report reads instead of the swipe log")
    parser.add_argument("--base", help="folder for the tables of a job that keeps several, such as a stream")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder")
    job = JOBS[args.job]
    given = {n: getattr(args, n) for n in ("ds", "start", "end", "table", "fact", "base") if getattr(args, n) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = local_session(cores=args.cores)
    result = job(spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
