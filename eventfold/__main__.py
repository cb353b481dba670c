"""Run one job from the command line.

    python -m eventfold <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first N rows are printed; with it the result is written as
Parquet to a new folder PATH.  ``python -m eventfold --list`` names every job.

    python -m eventfold serve <tables_dir> --state FOLDER [--database NAME] [--seconds N]

runs the service until it is stopped: new events are applied N seconds after the first one
waits, and SQL finds the tables post and post_tag in the database.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventfold.jobs import audits, authors, log, mutations, projection, recovery, reports, search, streaming, summaries
from eventfold.session import build_session
from eventfold.streaming.service import FLUSH_SECONDS

MODULES = (projection, mutations, log, reports, audits, authors, summaries, streaming, recovery, search)


def available_jobs() -> dict:
    """Every public job: functions of (spark, tables_dir, ...) defined in the job modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--state", help="folder in which the service remembers its progress")
    parser.add_argument("--database", default="default")
    parser.add_argument("--seconds", type=float, default=FLUSH_SECONDS)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job == "serve":
        if not args.tables_dir or not args.state:
            parser.error("serve needs tables_dir and --state")
        streaming.serve(build_session(args.master), args.tables_dir, args.state, args.database, args.seconds)
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
