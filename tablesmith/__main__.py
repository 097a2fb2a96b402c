"""Run one job from the command line: ``python -m tablesmith JOB FOLDER [--show N] [--out PATH]``.

FOLDER holds the tables as ``<name>.parquet``. The result is shown, or written as Parquet to
``--out``. ``python -m tablesmith --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tablesmith.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablesmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    from tablesmith.session import local_session

    spark = local_session()
    df = jobs[args.job](spark, args.folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
