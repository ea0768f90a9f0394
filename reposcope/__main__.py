"""Run one job over a folder of input tables and write its result as parquet.

    spark-submit --py-files reposcope.zip reposcope/__main__.py commit_log /data/feeds /data/out/commit_log
    python -m reposcope commit_log /data/feeds /data/out/commit_log --master "local[8]"
    python -m reposcope --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys

from reposcope.jobs import JOBS
from reposcope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reposcope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.input and args.output) or args.job not in JOBS:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"reposcope-{args.job}")
    JOBS[args.job](spark, args.input).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
