"""Run one job from the command line.

    python -m lakeshore <job> <tables_dir> [--show N] [--output PATH] [--master URL]

``<tables_dir>`` holds the input tables as ``<name>.parquet``.  The job's
result is shown (``--show``) or written as Parquet to a folder that must not
exist yet (``--output``); stages the job persists go under
``spark.checkpoint.dir``.  ``python -m lakeshore --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from lakeshore.plans import apps, feeds, fleet, flights, quality


def jobs() -> dict:
    """Every runnable job, by name."""
    found = {}
    for module in (flights, apps, fleet, feeds, quality):
        for name in module.__all__:
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the whole result as Parquet to this new folder instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")

    from lakeshore.session import build_session
    from lakeshore.sources import preview

    spark = build_session(args.master, app_name=f"lakeshore-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        preview(result, args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
