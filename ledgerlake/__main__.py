"""Run one report or job over a folder of tables from the command line.

    python -m ledgerlake positions /data/portfolio --show 20
    python -m ledgerlake refresh_and_value /data/portfolio --out /shared/history-2025-01-01
    python -m ledgerlake --list

The folder holds the tables as ``<name>.parquet``.  ``--out`` writes the
result as Parquet (to a new location); otherwise rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlake.plans import folder_jobs


def available() -> dict:
    return {
        name[: -len("_in")]: getattr(folder_jobs, name)
        for name in sorted(dir(folder_jobs))
        if name.endswith("_in") and callable(getattr(folder_jobs, name))
    }


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if not args.root:
        parser.error("the folder of tables is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        from ledgerlake.sources.tables import write_table

        write_table(result, args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
