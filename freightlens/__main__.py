"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m freightlens list
    spark-submit -m freightlens run freight_rollup --tables s3://bucket/freight --out s3://bucket/out/rollup
"""

from __future__ import annotations

import argparse
import sys

from freightlens.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="freightlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the result (must not exist)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from freightlens.session import get_spark

    spark = get_spark(app_name=f"freightlens-{args.job}")
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
