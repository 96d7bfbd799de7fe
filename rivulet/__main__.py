"""Command line: ``python -m rivulet list`` and
``python -m rivulet run JOB --tables DIR --out DIR [--format parquet|csv]``."""

from __future__ import annotations

import argparse
import sys

from rivulet.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master; default: from the environment")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    from rivulet.operators.sinks import write_delimited
    from rivulet.session import build_session
    spark = build_session(master=args.master, app_name=f"rivulet-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.format == "csv":
        write_delimited(result, args.out, sep="|")
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
