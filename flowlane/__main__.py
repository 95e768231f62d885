"""Command line: list the jobs, or run one over a folder of tables.

    python -m flowlane list
    python -m flowlane run <job> <tables folder> [--output PATH] [--show N]
        [--master URL] [--conf KEY=VALUE ...]

With ``--output`` the result table is written there as Parquet; otherwise its first
rows are shown. Under spark-submit, ship the package with ``--py-files`` and submit
this file.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowlane")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result table here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    run.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                     help="Spark setting, e.g. spark.checkpoint.dir=hdfs:///checkpoints")
    args = parser.parse_args(argv)

    from flowlane.plans.registry import jobs

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {summary}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m flowlane list'", file=sys.stderr)
        return 2
    from flowlane.session import build_session

    settings = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, extra=settings)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
