"""Run a named job over a folder of tables.

    python -m funnelkit list
    python -m funnelkit run <job> <tables folder> [--out <path>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. Set ``spark.checkpoint.dir`` (for example through
``spark-submit --conf``) to the cluster's shared folder; jobs that write keep
their outputs there.
"""

from __future__ import annotations

import argparse
import sys

from funnelkit.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="funnelkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see `python -m funnelkit list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"funnelkit-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
