"""Command line: ``python -m starloom refresh SOURCE_DIR`` runs the whole
warehouse load; ``python -m starloom show NAME SOURCE_DIR`` prints one job's
result (any function of ``starloom.plans.analytics`` or ``starloom.plans.checks``)."""

from __future__ import annotations

import argparse

from starloom.plans import analytics, checks, loads
from starloom.session import WAREHOUSE_CONF, build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; the cluster default when omitted")
    parser.add_argument("--as-of", default=None, help="run date (yyyy-MM-dd) for ages, recency and future dates")
    parser.add_argument("--root", default=None, help="warehouse root folder for the layer tables")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load bronze, silver and gold, then run both check suites")
    refresh.add_argument("source_dir")
    show = sub.add_parser("show", help="print the result of one analytic job or check")
    show.add_argument("name")
    show.add_argument("source_dir")
    show.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.root:
        spark.conf.set(WAREHOUSE_CONF, args.root)
    if args.command == "refresh":
        loads.warehouse_refresh(spark, args.source_dir, args.as_of).show(50, truncate=False)
        return
    job = getattr(analytics, args.name, None) or getattr(checks, args.name, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.name}")
    job(spark, args.source_dir, args.as_of).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
