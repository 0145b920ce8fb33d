"""Command-line entry points for the load jobs, for ``spark-submit``.

    spark-submit --py-files adfunnel.zip -m adfunnel.cli \\
        --tables hdfs:///warehouse/ads backfill --subject customer \\
        --begin 2024-03-01 --end 2024-03-08 --target hdfs:///warehouse/dw/customer

Targets are paths, or catalog tables when given as ``table:<name>``. The
session comes from the submit configuration; nothing here sets a master.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adfunnel.operators.sinks import DEFAULT_FILES_PER_DAY, CatalogTable
from adfunnel.plans import loads
from adfunnel.schema import SUBJECTS


def _target(value: str):
    return CatalogTable(value[len("table:"):]) if value.startswith("table:") else value


def _targets(values: list[str]) -> dict:
    out = {}
    for item in values:
        name, _, target = item.partition("=")
        if name not in SUBJECTS or not target:
            raise SystemExit(f"--targets expects subject=target for {sorted(SUBJECTS)}, got {item!r}")
        out[name] = _target(target)
    missing = set(SUBJECTS) - set(out)
    if missing:
        raise SystemExit(f"--targets is missing {sorted(missing)}")
    return out


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adfunnel", description=__doc__.splitlines()[0])
    p.add_argument("--tables", required=True, help="folder holding release_log.parquet and the other tables; "
                   "for loads, splits and backfills also the log itself as table:<name>")
    p.add_argument("--as-of", default=None, help="date for ages (default: today)")
    p.add_argument("--files-per-day", type=int, default=DEFAULT_FILES_PER_DAY)
    sub = p.add_subparsers(dest="command", required=True)

    one = sub.add_parser("load", help="replace one day of one subject table")
    one.add_argument("--subject", choices=sorted(SUBJECTS), required=True)
    one.add_argument("--day", required=True)
    one.add_argument("--target", required=True)

    rng = sub.add_parser("backfill", help="reload a day range of one subject table")
    rng.add_argument("--subject", choices=sorted(SUBJECTS), required=True)
    rng.add_argument("--begin", required=True)
    rng.add_argument("--end", required=True)
    rng.add_argument("--target", required=True)
    rng.add_argument("--include-end", action="store_true")
    rng.add_argument("--per-day", action="store_true", help="one job per day; report failed days at the end")

    split = sub.add_parser("split", help="reload a day range of all four subject tables from one read")
    split.add_argument("--begin", required=True)
    split.add_argument("--end", required=True)
    places = split.add_mutually_exclusive_group(required=True)
    places.add_argument("--root", help="folder for all four tables, which are then written in one pass")
    places.add_argument("--targets", nargs=4, metavar="SUBJECT=TARGET")

    queue = sub.add_parser("requests", help="carry out every queued reload request")
    queue.add_argument("--targets", nargs=4, required=True, metavar="SUBJECT=TARGET")
    queue.add_argument("--rejections", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"adfunnel-{args.command}").getOrCreate()
    if args.command == "load":
        out = loads.load_subject_day(spark, _target(args.tables), args.subject, args.day, _target(args.target), args.as_of,
                                     args.files_per_day)
        print(f"{args.subject} {args.day}: {out.count()} rows")
    elif args.command == "backfill":
        out = loads.backfill_subject(spark, _target(args.tables), args.subject, args.begin, args.end, _target(args.target),
                                     args.as_of, args.include_end, args.files_per_day, args.per_day)
        print(f"{args.subject} {args.begin}..{args.end}: {out.count()} rows")
    elif args.command == "split":
        report = loads.backfill_all_subjects(spark, _target(args.tables), args.begin, args.end, args.root or _targets(args.targets),
                                             args.as_of, files_per_day=args.files_per_day)
        for r in report.orderBy("subject", "bdp_day").collect():
            print(f"{r['subject']} {r['bdp_day']}: {r['rows_written']} rows")
    else:
        report = loads.run_load_requests(spark, args.tables, _targets(args.targets), args.rejections, args.as_of,
                                         args.files_per_day)
        print(f"{report.count()} request days loaded")
    return 0


if __name__ == "__main__":
    sys.exit(main())
