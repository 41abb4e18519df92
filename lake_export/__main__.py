"""Command line: export one window, or run a table of export requests.

    python -m lake_export export --lake s3a://bucket/lake --dataset refunds \\
        --start 2024-01-10T00:00:00Z --end 2024-01-12T00:00:00Z --dest s3a://bucket/exports
    python -m lake_export requests --lake ... --requests path/to/requests.parquet --dest ...

The session is the one ``SparkSession.builder.getOrCreate()`` finds (settings from
spark-defaults.conf or PYSPARK_SUBMIT_ARGS); nothing here changes its settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from .functions.window import TimeWindow


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lake_export", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    e = sub.add_parser("export", help="export one dataset preset for a time window")
    e.add_argument("--lake", required=True, help="lake root holding one folder per dataset")
    e.add_argument("--dataset", required=True, help="preset name (case-sensitive)")
    e.add_argument("--start", required=True, help="ISO-8601 zoned instant on a whole hour")
    e.add_argument("--end", required=True, help="ISO-8601 zoned instant on a whole hour")
    e.add_argument("--dest", required=True, help="destination root for CSV folders and the manifest")
    e.add_argument("--replace-key", default=None, help="filter column; defaults to the scan key")
    e.add_argument("--run-id", default=None)
    e.add_argument("--schema", default="lake", help="destination schema, recorded in the manifest")
    e.add_argument("--table", default=None, help="destination table; defaults to the dataset's own name")
    e.add_argument("--dialect", default="default", choices=["default", "lossless"])
    r = sub.add_parser("requests", help="run a table of export requests")
    r.add_argument("--lake", required=True)
    r.add_argument("--requests", required=True, help="Parquet table of export requests")
    r.add_argument("--dest", required=True)
    for command in (e, r):
        command.add_argument("--warehouse", default=None, help="root of warehouse datasets, if not the lake's")
    r.add_argument("--as-of", default=None, help="instant that counts as now (default: now)")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the command in the current session, print a JSON summary."""
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.getOrCreate()
    roots = {"lake": args.lake, "warehouse": args.warehouse or args.lake}
    if args.command == "export":
        from .plans.export import export_dataset

        window = TimeWindow.parse(args.start, args.end)
        res = export_dataset(spark, roots, args.dataset, window, args.dest, run_id=args.run_id,
                             replace_key=args.replace_key, csv_dialect=args.dialect,
                             schema_name=args.schema, table_name=args.table)
        print(json.dumps({"folder": res.folder, "csv_file": res.csv_file, "rows_before": res.rows_before,
                          "rows_after": res.rows_after, "min_key": res.min_key, "max_key": res.max_key}))
        return 0
    from .plans.batch import run_request_batch

    as_of = dt.datetime.now(dt.timezone.utc)
    if args.as_of:
        from .functions.window import parse_instant

        as_of = parse_instant(args.as_of)
    out = run_request_batch(spark, roots, spark.read.parquet(args.requests), args.dest, as_of=as_of)
    summary = out.groupBy("reason").count().collect()
    print(json.dumps({(r["reason"] or "exported"): r["count"] for r in summary}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
