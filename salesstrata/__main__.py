"""Command line: refresh an environment, run the layered stream, or show a report.

    python -m salesstrata refresh --landing DIR --catalog C --schema S [--location DIR]
                                  [--comments PARQUET] [--resume] [--report-only]
    python -m salesstrata refresh-environment NAME --environments PARQUET [--landing-root DIR]
                                  [--location DIR] [--comments PARQUET] [--resume] [--report-only]
    python -m salesstrata stream --landing DIR --out DIR --checkpoint DIR
                                 [--files-per-batch N] [--every "5 minutes"]
    python -m salesstrata report NAME --tables DIR [--output DIR]

The Spark session comes from the environment (spark-submit or defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesstrata.operators.gate import GateFailure
from salesstrata.plans import batch, pipeline
from salesstrata.sources.tables import Namespace
from salesstrata.streaming import refresh

REPORTS = sorted(
    name
    for name, fn in vars(batch).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == batch.__name__
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m salesstrata")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load CSV files to bronze, silver and gold, then gate")
    r.add_argument("--landing", required=True)
    r.add_argument("--catalog", required=True)
    r.add_argument("--schema", required=True)
    e = sub.add_parser("refresh-environment", help="refresh an environment by its name")
    e.add_argument("name")
    e.add_argument("--environments", required=True, help="Parquet table of names, catalogs, schemas and landing folders")
    e.add_argument("--landing-root", default="", help="folder that the landing paths of the table start from")
    for p_refresh in (r, e):
        p_refresh.add_argument("--location")
        p_refresh.add_argument("--comments", help="Parquet table of table and column comments")
        p_refresh.add_argument("--resume", action="store_true", help="keep layers finished for the same input")
        p_refresh.add_argument("--report-only", action="store_true", help="print the gate report instead of failing")
    s = sub.add_parser("stream", help="keep bronze, silver and gold current as files land")
    s.add_argument("--landing", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--files-per-batch", type=int, default=8)
    s.add_argument("--every", help="processing-time trigger; default: process what has landed, then stop")
    q = sub.add_parser("report", help="run one batch report over a folder of tables")
    q.add_argument("name", choices=REPORTS)
    q.add_argument("--tables", required=True)
    q.add_argument("--output", help="write the result as Parquet to a new folder instead of printing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"salesstrata-{args.command}").getOrCreate()
    if args.command in ("refresh", "refresh-environment"):
        comments = (
            pipeline.Comments.from_frame(spark.read.parquet(args.comments)) if args.comments else pipeline.Comments()
        )
        options = {"location": args.location, "resume": args.resume, "fail": not args.report_only}
        try:
            if args.command == "refresh":
                ns = Namespace(args.catalog, args.schema)
                report = pipeline.refresh_environment(spark, args.landing, ns, comments, **options)
            else:
                environments = spark.read.parquet(args.environments)
                report = pipeline.refresh_named_environment(
                    spark, args.name, environments, comments, args.landing_root, **options
                )
        except GateFailure as e:
            e.report.show(truncate=False)
            print(e, file=sys.stderr)
            return 1
        report.show(truncate=False)
        return 0
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        q = refresh.layered_refresh_stream(
            spark, args.landing, args.out, args.checkpoint, args.files_per_batch, trigger
        )
        q.awaitTermination()
        return 0
    df = getattr(batch, args.name)(spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
