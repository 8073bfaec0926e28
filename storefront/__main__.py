"""Command line: run one catalogued query, or the whole report job.

    python -m storefront list
    python -m storefront query NAME SOURCE_DIR [--show N] [--out PATH]
    python -m storefront reports OUTPUT_ROOT LOG_PATH... [--format csv|parquet] [--mode MODE]
    python -m storefront ingest DELIVERY_ROOT TABLE QUARANTINE CHECKPOINT [--continuous]

``reports`` is the batch job: it reads every input path of the log, builds
the event and purchase report suites and writes every report under
``OUTPUT_ROOT``.  ``ingest`` loads the CSV files that landed under
``DELIVERY_ROOT`` since the last run into the typed log ``TABLE`` (broken
lines go to ``QUARANTINE``); with ``--continuous`` it keeps watching.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("storefront").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storefront")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the catalogued queries")
    q = sub.add_parser("query", help="run one catalogued query")
    q.add_argument("name")
    q.add_argument("source_dir")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    r = sub.add_parser("reports", help="write every event and purchase report")
    r.add_argument("output_root")
    r.add_argument("paths", nargs="+")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "resume"])
    g = sub.add_parser("ingest", help="load newly delivered CSV files into the typed log")
    g.add_argument("delivery_root")
    g.add_argument("table")
    g.add_argument("quarantine")
    g.add_argument("checkpoint")
    g.add_argument("--continuous", action="store_true")
    g.add_argument("--interval", default="1 minute")
    args = parser.parse_args(argv)

    from storefront.plans.catalog import QUERIES

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = _session()
    if args.command == "ingest":
        from storefront.streaming.ingest import ingest_available, start_log_ingest

        if args.continuous:
            start_log_ingest(
                spark, args.delivery_root, args.table, args.quarantine, args.checkpoint,
                processing_time=args.interval,
            ).awaitTermination()
        else:
            ingest_available(spark, args.delivery_root, args.table, args.quarantine, args.checkpoint)
        return 0
    if args.command == "query":
        df = QUERIES[args.name](spark, args.source_dir)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    from storefront.plans.runner import read_log, run_store_reports
    from storefront.session import input_bytes, tune_for_input

    tune_for_input(spark, input_bytes(spark, args.paths))
    log = read_log(spark, args.paths, args.format)
    run_store_reports(spark, log, args.output_root, mode=args.mode).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
