"""Command-line runner for the batch and streaming jobs.

    python -m storelens ingest      --data DIR --reviews-out PATH --apps-out PATH [--lang en --country et --count 400]
    python -m storelens preprocess  --data DIR --out PATH [--format csv|parquet]
    python -m storelens preprocess  --raw PATH --out PATH [--report PATH]
    python -m storelens incremental --data DIR --out PATH --ledger PATH
    python -m storelens report NAME --data DIR [--out PATH]
    python -m storelens stream JOB  --source DIR --table PATH --checkpoint PATH [--data DIR] [--once]
        JOB: current-reviews, hourly-counts [--final PATH], quarantine, review-log --quarantine PATH

``report`` runs any query of ``storelens.plans`` by name and prints it or,
with ``--out``, writes it as Parquet. The session comes from spark-submit;
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from storelens.operators import cleaning
from storelens.plans import jobs
from storelens.session import build_session
from storelens.sources.tables import read_table
from storelens.streaming import landing

PLAN_MODULES = ["exports", "collection", "apps", "runs", "text", "jobs", "eda"]


def find_query(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"storelens.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="landed payloads to raw_reviews and app_info")
    p.add_argument("--data", required=True)
    p.add_argument("--reviews-out", required=True)
    p.add_argument("--apps-out", required=True)
    p.add_argument("--lang", default="en")
    p.add_argument("--country", default="et")
    p.add_argument("--count", type=int, default=400)

    p = sub.add_parser("preprocess", help="exported or collected records to processed_reviews")
    p.add_argument("--data", help="folder with review_exports")
    p.add_argument("--raw", help="raw review CSV that ingest wrote, instead of --data")
    p.add_argument("--report", help="where to write the quality report (with --raw)")
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="csv")

    p = sub.add_parser("incremental", help="clean export files not yet done")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--ledger", required=True)
    p.add_argument("--commits", type=int, default=1, help="steps after which finished files are recorded")

    p = sub.add_parser("report", help="run a query by name")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out")
    p.add_argument("--rows", type=int, default=50)

    p = sub.add_parser("stream", help="run a streaming job")
    p.add_argument("job", choices=["current-reviews", "hourly-counts", "quarantine", "review-log"])
    p.add_argument("--source", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--data", help="folder with app_registry (current-reviews)")
    p.add_argument("--final", help="settled hours table (hourly-counts)")
    p.add_argument("--quarantine", help="quarantine table (review-log)")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    spark = build_session(f"storelens-{args.command}")

    if args.command == "ingest":
        params = {"lang": args.lang, "country": args.country}
        jobs.ingest_reviews_job(spark, args.data, args.reviews_out, n=args.count, **params)
        jobs.ingest_app_info_job(spark, args.data, args.apps_out, **params)
    elif args.command == "preprocess":
        if args.raw:
            jobs.preprocess_saved_reviews(spark, args.raw, args.out, args.report)
        elif args.data:
            processed = cleaning.preprocess(read_table(spark, args.data, "review_exports"))
            jobs.write_processed_reviews(processed, args.out, fmt=args.format)
        else:
            raise SystemExit("preprocess needs --data or --raw")
    elif args.command == "incremental":
        jobs.incremental_preprocess_files(spark, read_table(spark, args.data, "review_exports"),
                                          args.out, args.ledger, commits=args.commits)
    elif args.command == "report":
        df = find_query(args.name)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "stream":
        once = args.once
        if args.job == "current-reviews":
            if not args.data:
                raise SystemExit("--data (with app_registry) is required for current-reviews")
            q = landing.start_current_reviews(spark, args.source, read_table(spark, args.data, "app_registry"),
                                              args.table, args.checkpoint, available_now=once)
        elif args.job == "hourly-counts":
            q = landing.start_hourly_counts(spark, args.source, args.table, args.checkpoint,
                                            available_now=once, final_path=args.final)
        elif args.job == "review-log":
            if not args.data or not args.quarantine:
                raise SystemExit("--data and --quarantine are required for review-log")
            q = landing.start_review_log(spark, args.source, read_table(spark, args.data, "app_registry"),
                                         args.table, args.quarantine, args.checkpoint, available_now=once)
        else:
            q = landing.start_quarantine(spark, args.source, args.table, args.checkpoint, available_now=once)
        landing.run_to_end(q)
    return 0


if __name__ == "__main__":
    sys.exit(main())
