"""Command-line runner for the jobs.

    spark-submit --py-files quoteflow.zip quoteflow/__main__.py run top_gainers --data /warehouse
    python -m quoteflow run daily_market_summary --data /warehouse --out /exports/summary
    python -m quoteflow daily --data /fetched --work /daily-run

``run`` executes one job of :mod:`quoteflow.plans` by name and either shows
its first rows or writes it as Parquet; ``daily`` runs the weekday job
(land, process, report) with the offline echo generator unless another
generator factory is named as ``module:function``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quoteflow.plans import daily, index, ingest, process, quotes, reports, valuation
from quoteflow.session import ensure_checkpoint_dir

PLAN_MODULES = (quotes, index, valuation, reports, ingest, process, daily)


def find_job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def load_factory(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quoteflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="warehouse folder")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20)
    day = sub.add_parser("daily", help="land, process and report the newest day")
    day.add_argument("--data", required=True)
    day.add_argument("--work", required=True)
    day.add_argument("--generator", default="quoteflow.operators.report:echo_generator")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quoteflow-{args.command}").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.command == "run":
        df = find_job(args.job)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        daily.daily_run_end_to_end(spark, args.data, args.work,
                                   load_factory(args.generator)).show(truncate=False)


if __name__ == "__main__":
    main()
