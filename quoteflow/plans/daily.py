"""The weekday run: land, clean and analyse, then report the newest day.

Each step can be repeated safely, so rerunning after a stop resumes:
landing skips dates already stored, the exports are replaced, and the
report step keeps a date's existing document, publishes a stored usable
draft if there is one, and only calls the generator otherwise.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import report
from quoteflow.operators.joins import materialize_counted
from quoteflow.plans import ingest, process, reports
from quoteflow.session import shared_work_dir
from quoteflow.sources import sinks
from quoteflow.sources.tables import landed_dates, read_drafts


def daily_run_end_to_end(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         make_generator: Callable = report.echo_generator,
                         model: str = "offline") -> DataFrame:
    """Land the three datasets, process the newest landing, and report it.

    ``data_dir`` holds the fetched datasets and stored drafts; everything the
    run writes goes under ``work_dir``: ``warehouse`` (landed tables),
    ``processed`` (exports) and ``reports`` (one document per date).
    Returns the newest day's document.
    """
    work = (work_dir or shared_work_dir(spark, "daily-run")).rstrip("/")
    warehouse = ingest.land_all(spark, data_dir, f"{work}/warehouse")
    process.process_market_snapshot(spark, warehouse, f"{work}/processed")

    reports_dir = f"{work}/reports"
    newest = landed_dates(spark, warehouse, "spot_quotes")[-1:]
    if set(newest) & set(reports.unpublished_dates(spark, warehouse, reports_dir)):
        stored, found = materialize_counted(
            report.newest_usable_drafts(read_drafts(spark, data_dir, required=False).where(F.col("report_date").isin(newest))))
        if not found:
            prompts = report.build_prompts(reports.stats_digest_daily(spark, warehouse, dates=newest))
            stored, _ = materialize_counted(report.generate(prompts, make_generator, model).where(report.usable()))
        sinks.write_documents(report.report_document(stored), reports_dir)
    return sinks.read_documents(spark, reports_dir).where(F.col("report_date").isin(newest))
