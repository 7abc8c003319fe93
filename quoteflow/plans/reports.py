"""Report jobs: headline figures, digests, prompts, generation and documents."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import clean, landing, metrics, rankings, report, review
from quoteflow.operators.joins import asof_dates, broadcast_if_small, materialize_counted
from quoteflow.plans.quotes import latest_quotes
from quoteflow.plans.valuation import landed_valuation_with_dates
from quoteflow.schemas import DEFAULT_INDEX, DEFAULT_MARKET
from quoteflow.session import shared_work_dir
from quoteflow.sources import sinks
from quoteflow.sources.paths import partition_values
from quoteflow.sources.tables import landed_dates, read_bars, read_drafts, read_quotes, read_valuation

METRIC_COLUMNS = ("report_date", "valuation_date", "up_count", "down_count", "flat_count",
                  "avg_change", "latest_pe", "pe_max", "pe_min", "pe_mean")


def valuation_asof_pairing(spark: SparkSession, data_dir: str,
                           symbol: str = DEFAULT_INDEX) -> DataFrame:
    """For each quote date, the newest valuation and bar landings on or before it."""
    quote_dates, _ = materialize_counted(read_quotes(spark, data_dir).select(
        F.col("snapshot_date").alias("report_date")).distinct())
    val_dates = read_valuation(spark, data_dir).select("snapshot_date")
    bar_dates = read_bars(spark, data_dir).where(F.col("symbol") == symbol).select("snapshot_date")
    val = asof_dates(quote_dates, "report_date", val_dates, "snapshot_date", "valuation_date")
    bars = asof_dates(quote_dates, "report_date", bar_dates, "snapshot_date", "bars_date")
    return val.join(bars, "report_date").select("report_date", "valuation_date", "bars_date")


def valuation_figures(valuation: DataFrame, market: str = DEFAULT_MARKET) -> DataFrame:
    """Headline P/E figures of every valuation landing of one market."""
    yearly = metrics.pe_by_year(valuation.where(F.col("market") == market), ["snapshot_date"])
    return metrics.pe_figures(yearly, ["snapshot_date"]).withColumnRenamed(
        "snapshot_date", "valuation_date")


def report_metrics(report_dates: DataFrame, quotes: DataFrame, valuation: DataFrame,
                   valuation_dates: DataFrame | None = None,
                   market: str = DEFAULT_MARKET) -> DataFrame:
    """Headline figures per report date.

    ``report_dates`` lists the dates (``report_date``); ``quotes`` are cleaned
    quotes with a change figure; ``valuation`` is landed valuation with
    ``year``; ``valuation_dates`` lists its landed dates (derived from
    ``valuation`` when not given).  Each date takes the newest valuation
    landing on or before it.  All inputs to the joins are per-date tables.
    """
    if valuation_dates is None:
        valuation_dates = valuation.select("snapshot_date")
    summary = metrics.market_summary(quotes, ["snapshot_date"]).withColumnRenamed(
        "snapshot_date", "report_date")
    return metrics.headline_metrics(report_dates, summary, valuation_dates,
                                    valuation_figures(valuation, market))


def market_valuation_figures(valuation: DataFrame) -> DataFrame:
    """Headline P/E figures of every valuation landing, one row per market."""
    keys = ["snapshot_date", "market"]
    yearly = metrics.pe_by_year(valuation, keys)
    return metrics.pe_figures(yearly, keys).withColumnRenamed("snapshot_date", "valuation_date")


def report_metrics_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's four P/E figures for every market segment and landed quote date.

    Each quote date takes the newest valuation landing on or before it, as
    the daily figures do, and gets one row per market of that landing.  A
    date with no valuation landing before it keeps one row with NULL market
    and figures.  Only per-date and per-(date, market) tables are joined.
    """
    _, quote_runs = landing.landed_with_runs(read_quotes(spark, data_dir), landing.QUOTE_KEYS)
    valuation, valuation_dates = landed_valuation_with_dates(spark, data_dir)
    pairs = asof_dates(quote_runs.select(F.col("snapshot_date").alias("report_date")),
                       "report_date", valuation_dates, "snapshot_date", "valuation_date")
    return pairs.join(market_valuation_figures(valuation), "valuation_date", "left").select(
        "report_date", "valuation_date", "market", "latest_pe", "pe_max", "pe_min", "pe_mean")


def _valuation_needed(spark: SparkSession, data_dir: str, dates: Sequence[date]) -> list[date]:
    """The valuation landings that reports of ``dates`` use: for each, the newest by then."""
    landed = landed_dates(spark, data_dir, "market_valuation")
    return sorted({landed[at - 1] for at in (bisect_right(landed, day) for day in dates) if at})


def _daily_inputs(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None):
    """Usable quotes of every landed date, the report dates, landed valuation and its dates.

    With ``dates``, only these dates' quotes and the valuation they need are read.
    """
    rows, runs = landing.landed_with_runs(read_quotes(spark, data_dir, dates), landing.QUOTE_KEYS)
    quotes = clean.with_change(clean.clean_quotes(rows))
    report_dates = runs.select(F.col("snapshot_date").alias("report_date"))
    needed = None if dates is None else _valuation_needed(spark, data_dir, dates)
    valuation, valuation_dates = landed_valuation_with_dates(spark, data_dir, needed)
    return quotes, report_dates, valuation, valuation_dates


def report_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline figure of the report for each landed quote date."""
    quotes, dates, valuation, valuation_dates = _daily_inputs(spark, data_dir)
    return report_metrics(dates, quotes, valuation, valuation_dates).select(*METRIC_COLUMNS)


def render_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Text tables of the report's three boards for the latest quote date."""
    quotes = clean.with_change(clean.clean_quotes(latest_quotes(spark, data_dir)))
    return report.board_texts(rankings.report_boards(quotes, k))


def _digests(report_dates: DataFrame, quotes: DataFrame, valuation: DataFrame,
             k: int, valuation_dates: DataFrame | None = None) -> DataFrame:
    figures = report_metrics(report_dates, quotes, valuation, valuation_dates)
    boards = rankings.report_boards(quotes, k, ["snapshot_date"]).withColumnRenamed(
        "snapshot_date", "report_date")
    texts = report.board_texts(boards, report_dates, ["report_date"])
    return report.stats_digest(figures, texts, k)


def stats_digest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The report digest of the latest landed quote date."""
    return stats_digest_daily(spark, data_dir, k, landed_dates(spark, data_dir, "spot_quotes")[-1:])


def stats_digest_daily(spark: SparkSession, data_dir: str, k: int = 10,
                       dates: Sequence[date] | None = None) -> DataFrame:
    """The report digest of every landed quote date, or of ``dates`` only."""
    quotes, report_dates, valuation, valuation_dates = _daily_inputs(spark, data_dir, dates)
    return _digests(report_dates, quotes, valuation, k, valuation_dates)


def build_report_prompts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The chat request for every landed quote date."""
    return report.build_prompts(stats_digest_daily(spark, data_dir, k))


def generate_narratives(spark: SparkSession, data_dir: str,
                        make_generator: Callable = report.echo_generator,
                        model: str = "offline", temperature: float = 0.7,
                        max_tokens: int = 1024) -> DataFrame:
    """Narratives from a caller-supplied generator for every landed quote date."""
    return report.generate(build_report_prompts(spark, data_dir), make_generator,
                           model, temperature, max_tokens)


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored draft as a dated Markdown document."""
    return report.report_document(read_drafts(spark, data_dir))


def write_report_documents(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Publish each date's newest usable draft as its Markdown document."""
    out_dir = out_dir or shared_work_dir(spark, "reports")
    chosen = report.newest_usable_drafts(read_drafts(spark, data_dir))
    saved, _ = materialize_counted(report.report_document(chosen))
    sinks.write_documents(saved, out_dir)
    written = sinks.read_documents(spark, out_dir)
    return written.join(saved.select("report_date", "generated_at"), "report_date").select(
        "report_date", "generated_at", "document")


def pending_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote dates that have no usable draft yet."""
    dates = read_quotes(spark, data_dir).select(
        F.col("snapshot_date").alias("report_date")).distinct()
    done = read_drafts(spark, data_dir).where(report.usable()).select("report_date").distinct()
    return dates.join(broadcast_if_small(done), "report_date", "left_anti")


def unpublished_dates(spark: SparkSession, data_dir: str, out_dir: str) -> list[date]:
    """Landed quote dates without a document under ``out_dir``, ascending.

    Both lists come from folder names where tables have them, before any quote is read.
    """
    done = {day for (day,) in partition_values(spark, out_dir, ["report_date"])}
    return [day for day in landed_dates(spark, data_dir, "spot_quotes") if str(day) not in done]


def daily_report_job(spark: SparkSession, data_dir: str,
                     make_generator: Callable = report.echo_generator,
                     out_dir: str | None = None, model: str = "offline",
                     temperature: float = 0.7, max_tokens: int = 1024) -> DataFrame:
    """Generate and save one dated Markdown report for each quote date.

    Dates that already have a document in ``out_dir`` are left out before
    anything is computed, so a run after one new day reads that day's quotes
    only.  Narratives are generated once, checkpointed, and then written.
    """
    out_dir = out_dir or shared_work_dir(spark, "reports")
    dates = unpublished_dates(spark, data_dir, out_dir)
    if dates:
        prompts = report.build_prompts(stats_digest_daily(spark, data_dir, dates=dates))
        drafts, _ = materialize_counted(
            report.generate(prompts, make_generator, model, temperature, max_tokens)
            .where(report.usable()))  # a blank reply is not published, so the next run asks again
        sinks.write_documents(report.report_document(drafts), out_dir)
    return sinks.read_documents(spark, out_dir)


def report_backfill(spark: SparkSession, data_dir: str,
                    make_generator: Callable = report.echo_generator,
                    out_dir: str | None = None, model: str = "offline",
                    temperature: float = 0.7, max_tokens: int = 1024,
                    dates_per_batch: int = 1) -> DataFrame:
    """Generate missing reports in date order, each batch written before the next.

    Missing means: no usable stored draft and no document in ``out_dir``.
    Digests of the missing dates are computed in one job and checkpointed; the
    loop then only generates and writes, ``dates_per_batch`` dates at a time, so a
    stopped backfill resumes after the last written date.
    """
    out_dir = out_dir or shared_work_dir(spark, "backfill")
    drafted = {r.report_date for r in read_drafts(spark, data_dir).where(report.usable())
               .select("report_date").distinct().collect()}
    dates = [day for day in unpublished_dates(spark, data_dir, out_dir) if day not in drafted]
    if dates:
        digests, _ = materialize_counted(stats_digest_daily(spark, data_dir, dates=dates))
    for start in range(0, len(dates), dates_per_batch):
        batch = dates[start:start + dates_per_batch]
        chosen = digests.where(F.col("report_date").isin(batch))
        drafts = report.generate(report.build_prompts(chosen), make_generator, model,
                                 temperature, max_tokens).where(report.usable())
        sinks.write_documents(report.report_document(drafts), out_dir)
    return sinks.read_documents(spark, out_dir)


def check_report_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every draft's length and stated figures, and which of these disagree with the day's data."""
    return review.check_drafts(read_drafts(spark, data_dir), report_metrics_daily(spark, data_dir))


def outdated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published reports that were generated before their data had arrived."""
    return review.outdated_reports(read_drafts(spark, data_dir), read_quotes(spark, data_dir), read_valuation(spark, data_dir))
