"""Jobs over the quote cross-sections: snapshot selection, cleaning, breadth,
rankings, closing quotes, quarantine and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import clean, history, landing, metrics, rankings
from quoteflow.schemas import QUOTE_COLUMNS
from quoteflow.session import shared_work_dir
from quoteflow.sources.tables import newest_folder, read_quotes


def landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows of the kept run of every date."""
    return landing.landed(read_quotes(spark, data_dir), landing.QUOTE_KEYS)


def latest_quotes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quote rows of the newest landed date on or before ``as_of``."""
    newest = newest_folder(spark, data_dir, "spot_quotes", as_of)
    return landing.latest_landing(read_quotes(spark, data_dir, newest), landing.QUOTE_KEYS, as_of)


def latest_quote_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The newest landed quote snapshot on or before ``as_of``, vendor text unchanged."""
    return latest_quotes(spark, data_dir, as_of).select("snapshot_date", *QUOTE_COLUMNS)


def filter_required_quotes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest snapshot without quotes whose raw code or raw price is missing."""
    return clean.filter_required(latest_quotes(spark, data_dir, as_of)).select(
        "snapshot_date", *QUOTE_COLUMNS)


def clean_quotes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cleaned quotes of the latest snapshot: six columns, four as numbers."""
    return clean.clean_quotes(latest_quotes(spark, data_dir, as_of))


def quotes_with_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cleaned quotes of the latest snapshot that have a change figure."""
    return clean.with_change(clean_quotes(spark, data_dir, as_of))


def closing_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closing quote per security and date from the date's kept run."""
    return history.closing_quotes(landed_quotes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Securities rising, falling and unchanged in the latest snapshot."""
    return metrics.market_breadth(quotes_with_change(spark, data_dir, as_of))


def mean_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Equal-weighted mean change of the latest snapshot."""
    return metrics.mean_change(quotes_with_change(spark, data_dir, as_of))


def top_gainers(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` largest changes of the latest snapshot (on or before ``as_of``)."""
    return rankings.top_gainers(clean_quotes(spark, data_dir, as_of), k)


def top_losers(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` lowest changes, missing changes first."""
    return rankings.top_losers(clean_quotes(spark, data_dir, as_of), k)


def top_turnover(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` largest turnovers."""
    return rankings.top_turnover(clean_quotes(spark, data_dir, as_of), k)


def report_leaderboards(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """The report's gainers, losers and turnover boards for the latest snapshot."""
    return rankings.report_boards(quotes_with_change(spark, data_dir, as_of), k)


# ------------------------------------------------------------ every date

def daily_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_quotes(landed_quotes(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth and mean change for every landed date with quotes that have a change."""
    quotes = clean.with_change(daily_clean_quotes(spark, data_dir))
    return metrics.market_summary(quotes, ["snapshot_date"])


def daily_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed date, quotes counted per direction and change band."""
    quotes = clean.with_change(daily_clean_quotes(spark, data_dir))
    return metrics.change_bands(quotes, ["snapshot_date"])


def daily_top_gainers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_gainers(daily_clean_quotes(spark, data_dir), k, ["snapshot_date"])


def daily_top_losers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_losers(daily_clean_quotes(spark, data_dir), k, ["snapshot_date"])


def daily_top_turnover(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_turnover(daily_clean_quotes(spark, data_dir), k, ["snapshot_date"])


def daily_report_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    quotes = clean.with_change(daily_clean_quotes(spark, data_dir))
    return rankings.report_boards(quotes, k, ["snapshot_date"])


# ------------------------------------------------------------ pooled dates

def pooled_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth and mean change over every landed date pooled, as one cross-section."""
    return metrics.market_summary(clean.with_change(daily_clean_quotes(spark, data_dir)))


def pooled_top_gainers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top gainers over all landed dates pooled; ties end on the earlier date."""
    order = (*rankings.gainers_order(), F.col("snapshot_date").asc())
    return rankings.top_k(daily_clean_quotes(spark, data_dir), order, k,
                          columns=["snapshot_date", "code", "name", "change_pct"])


# ------------------------------------------------------------ data quality

def quarantine_bad_quotes(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write landed quote rows unusable for analysis to their own table and return it.

    Each row has its first failing reason.  An earlier table in ``out_dir`` is replaced.
    """
    out_dir = out_dir or shared_work_dir(spark, "quarantined-quotes")
    bad = clean.quarantine_quotes(landed_quotes(spark, data_dir))
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed date: exact row and NULL-code counts, estimated distinct codes."""
    return metrics.approx_profile(landed_quotes(spark, data_dir))


def turnover_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per landed date, the share of turnover taken by the ``k`` largest quotes."""
    return metrics.turnover_concentration(daily_clean_quotes(spark, data_dir), k)
