"""Jobs over the market valuation history: yearly P/E means and figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.dates import parse_obs_date
from quoteflow.operators import clean, landing, metrics, rankings
from quoteflow.schemas import DEFAULT_MARKET
from quoteflow.sources.tables import newest_folder, read_valuation, typed_valuation


def latest_valuation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valuation rows (all markets) of the newest landed date, with ``year``."""
    newest = newest_folder(spark, data_dir, "market_valuation", as_of)
    pe = landing.latest_landing(read_valuation(spark, data_dir, newest), landing.VALUATION_KEYS, as_of)
    return clean.valuation_year(typed_valuation(pe))


def landed_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation rows of the kept run of every date, with ``year``."""
    return landed_valuation_with_dates(spark, data_dir)[0]


def landed_valuation_with_dates(spark: SparkSession, data_dir: str, dates=None) -> tuple[DataFrame, DataFrame]:
    """Landed valuation rows with ``year``, and the landed dates (``snapshot_date``), optionally of some dates only."""
    pe, runs = landing.landed_with_runs(read_valuation(spark, data_dir, dates), landing.VALUATION_KEYS)
    return clean.valuation_year(typed_valuation(pe)), runs.select("snapshot_date")


def _market(df: DataFrame, market: str) -> DataFrame:
    return df.where(F.col("market") == market)


def valuation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing, all markets, with the year taken from the date text."""
    return latest_valuation(spark, data_dir).select(
        "snapshot_date", "market", "date", "index_val", "avg_pe", "year")


def pe_by_year(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
               as_of=None) -> DataFrame:
    """Mean P/E per year of one market's latest landing, not rounded."""
    return metrics.pe_by_year(_market(latest_valuation(spark, data_dir, as_of), market))


def pe_by_year_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pe_by_year(latest_valuation(spark, data_dir), ["market"])


def latest_pe(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
              as_of=None) -> DataFrame:
    """The latest year's mean P/E (not the latest observation), 2 places."""
    return metrics.latest_pe(pe_by_year(spark, data_dir, market, as_of))


def pe_history_range(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET,
                     as_of=None) -> DataFrame:
    """Max, min and unweighted mean of the yearly means, 2 places."""
    return metrics.pe_history_range(pe_by_year(spark, data_dir, market, as_of))


def pe_history_range_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pe_figures(pe_by_year_by_market(spark, data_dir), ["market"])


def pe_first_years(spark: SparkSession, data_dir: str, n: int = 30,
                   market: str = DEFAULT_MARKET) -> DataFrame:
    """Yearly means in ascending year order (NULL year first), cut to the first ``n``."""
    order = [F.col("year").asc_nulls_first()]
    return rankings.top_k(pe_by_year(spark, data_dir, market), order, n,
                          columns=["year", "avg_pe_val"])


def pooled_pe_by_year(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Yearly mean P/E over every landed snapshot pooled (overlaps count per landing)."""
    return metrics.pe_by_year(_market(landed_valuation(spark, data_dir), market))


def pe_history_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market of the latest landing: the current P/E and its percentile in history."""
    pe = latest_valuation(spark, data_dir).withColumn("obs_date", parse_obs_date("date"))
    return metrics.pe_position(pe)
