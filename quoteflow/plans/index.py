"""Jobs over the index bars: returns, trailing history, range statistics and
the merged bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.numeric import to_number
from quoteflow.operators import clean, history, landing, metrics
from quoteflow.schemas import BAR_NUMERIC, DEFAULT_INDEX
from quoteflow.sources.tables import newest_folder, read_bars, typed_bars


def landed_bars(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """Bar rows of the kept run of every (date, symbol), optionally one symbol."""
    bars = read_bars(spark, data_dir)
    if symbol is not None:
        bars = bars.where(F.col("symbol") == symbol)
    return landing.landed(bars, landing.BAR_KEYS)


def latest_bars(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_INDEX,
                as_of=None) -> DataFrame:
    """Bar rows of one symbol's newest landing on or before ``as_of``."""
    newest = newest_folder(spark, data_dir, "index_bars", as_of, symbol=symbol)
    return landing.latest_landing(read_bars(spark, data_dir, newest), landing.BAR_KEYS, as_of,
                                  where=F.col("symbol") == symbol)


def index_bar_change_pct(spark: SparkSession, data_dir: str,
                         symbol: str = DEFAULT_INDEX, as_of=None) -> DataFrame:
    """Bars of the symbol's latest landing with the same-day return added."""
    bars = typed_bars(latest_bars(spark, data_dir, symbol, as_of))
    return clean.bar_change_pct(bars).select(
        "snapshot_date", "symbol", "date", *BAR_NUMERIC, "change_pct")


def trailing_index_history(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_INDEX,
                           as_of=None) -> DataFrame:
    """One index's bars for the 365 days up to ``as_of`` from its newest landing by then."""
    bars = latest_bars(spark, data_dir, symbol, as_of)
    end = F.col("snapshot_date") if as_of is None else F.lit(as_of).cast("date")
    kept = history.trailing_window(bars, end, 365)
    return kept.select("symbol", F.col("_bar_date").alias("date"),
                       *[to_number(c).alias(c) for c in BAR_NUMERIC])


def index_range_stats(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_INDEX,
                      as_of=None) -> DataFrame:
    """Close range and mean same-day return of the symbol's latest landing."""
    bars = clean.bar_change_pct(typed_bars(latest_bars(spark, data_dir, symbol, as_of)))
    return metrics.index_range_stats(bars)


def index_range_stats_daily(spark: SparkSession, data_dir: str,
                            symbol: str = DEFAULT_INDEX) -> DataFrame:
    """Index statistics of every landed snapshot of one symbol, one row per date."""
    bars = clean.bar_change_pct(typed_bars(landed_bars(spark, data_dir, symbol)))
    return metrics.index_range_stats(bars, ["snapshot_date"])


def index_range_stats_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index statistics of every symbol's latest landing."""
    newest = landing.latest_landing_per_key(read_bars(spark, data_dir), landing.BAR_KEYS)
    bars = clean.bar_change_pct(typed_bars(newest))
    return metrics.index_range_stats(bars, ["symbol", "snapshot_date"])


def pooled_index_range_stats(spark: SparkSession, data_dir: str,
                             symbol: str = DEFAULT_INDEX) -> DataFrame:
    """Index statistics over every landed bar of one symbol, repeats included."""
    bars = clean.bar_change_pct(typed_bars(landed_bars(spark, data_dir, symbol)))
    return metrics.index_range_stats(bars)


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bar history: newest landing wins per (symbol, bar_date)."""
    rows = history.bar_history_rows(landed_bars(spark, data_dir))
    return history.merge_bar_history(rows)


def index_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day return of every bar of the merged history."""
    return history.daily_returns(bar_history(spark, data_dir))


def index_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar of the merged history with its running peak close and drawdown."""
    return history.drawdowns(bar_history(spark, data_dir))


def index_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar, how many landings carried it and how its volume and amount moved."""
    return history.bar_revisions(history.bar_history_rows(landed_bars(spark, data_dir)))
