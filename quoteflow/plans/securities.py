"""Jobs over the closing quotes of all landed dates: weekly bars, risk and sector flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import securities
from quoteflow.plans.quotes import landed_quotes
from quoteflow.sources.tables import read_sectors


def weekly_security_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, close, high, low, volume and turnover of every security."""
    closing = securities.closing_numbers(landed_quotes(spark, data_dir),
                                         ("price", "open", "high", "low", "volume", "amount"))
    return securities.weekly_bars(closing)


def security_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, market sensitivity and deepest fall of every security."""
    return securities.risk_profile(securities.closing_numbers(landed_quotes(spark, data_dir), ("price", "change_pct")))


def daily_sector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sectors rose on each date, and how their share of turnover moved."""
    closing = securities.closing_numbers(landed_quotes(spark, data_dir), ("change_pct", "amount"))
    return securities.sector_flows(securities.with_sector(closing, read_sectors(spark, data_dir)))
