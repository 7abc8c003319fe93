"""Build small warehouse folders from hand-written rows for tests.

All security names, codes and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

QUOTE_SCHEMA = (
    "snapshot_date date, run_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "code string, name string, price string, change_amt string, change_pct string, bid string, "
    "ask string, prev_close string, open string, high string, low string, volume string, "
    "amount string, ts string")
BAR_SCHEMA = (
    "snapshot_date date, symbol string, run_id bigint, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, date string, open string, close string, high string, low string, "
    "volume string, amount string")
VALUATION_SCHEMA = (
    "snapshot_date date, run_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "market string, date string, index_val string, avg_pe string")
DRAFT_SCHEMA = ("report_date date, generated_at timestamp_ntz, model string, "
                "temperature double, narrative string")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def run_of(day: str, attempt: int = 1) -> int:
    return int(day.replace("-", "")) * 100 + attempt


def quote_rows(day: str, vendor_rows, attempt: int = 1, landed: str | None = None):
    """Quote rows of one landing from 14-value vendor tuples."""
    landed_at = t(landed or f"{day} 15:00:00")
    return [(d(day), run_of(day, attempt), landed_at, landed_at, *row) for row in vendor_rows]


def bar_rows(day: str, vendor_rows, symbol: str = "sh000300", attempt: int = 1,
             landed: str | None = None):
    landed_at = t(landed or f"{day} 15:30:00")
    return [(d(day), symbol, run_of(day, attempt), landed_at, landed_at, *row)
            for row in vendor_rows]


def valuation_rows(day: str, vendor_rows, market: str = "all_a", attempt: int = 1,
                   landed: str | None = None):
    landed_at = t(landed or f"{day} 15:31:00")
    return [(d(day), run_of(day, attempt), landed_at, landed_at, market, *row)
            for row in vendor_rows]


def write_warehouse(spark: SparkSession, path: str, quotes=(), bars=None, valuation=(),
                    drafts=()) -> str:
    """Write the given rows as the warehouse tables; ``bars=None`` leaves bars absent."""
    spark.createDataFrame(list(quotes), QUOTE_SCHEMA).write.parquet(f"{path}/spot_quotes.parquet")
    if bars is not None:
        spark.createDataFrame(list(bars), BAR_SCHEMA).write.parquet(f"{path}/index_bars.parquet")
    spark.createDataFrame(list(valuation), VALUATION_SCHEMA).write.parquet(
        f"{path}/market_valuation.parquet")
    spark.createDataFrame(list(drafts), DRAFT_SCHEMA).write.parquet(
        f"{path}/report_drafts.parquet")
    return path


# Two days of quotes: tied gainers, an unchanged stock, a name with a comma,
# a missing change with the largest turnover, a missing price, a missing
# code, and a non-numeric price.
DAY1_QUOTES = [
    ("sh600001", "甲银行", "11.00", "1.00", "10.0", "10.99", "11.00", "10.00", "10.10", "11.00", "10.05", "1000", "11000", "15:00:00"),
    ("sz000002", "乙地产", "22.00", "2.00", "10.0", "21.99", "22.00", "20.00", "20.20", "22.00", "20.10", "2000", "44000", "15:00:00"),
    ("sh600003", "丙钢铁", "5.00", "0.00", "0.0", "4.99", "5.00", "5.00", "5.00", "5.10", "4.90", "3000", "15000", "15:00:00"),
    ("sz300004", "丁科技,A", "38.00", "-2.00", "-5.0", "37.99", "38.00", "40.00", "39.50", "39.80", "37.50", "500", "19000", "15:00:00"),
    ("bj830005", "戊医药", "8.00", None, None, None, None, None, None, None, None, "9000", "72000", "15:00:00"),
    ("sh600006", "己能源", None, "0.10", "1.0", None, None, "10.00", None, None, None, "100", "1010", "15:00:00"),
    (None, "庚无码", "3.03", "0.03", "1.0", None, None, "3.00", None, None, None, "100", "303", "15:00:00"),
    ("sh600008", "辛停牌", "-", "-0.25", "-2.5", None, None, "10.00", None, None, None, None, None, "15:00:00"),
]
DAY2_QUOTES = [
    ("sh600001", "甲银行", "10.67", "-0.33", "-3.0", "10.66", "10.67", "11.00", "11.00", "11.05", "10.60", "1500", "16005", "15:00:00"),
    ("sz000002", "乙地产", "22.22", "0.22", "1.0", "22.21", "22.22", "22.00", "22.00", "22.40", "21.90", "1000", "22220", "15:00:00"),
]

# Bars: the second row has a zero open; the third a return of exactly 0.125.
DAY1_BARS = [
    ("2023-12-28", "100", "102", "103", "99", "10", "1010"),
    ("2023-12-29", "0", "101", "101", "0", "0", "0"),
    ("2024-01-02", "800", "801", "802", "799", "10", "8005"),
]
DAY2_BARS = DAY1_BARS + [("2024-01-03", "200", "194", "201", "193", "10", "1970")]

# Valuation: years with different numbers of observations.
DAY1_PE = [
    ("2022-06-30", "3300", "10"), ("2022-12-30", "3100", "14"), ("2023-06-30", "3200", "20"),
    ("2023-12-29", "2970", None), ("2024-01-02", "2960", "12"),
]
DAY2_PE = DAY1_PE + [("2024-01-03", "2950", "18")]


def two_day_warehouse(spark: SparkSession, path: str, days=("2024-01-02", "2024-01-03")) -> str:
    quotes, bars, pe = [], [], []
    if "2024-01-02" in days:
        quotes += quote_rows("2024-01-02", DAY1_QUOTES)
        bars += bar_rows("2024-01-02", DAY1_BARS)
        pe += valuation_rows("2024-01-02", DAY1_PE)
    if "2024-01-03" in days:
        quotes += quote_rows("2024-01-03", DAY2_QUOTES)
        bars += bar_rows("2024-01-03", DAY2_BARS)
        pe += valuation_rows("2024-01-03", DAY2_PE)
    return write_warehouse(spark, path, quotes, bars, pe)
