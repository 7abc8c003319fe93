"""Canonical column names and declared schemas of the three vendor datasets.

Vendor files bind by position: the first header row is replaced by these
names, and every vendor value is read as text so that codes keep their
leading zeros and junk such as ``-`` survives until cleaning decides.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Quote cross-section columns, in vendor order.
QUOTE_COLUMNS = (
    "code", "name", "price", "change_amt", "change_pct", "bid", "ask",
    "prev_close", "open", "high", "low", "volume", "amount", "ts",
)

# Index daily bar columns, in vendor order (open, close, high, low).
BAR_COLUMNS = ("date", "open", "close", "high", "low", "volume", "amount")
BAR_NUMERIC = ("open", "close", "high", "low", "volume", "amount")

# Market valuation history columns, in vendor order.
VALUATION_COLUMNS = ("date", "index_val", "avg_pe")

# Cleaned quote columns.
CLEAN_QUOTE_COLUMNS = ("code", "name", "price", "change_pct", "volume_num", "amount_num")

DEFAULT_INDEX = "sh000300"
DEFAULT_MARKET = "all_a"


def text_schema(names):
    """All-string schema for a vendor file: nothing is inferred."""
    return StructType([StructField(n, StringType(), True) for n in names])


QUOTE_TEXT_SCHEMA = text_schema(QUOTE_COLUMNS)
BAR_TEXT_SCHEMA = text_schema(BAR_COLUMNS)
VALUATION_TEXT_SCHEMA = text_schema(VALUATION_COLUMNS)

# Typed bar table when no bar landing exists at all.
EMPTY_BARS_SCHEMA = StructType(
    [StructField("snapshot_date", DateType()), StructField("symbol", StringType()),
     StructField("date", StringType())]
    + [StructField(c, DoubleType()) for c in BAR_NUMERIC]
)

CLEAN_QUOTES_SCHEMA = StructType(
    [StructField("snapshot_date", DateType()), StructField("code", StringType()),
     StructField("name", StringType()), StructField("price", DoubleType()),
     StructField("change_pct", DoubleType()), StructField("volume_num", DoubleType()),
     StructField("amount_num", DoubleType())]
)

PE_BY_YEAR_SCHEMA = StructType(
    [StructField("year", IntegerType()), StructField("avg_pe_val", DoubleType())]
)

TOP_GAINERS_SCHEMA = StructType(
    [StructField("rank", IntegerType()), StructField("code", StringType()),
     StructField("name", StringType()), StructField("change_pct", DoubleType())]
)
