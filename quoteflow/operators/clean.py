"""Cleaning: required fields, number conversion, derived columns, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.dates import year_prefix
from quoteflow.functions.numeric import day_return_pct, to_number


def _carry(df: DataFrame, names=("snapshot_date",)) -> list[str]:
    return [n for n in names if n in df.columns]


def filter_required(spot: DataFrame) -> DataFrame:
    """Drop quotes whose raw code or raw price is NULL.

    The test is on the raw text: a price such as ``-`` passes here and only
    becomes NULL when converted.
    """
    return spot.where(F.col("code").isNotNull() & F.col("price").isNotNull())


def clean_quotes(spot: DataFrame) -> DataFrame:
    """Required quotes reduced to six columns, four converted to doubles."""
    return filter_required(spot).select(
        *_carry(spot),
        "code",
        "name",
        to_number("price").alias("price"),
        to_number("change_pct").alias("change_pct"),
        to_number("volume").alias("volume_num"),
        to_number("amount").alias("amount_num"),
    )


def with_change(clean: DataFrame) -> DataFrame:
    """Cleaned quotes that have a change figure: the rows every report metric uses."""
    return clean.where(F.col("change_pct").isNotNull())


def quarantine_reason() -> Column:
    """The first reason a landed quote row is unusable, or NULL if usable."""
    return (
        F.when(F.col("code").isNull(), F.lit("missing_code"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(to_number("price").isNull(), F.lit("bad_price"))
        .when(to_number("change_pct").isNull(), F.lit("missing_change"))
    )


def quarantine_quotes(spot: DataFrame) -> DataFrame:
    """Unusable quote rows with the first reason each fails; raw text unchanged."""
    return (
        spot.select(*_carry(spot, ("snapshot_date", "run_id")), "code", "name", "price",
                    "change_pct", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def bar_change_pct(bars: DataFrame) -> DataFrame:
    """Typed bars plus the same-day return ``change_pct`` in percent."""
    return bars.withColumn("change_pct", day_return_pct("open", "close"))


def valuation_year(pe: DataFrame) -> DataFrame:
    """Typed valuation plus ``year`` from the first four characters of ``date``."""
    return pe.withColumn("year", year_prefix("date"))


def rename_positional(df: DataFrame, names) -> DataFrame:
    """Replace a vendor header by canonical names, by position.

    A different column count is an error, so a vendor adding or dropping a
    column cannot silently shift values into the wrong names.
    """
    names = list(names)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns {names}, found {len(df.columns)}")
    return df.toDF(*names)
