"""Histories built from repeated landings: merged bar and valuation histories,
closing quotes, and an index's trailing year.

"Newest value wins" reductions use ``max(struct(order..., payload...))`` in a
plain aggregate rather than a ranking window.  The aggregate combines rows
on each executor before the shuffle, so a key repeated in every landing (or
a security polled all day) sends one row per partition, not all its rows,
and never has to fit in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.dates import parse_iso_date, parse_obs_date
from quoteflow.functions.numeric import day_return_pct, to_number
from quoteflow.schemas import QUOTE_COLUMNS


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (then by payload)."""
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *payload)).alias("_n"))
    return picked.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in (*order, *payload)])


BAR_VALUES = ("open", "close", "high", "low", "volume", "amount")


def bar_history_rows(landed_bars: DataFrame) -> DataFrame:
    """Landed bar rows keyed for the history: parsed ``bar_date``, typed values.

    Rows whose date text is not ``yyyy-MM-dd``, ``yyyyMMdd`` or ``yyyy/MM/dd``
    are dropped.
    """
    return landed_bars.select(
        "symbol",
        parse_obs_date("date").alias("bar_date"),
        "snapshot_date",
        "landed_at",
        *[to_number(c).alias(c) for c in BAR_VALUES],
    ).where(F.col("bar_date").isNotNull())


def merge_bar_history(rows: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date) from the newest landing that has it.

    ``rows`` is the output of :func:`bar_history_rows`, optionally unioned with
    an existing history; merging in any order or batches gives the same table.
    """
    merged = newest_per_key(rows, ("symbol", "bar_date"), ("snapshot_date", "landed_at"), BAR_VALUES)
    return merged.select("symbol", "bar_date", *BAR_VALUES, "snapshot_date", "landed_at")


def valuation_history_rows(landed_pe: DataFrame) -> DataFrame:
    """Landed valuation rows keyed by (market, obs_date) with typed values."""
    return landed_pe.select(
        "market",
        parse_obs_date("date").alias("obs_date"),
        "snapshot_date",
        "landed_at",
        to_number("index_val").alias("index_val"),
        to_number("avg_pe").alias("avg_pe"),
    ).where(F.col("obs_date").isNotNull())


def merge_valuation_history(rows: DataFrame) -> DataFrame:
    """One row per (market, obs_date) from the newest landing that has it."""
    merged = newest_per_key(rows, ("market", "obs_date"), ("snapshot_date", "landed_at"),
                            ("index_val", "avg_pe"))
    return merged.select("market", "obs_date", "index_val", "avg_pe", "snapshot_date", "landed_at")


def daily_returns(history: DataFrame) -> DataFrame:
    """Same-day return for every bar of a merged history."""
    return history.select("symbol", "bar_date", "open", "close",
                          day_return_pct("open", "close").alias("change_pct"))


def drawdowns(history: DataFrame) -> DataFrame:
    """Every bar's close, the running peak close and the drawdown from it in percent.

    The peak is the symbol's greatest close on or before the bar date (NULL
    closes skipped).  It is a running maximum within each calendar year plus
    a carry of the earlier years' highs, taken from a table of one row per
    symbol and year, so no window holds more than one year of one symbol's
    bars.  ``drawdown_pct`` is ``(close - peak) / peak * 100`` to 2 places,
    0 at a new high; NULL without a close or a peak, or when the peak is 0.
    """
    bars = history.select("symbol", "bar_date", "close", F.year("bar_date").alias("_y"))
    in_year = Window.partitionBy("symbol", "_y").orderBy("bar_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    year_high = bars.groupBy("symbol", "_y").agg(F.max("close").alias("_high"))
    before = Window.partitionBy("symbol").orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)
    carry = year_high.select("symbol", "_y", F.max("_high").over(before).alias("_carry"))
    peak = F.greatest(F.col("_run"), F.col("_carry"))
    return (bars.withColumn("_run", F.max("close").over(in_year))
            .join(carry, ["symbol", "_y"], "left")
            .select("symbol", "bar_date", "close", peak.alias("peak_close"),
                    day_return_pct(peak, "close").alias("drawdown_pct")))


def closing_rows(landed_quotes: DataFrame, columns: Sequence[str], told_by: Sequence[str] = ()) -> DataFrame:
    """The last quote of every (snapshot_date, code): greatest ``ts``, then ``fetched_at``, NULL lowest.

    Rows still tied are told apart by their vendor text, column by column, up
    to the last one in ``columns``, or by ``told_by`` alone, which must hold
    them all.  Values stay text, so only the chosen quotes are converted.  Rows
    with a NULL code are left out.
    """
    if not told_by:
        vendor = [c for c in QUOTE_COLUMNS if c not in ("code", "ts")]
        told_by = vendor[:1 + max(vendor.index(c) for c in columns)]
    return newest_per_key(landed_quotes.where(F.col("code").isNotNull()), ("snapshot_date", "code"),
                          ("ts", "fetched_at"), told_by).select("snapshot_date", "code", *columns, "ts")


def closing_quotes(landed_quotes: DataFrame) -> DataFrame:
    """One closing quote per (snapshot_date, code), see :func:`closing_rows`, with numbers."""
    columns = ("name", "price", "change_pct", "volume", "amount")
    return closing_rows(landed_quotes, columns, told_by=columns).select(
        "snapshot_date", "code", "name", to_number("price").alias("price"), to_number("change_pct").alias("change_pct"),
        to_number("volume").alias("volume_num"), to_number("amount").alias("amount_num"), "ts")


def trailing_window(bars: DataFrame, as_of_col, days: int = 365) -> DataFrame:
    """Bars whose ``yyyy-MM-dd`` date lies in ``[as_of - days, as_of]``."""
    d = parse_iso_date("date")
    return bars.withColumn("_bar_date", d).where(
        F.col("_bar_date").between(F.date_sub(as_of_col, days), as_of_col)
    )


def bar_revisions(rows: DataFrame) -> DataFrame:
    """How each bar changed between the landings that carried it.

    ``rows`` are the output of :func:`bar_history_rows`.  One row per
    (symbol, bar_date): the number of landings holding it, and its volume
    and amount in the first and in the newest landing, so provisional bars
    (landed on their own day with partial volume) show how far they moved.
    """
    keys = ("symbol", "bar_date")
    per_landing = rows.groupBy(*keys, "snapshot_date").agg(
        F.max(F.struct("landed_at", "volume", "amount")).alias("_v"))
    return per_landing.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min(F.struct("snapshot_date", "_v")).alias("_first"),
        F.max(F.struct("snapshot_date", "_v")).alias("_last"),
    ).select(
        *keys, "n_landings",
        F.col("_first.snapshot_date").alias("first_snapshot_date"),
        F.col("_last.snapshot_date").alias("last_snapshot_date"),
        F.col("_first._v.volume").alias("first_volume"),
        F.col("_last._v.volume").alias("last_volume"),
        F.col("_first._v.amount").alias("first_amount"),
        F.col("_last._v.amount").alias("last_amount"),
    )
