"""Analyses of single securities and sectors over their closing quotes.

Closing quotes hold one row per security and date, however often a security was
polled, so a window or group of one security is never longer than the calendar.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numeric import exact_change_pct, exact_mean, exact_mean_rounded, to_number, to_summable
from quoteflow.operators.history import closing_rows
from quoteflow.operators.joins import broadcast_if_small


def closing_numbers(landed_quotes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Closing quotes with the vendor ``columns`` converted to numbers."""
    return closing_rows(landed_quotes, columns).select(
        "snapshot_date", "code", *[to_number(c).alias(c) for c in columns])


def traded(column: str) -> Column:
    """A price only if it is above 0; suspended securities carry 0 or junk."""
    return F.when(F.col(column) > 0, F.col(column)).alias(column)


def weekly_bars(closing: DataFrame) -> DataFrame:
    """One bar per code and calendar week (named by its Monday) with a traded price.

    The open is that of the week's first day that has one, the close the last
    price; volume and amount include days without a price.
    """
    days = closing.select("code", "snapshot_date", F.trunc("snapshot_date", "week").alias("week_start"),
                          *map(traded, ("price", "open", "high", "low")), "volume", "amount")

    def of_day(pick, column):
        return pick(F.when(F.col(column).isNotNull(), F.struct("snapshot_date", column)))[column]

    bars = days.groupBy("code", "week_start").agg(
        of_day(F.min, "open").alias("open"), of_day(F.max, "price").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        *[F.sum(to_summable(c)).cast("double").alias(c) for c in ("volume", "amount")],
        F.count("price").cast("int").alias("n_days"))
    return bars.where("n_days > 0").withColumn("change_pct", exact_change_pct("open", "close"))


def risk_profile(closing: DataFrame) -> DataFrame:
    """Volatility, beta and deepest fall of every code over its days with a price and a change.

    The market is the unweighted mean change of all such quotes of a date.
    Volatility and beta need two days; beta also needs a market that moved.
    """
    kept = closing.where("price > 0 AND change_pct IS NOT NULL").select("snapshot_date", "code", "price", "change_pct")
    market = kept.groupBy("snapshot_date").agg(exact_mean("change_pct").alias("market"))
    so_far = Window.partitionBy("code").orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = (kept.join(broadcast_if_small(market), "snapshot_date")
            .withColumn("peak", F.max("price").over(so_far)))
    moved = (F.count(F.lit(1)) > 1) & (F.min("market") < F.max("market"))
    return days.groupBy("code").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("change_pct")).alias("volatility"),
        F.when(moved, F.covar_samp("change_pct", "market") / F.nullif(F.var_samp("market"), F.lit(0.0))).alias("beta"),
        F.max((F.col("peak") - F.col("price")) / F.col("peak") * 100).alias("max_drawdown"))


def sector_periods(assignments: DataFrame) -> DataFrame:
    """``code, sector, valid_from, valid_to``: from when to before when each assignment holds.

    Of several rows for one code and day, the one landed last counts.  Outer
    spaces are trimmed; an empty sector is NULL.
    """
    chosen = assignments.groupBy("code", "valid_from").agg(F.max(F.struct("landed_at", "sector")).alias("at"))
    in_order = Window.partitionBy("code").orderBy("valid_from")
    return chosen.select("code", F.nullif(F.trim("at.sector"), F.lit("")).alias("sector"), "valid_from",
                         F.lead("valid_from").over(in_order).alias("valid_to"))


def with_sector(quotes: DataFrame, assignments: DataFrame) -> DataFrame:
    """``quotes`` with the sector each code belonged to on ``snapshot_date``, NULL if none is known."""
    periods = broadcast_if_small(sector_periods(assignments).withColumnRenamed("code", "member"))
    valid = ((F.col("code") == F.col("member")) & (F.col("snapshot_date") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("snapshot_date") < F.col("valid_to"))))
    return quotes.join(periods, valid, "left").drop("member", "valid_from", "valid_to")


def sector_flows(quotes: DataFrame) -> DataFrame:
    """Breadth, mean change and share of turnover per date and sector.

    ``quotes`` has ``snapshot_date, sector, change_pct, amount``.  A sector
    without quotes on the date before had no share then.
    """
    change = F.col("change_pct")
    sectors = quotes.groupBy("snapshot_date", "sector").agg(
        F.count(F.lit(1)).alias("n_securities"),
        F.count_if(change > 0).alias("up_count"), F.count_if(change < 0).alias("down_count"),
        exact_mean_rounded("change_pct").alias("avg_change"),
        F.coalesce(F.sum(to_summable("amount")), F.lit(0)).cast("double").alias("amount"))
    dates = sectors.groupBy("snapshot_date").agg(F.sum("amount").alias("total"))
    before = Window.orderBy("snapshot_date")  # one row per date
    dates = dates.select("snapshot_date", "total", F.lag("snapshot_date").over(before).alias("previous"),
                         F.lag("total").over(before).alias("previous_total"))
    share = F.when(F.col("total") != 0, F.col("amount") / F.col("total") * 100)
    of_sector = Window.partitionBy("sector").orderBy("snapshot_date")
    last_share = F.when(F.lag("snapshot_date").over(of_sector) == F.col("previous"), F.lag("amount_share").over(of_sector))
    return (sectors.join(dates, "snapshot_date").withColumn("amount_share", share)
            .withColumn("share_change", F.when(F.col("previous_total") != 0, F.col("amount_share") - F.coalesce(last_share, F.lit(0.0))))
            .drop("total", "previous", "previous_total"))
