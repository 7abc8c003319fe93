"""Aggregates: breadth, mean change, yearly P/E figures, index statistics, profiles.

Every aggregate takes ``by``, a list of grouping columns such as
``snapshot_date`` or ``market``.  An empty ``by`` gives one global row, which
Spark returns even for an empty input (counts 0, other figures NULL).
All aggregates are decomposable, so Spark combines partial results on each
executor before the shuffle; a key holding a third of the rows costs no more
than any other.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numeric import exact_mean, exact_mean_rounded
from quoteflow.operators.joins import asof_dates, broadcast_if_small

# Second-level means (means of means) keep 14 fractional digits.
MEAN_OF_MEANS_DECIMAL = "decimal(30,14)"


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def breadth_columns():
    c = F.col("change_pct")
    return [
        F.count(F.when(c > 0, 1)).alias("up_count"),
        F.count(F.when(c < 0, 1)).alias("down_count"),
        F.count(F.when(c == 0, 1)).alias("flat_count"),
    ]


def market_breadth(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts of quotes rising, falling and unchanged (``-0.0`` is unchanged)."""
    return _group(quotes, by).agg(*breadth_columns())


def mean_change(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Equal-weighted mean change, rounded to 2 places half away from zero."""
    return _group(quotes, by).agg(exact_mean_rounded("change_pct").alias("avg_change"))


def market_summary(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Breadth and mean change in one pass over the quotes."""
    return _group(quotes, by).agg(
        *breadth_columns(), exact_mean_rounded("change_pct").alias("avg_change")
    )


def pe_by_year(pe: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean P/E per calendar year (NULL year is its own group), not rounded."""
    return pe.groupBy(*by, "year").agg(exact_mean("avg_pe").alias("avg_pe_val"))


def pe_figures(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest year's mean and the max, min and mean of the yearly means.

    ``latest_pe`` is the mean of the greatest non-NULL year (NULL when that
    year has no value); the other three skip NULL means and count every year
    group once, the NULL-year group included.  All are rounded to 2 places
    from the same decimals, so the mean never leaves the range.
    """
    v = F.col("avg_pe_val").cast(MEAN_OF_MEANS_DECIMAL)
    return _group(yearly, by).agg(
        F.round(F.max_by(v, F.col("year")), 2).cast("double").alias("latest_pe"),
        F.round(F.max(v), 2).cast("double").alias("pe_max"),
        F.round(F.min(v), 2).cast("double").alias("pe_min"),
        exact_mean_rounded(v).alias("pe_mean"),
    )


def latest_pe(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return pe_figures(yearly, by).select(*by, "latest_pe")


def pe_history_range(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return pe_figures(yearly, by).select(*by, "pe_max", "pe_min", "pe_mean")


# Magnitude edges, in percent, of the change bands a market overview counts:
# 0-1, 1-3, 3-5, 5-7 and over 7 percent, each rising and falling.
CHANGE_BAND_EDGES = (1.0, 3.0, 5.0, 7.0)


def change_bands(quotes: DataFrame, by: Sequence[str] = (),
                 edges: Sequence[float] = CHANGE_BAND_EDGES) -> DataFrame:
    """Quotes counted per direction and change band.

    A band holds changes whose magnitude lies in ``(band_low, band_high]``;
    the last band has no ``band_high``.  Unchanged quotes (``-0.0``
    included) form the ``flat`` band ``[0, 0]``.  Only bands with quotes
    appear.  One partial hash aggregate, so a hot date costs no more than
    any other.
    """
    c = F.col("change_pct")
    m = F.abs(c)
    low = F.when(m <= edges[0], F.lit(0.0))
    high = F.when(m <= edges[0], F.lit(float(edges[0])))
    for lo, hi in zip(edges, edges[1:]):
        low = low.when(m <= hi, F.lit(float(lo)))
        high = high.when(m <= hi, F.lit(float(hi)))
    flat = c == 0
    direction = F.when(c > 0, "up").when(c < 0, "down").otherwise("flat")
    banded = quotes.where(c.isNotNull()).select(
        *by, direction.alias("direction"),
        F.when(flat, F.lit(0.0)).otherwise(low.otherwise(F.lit(float(edges[-1])))).alias("band_low"),
        F.when(flat, F.lit(0.0)).otherwise(high).alias("band_high"))
    return banded.groupBy(*by, "direction", "band_low", "band_high").agg(
        F.count(F.lit(1)).alias("quote_count"))


def headline_metrics(report_dates: DataFrame, summary: DataFrame, valuation_dates: DataFrame,
                     figures: DataFrame) -> DataFrame:
    """Breadth, mean change and P/E figures per report date.

    ``report_dates`` lists the dates (``report_date``); ``summary`` holds
    breadth and ``avg_change`` per ``report_date``; ``valuation_dates`` lists
    the landed valuation dates (``snapshot_date``) and ``figures`` the P/E
    figures per ``valuation_date``.  Each date takes the newest valuation
    landing on or before it; a date without usable quotes counts 0 rising,
    falling and unchanged.  Every input is a per-date table.
    """
    pairs = asof_dates(report_dates, "report_date", valuation_dates,
                       "snapshot_date", "valuation_date")
    joined = (pairs.join(summary, "report_date", "left")
              .join(figures, "valuation_date", "left"))
    return joined.select(
        "report_date", "valuation_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("up_count", "down_count", "flat_count")],
        "avg_change", "latest_pe", "pe_max", "pe_min", "pe_mean",
    )


def index_range_stats(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowest and highest close and the mean per-bar return (2 places)."""
    return _group(bars, by).agg(
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
        exact_mean_rounded("change_pct").alias("avg_change_pct"),
    )


def table_profile(tables: dict) -> DataFrame:
    """One row per named count: rows counted and the canonical columns listed.

    ``tables`` maps a source DataFrame to a list of ``(dataset, columns,
    condition)`` entries; ``condition`` is a Column, or None to count every
    row.  All counts over one source come from a single aggregate, so each
    table is scanned once however many counts it feeds.
    """
    rows = None
    for df, entries in tables:
        counts = df.agg(*[
            F.count(F.lit(1) if cond is None else F.when(cond, 1)).alias(f"_n{i}")
            for i, (_, _, cond) in enumerate(entries)
        ])
        unpivoted = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("dataset"), F.col(f"_n{i}").alias("n_rows"),
                     F.lit(len(columns)).cast("int").alias("n_cols"),
                     F.lit(",".join(columns)).alias("columns"))
            for i, (name, columns, _) in enumerate(entries)
        ])).alias("_r")).select("_r.*")
        rows = unpivoted if rows is None else rows.unionByName(unpivoted)
    return rows


def approx_profile(quotes: DataFrame, by: Sequence[str] = ("snapshot_date",),
                   rsd: float = 0.01) -> DataFrame:
    """Exact row counts and a HyperLogLog++ estimate of distinct codes per group.

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    return quotes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("code").isNull(), 1)).alias("n_null_code"),
        F.approx_count_distinct("code", rsd).cast("double").alias("distinct_codes_est"),
    )


def turnover_concentration(quotes: DataFrame, k: int = 10,
                           by: Sequence[str] = ("snapshot_date",)) -> DataFrame:
    """Share of turnover taken by the ``k`` largest quotes of each group.

    ``quotes`` are cleaned quotes; rows without a turnover figure are left
    out.  Sums are exact decimals; the share is in percent, 2 places.  The k
    largest come from a per-group limit applied before the shuffle, and the
    totals from a partial aggregate, so no group is collected in one task.
    """
    from pyspark.sql import Window

    with_amount = quotes.where(F.col("amount_num").isNotNull())
    amount = F.col("amount_num").cast("decimal(30,4)")
    totals = with_amount.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.sum(amount).alias("_total"))
    w = Window.partitionBy(*by).orderBy(F.col("amount_num").desc())
    top = (with_amount.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
           .groupBy(*by).agg(F.sum(amount).alias("_top")))
    return totals.join(top, list(by), "left").select(
        *by,
        "n_quotes",
        F.col("_total").cast("double").alias("total_amount"),
        F.col("_top").cast("double").alias("top_amount"),
        F.round(F.try_divide(F.col("_top") * 100, F.col("_total")), 2).cast("double")
        .alias("top_share_pct"),
    )


def pe_position(pe: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Where each market's current P/E sits in its own history.

    ``pe`` is typed valuation with a parsed ``obs_date``.  The current P/E is
    the one of the newest observation that has a value; its percentile is
    the share, in percent to 2 places, of observations with a value at or
    below it.  Repeated rows count each time.
    """
    valued = pe.where(F.col("avg_pe").isNotNull() & F.col("obs_date").isNotNull())
    current = valued.groupBy(*by).agg(F.max(F.struct("obs_date", "avg_pe")).alias("_c")).select(
        *by, F.col("_c.obs_date").alias("obs_date"), F.col("_c.avg_pe").alias("current_pe"))
    at_or_below = F.count(F.when(F.col("avg_pe") <= F.col("current_pe"), 1))
    share = F.try_divide(at_or_below.cast("decimal(20,0)") * 100,
                         F.count(F.lit(1)).cast("decimal(20,0)"))
    return (
        valued.select(*by, "avg_pe")
        .join(broadcast_if_small(current), list(by))
        .groupBy(*by, "obs_date", "current_pe")
        .agg(F.count(F.lit(1)).alias("n_obs"), F.round(share, 2).cast("double").alias("pe_percentile"))
        .select(*by, "obs_date", "current_pe", "pe_percentile", "n_obs")
    )
