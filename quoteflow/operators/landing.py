"""Landing semantics: which crawler run of a date counts, and landing audits.

A dataset is landed once per date (and per symbol for index bars).  When
several runs delivered the same date, the first to arrive wins: the run whose
earliest ``landed_at`` is smallest, ties broken by the smaller ``run_id``.
Rows of later runs for that date are ignored, so re-running the crawler
never changes a date that has already landed.

The choice is made on a per-run summary (one row per date and run), which is
tiny next to the data; the data itself is then filtered by a broadcast
semi-join against the winners, so the large side is never shuffled.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.joins import broadcast_if_small

QUOTE_KEYS = ("snapshot_date",)
BAR_KEYS = ("snapshot_date", "symbol")
VALUATION_KEYS = ("snapshot_date",)


def run_summary(df: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """One row per landing (``keys`` + ``run_id``): row count and first arrival."""
    return df.groupBy(*keys, "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("landed_at").alias("first_landed_at"),
    )


def first_runs(df: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """The kept run of each landing key: one row of ``keys`` + ``run_id``."""
    runs = df.groupBy(*keys, "run_id").agg(F.min("landed_at").alias("first_landed_at"))
    best = runs.groupBy(*keys).agg(F.min(F.struct("first_landed_at", "run_id")).alias("_w"))
    return best.select(*keys, F.col("_w.run_id").alias("run_id"))


def kept_flag(runs: DataFrame, keys: Sequence[str]) -> Column:
    """True for the kept run among ``runs`` rows sharing ``keys``."""
    w = Window.partitionBy(*keys).orderBy("first_landed_at", "run_id")
    return F.row_number().over(w) == 1


def landed(df: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """Rows of the kept run of every landing key, repeated rows kept."""
    return landed_with_runs(df, keys)[0]


def landed_with_runs(df: DataFrame, keys: Sequence[str] = QUOTE_KEYS) -> tuple[DataFrame, DataFrame]:
    """``(rows, kept runs)``: the landed rows and the materialised per-key winners.

    The winners table lists every landed key once, so callers that need the
    landed dates take them from it instead of aggregating the large table again.
    """
    winners = broadcast_if_small(first_runs(df, keys))
    return df.join(winners, [*keys, "run_id"], "left_semi"), winners


def latest_landing(df: DataFrame, keys: Sequence[str] = QUOTE_KEYS, as_of=None,
                   where: Column | None = None) -> DataFrame:
    """Rows of the kept run of the greatest landed date (not after ``as_of``).

    Every date present has a kept run, so the newest landed date is simply
    the greatest ``snapshot_date``; the kept run is then chosen among that
    date's runs only.  Both choices are scalar subqueries that Spark runs
    once before the main scan and hands to the reader as runtime filters:
    on a table partitioned by ``snapshot_date`` only the newest partition is
    read (for the run choice and for the rows), and on a plain Parquet table
    row groups of other dates are skipped by their statistics.
    ``where`` restricts the rows first (e.g. one symbol); keys other than
    ``snapshot_date`` must be fixed by it.
    """
    base = df if where is None else df.where(where)
    dates = base.select("snapshot_date")
    if as_of is not None:
        dates = dates.where(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    newest = dates.agg(F.max("snapshot_date")).scalar()
    day = base.where(F.col("snapshot_date") == newest)
    runs = day.groupBy("run_id").agg(F.min("landed_at").alias("first_landed_at"))
    run = runs.agg(F.min(F.struct("first_landed_at", "run_id")).alias("_w")).select(
        "_w.run_id").scalar()
    return day.where(F.col("run_id") == run)


def latest_landing_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the kept run of the greatest date, separately for each non-date key.

    For bars this is every symbol's newest landing.
    """
    other = [k for k in keys if k != "snapshot_date"]
    winners = first_runs(df, keys)
    newest = winners.groupBy(*other).agg(
        F.max(F.struct("snapshot_date", "run_id")).alias("_w")
    ).select(*other, "_w.snapshot_date", "_w.run_id")
    return df.join(broadcast_if_small(newest), [*other, "snapshot_date", "run_id"], "left_semi")


def skip_landed(incoming: DataFrame, landed_keys: DataFrame,
                keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """Incoming rows whose landing key is not already stored (first write wins)."""
    stored = broadcast_if_small(landed_keys.select(*keys).distinct())
    return incoming.join(stored, list(keys), "left_anti")


def landing_audit(df: DataFrame, dataset: str, keys: Sequence[str] = QUOTE_KEYS) -> DataFrame:
    """One row per landing: rows, first arrival, days late, and whether it is kept.

    Audit rows are per (dataset, snapshot_date, run_id); for datasets keyed by
    more than the date (bars), a run is kept when it is the first for its date.
    """
    runs = run_summary(df, QUOTE_KEYS)
    return runs.select(
        F.lit(dataset).alias("dataset"),
        "snapshot_date",
        "run_id",
        "n_rows",
        "first_landed_at",
        F.datediff(F.to_date("first_landed_at"), "snapshot_date").cast("int").alias("late_days"),
        kept_flag(runs, QUOTE_KEYS).alias("kept"),
    )


def snapshot_coverage(quotes: DataFrame, bars: DataFrame, valuation: DataFrame) -> DataFrame:
    """Per date: distinct runs of each dataset and how late quotes arrived."""
    def per_run(df, tag):
        return df.groupBy("snapshot_date", "run_id").agg(
            F.min("landed_at").alias("first_landed_at")
        ).withColumn("_ds", F.lit(tag))

    runs = per_run(quotes, "q").unionByName(per_run(bars, "b")).unionByName(per_run(valuation, "v"))
    return runs.groupBy("snapshot_date").agg(
        F.count(F.when(F.col("_ds") == "q", 1)).cast("int").alias("quote_runs"),
        F.count(F.when(F.col("_ds") == "b", 1)).cast("int").alias("bar_runs"),
        F.count(F.when(F.col("_ds") == "v", 1)).cast("int").alias("valuation_runs"),
        F.datediff(
            F.to_date(F.min(F.when(F.col("_ds") == "q", F.col("first_landed_at")))),
            F.col("snapshot_date"),
        ).cast("int").alias("quote_lag_days"),
    )
