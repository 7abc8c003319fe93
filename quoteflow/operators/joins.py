"""Join helpers: checked broadcasts and an as-of match of date lists.

Broadcasting a side copies it to every executor, so it is only safe for a
side whose size is known.  ``broadcast_if_small`` proves the size: it
materialises the side once in the shared checkpoint folder, counting rows in
the same pass, and adds the broadcast hint only under the row limit.  Above
the limit the caller's join falls back to a shuffle join planned by Spark.
The checkpoint also cuts the side's lineage, so a lost executor does not
force the scan behind it to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from quoteflow.session import ensure_checkpoint_dir

# Sides at or under this many rows are broadcast (about tens of MB of keys).
BROADCAST_ROW_LIMIT = 1_000_000


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared folder and return it with its row count."""
    ensure_checkpoint_dir(df.sparkSession)
    obs = Observation()
    saved = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return saved, int(obs.get["rows"])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised, with a broadcast hint only if it has at most ``max_rows`` rows."""
    saved, rows = materialize_counted(df)
    return F.broadcast(saved) if rows <= max_rows else saved


def asof_dates(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
               out_col: str) -> DataFrame:
    """For each distinct date of ``left``, the greatest ``right`` date on or before it.

    Both inputs are per-date lists.  The match is a running maximum over the
    dates of one calendar year at a time (so no window holds more than one
    year of dates), and a date with no right-hand date earlier in its year
    takes the last right-hand date of any earlier year.  That carry runs over
    a table of one row per calendar year.  Returns ``left_col, out_col``; the
    result is NULL where no right-hand date precedes.
    """
    lhs = left.select(F.col(left_col).alias("_d")).distinct().select(
        "_d", F.lit(1).alias("_side"), F.lit(None).cast("date").alias("_v"))
    rhs = right.select(F.col(right_col).alias("_d")).distinct().select(
        "_d", F.lit(0).alias("_side"), F.col("_d").alias("_v"))
    # Both lists are per-date, so the union is bounded by the calendar; it is
    # materialised once so neither input is read twice.
    both, rows = materialize_counted(lhs.unionByName(rhs).withColumn("_y", F.year("_d")))
    rhs = both.where(F.col("_side") == 0)
    in_year = Window.partitionBy("_y").orderBy("_d", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("_m", F.max("_v").over(in_year)).where(F.col("_side") == 1)

    # Last right-hand date of every year before each year: one row per year.
    year_last = rhs.groupBy("_y").agg(F.max("_v").alias("_ym"))
    years = both.select("_y").distinct().join(year_last, "_y", "left")
    before = Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)
    carry = years.select("_y", F.max("_ym").over(before).alias("_carry"))

    # The carry has at most one row per row of ``both``, whose count is known.
    if rows <= BROADCAST_ROW_LIMIT:
        carry = F.broadcast(carry)
    return (
        matched.join(carry, "_y", "left")
        .select(F.col("_d").alias(left_col),
                F.coalesce("_m", "_carry").alias(out_col))
    )
