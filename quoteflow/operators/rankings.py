"""Top-k lists: gainers, losers, turnover and the report's three boards.

Ties are broken by ``code`` then ``name`` (code-point order, NULL first), so
every list is deterministic.  A global list is ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k followed by a merge of k rows per
partition.  A per-group list (``by``) filters ``row_number() <= k``, which
Spark turns into a partial per-partition group limit before the shuffle, so
only k rows per group and partition cross the network.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def tie_break() -> tuple:
    """Secondary sort keys of every list: code, then name, NULL first."""
    return (F.col("code").asc_nulls_first(), F.col("name").asc_nulls_first())


def gainers_order() -> tuple:
    return (F.col("change_pct").desc_nulls_last(), *tie_break())


def losers_order() -> tuple:
    return (F.col("change_pct").asc_nulls_first(), *tie_break())


def turnover_order() -> tuple:
    return (F.col("amount_num").desc_nulls_last(), *tie_break())

BOARDS = ("gainers", "losers", "turnover")


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (),
          columns: Sequence = ()) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (per ``by`` group), with ``rank``."""
    cols = list(columns) or df.columns
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (
            df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), *cols)
        )
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(*order)
    return limited.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_gainers(clean: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    return top_k(clean, gainers_order(), k, by, ["code", "name", "change_pct"])


def top_losers(clean: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Lowest changes, NULL changes first; there is no sign test."""
    return top_k(clean, losers_order(), k, by, ["code", "name", "change_pct"])


def top_turnover(clean: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    return top_k(clean, turnover_order(), k, by,
                 ["code", "name", F.col("amount_num").alias("amount")])


def report_boards(quotes: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The report's three boards over quotes with a change figure.

    One scan feeds all three boards: each row is expanded into its three
    board entries with a single sort value (negated for descending boards),
    and one per-(board, group) top-k picks the ranks.  ``value`` is the change
    for gainers and losers and the turnover for the turnover board.
    """
    entries = F.explode(F.array(
        F.struct(F.lit("gainers").alias("board"), F.col("change_pct").alias("value"),
                 (-F.col("change_pct")).alias("sort_key")),
        F.struct(F.lit("losers").alias("board"), F.col("change_pct").alias("value"),
                 F.col("change_pct").alias("sort_key")),
        F.struct(F.lit("turnover").alias("board"), F.col("amount_num").alias("value"),
                 (-F.col("amount_num")).alias("sort_key")),
    ))
    expanded = quotes.select(*by, "code", "name", entries.alias("_e")).select(
        *by, "_e.board", "code", "name", "_e.value", "_e.sort_key")
    w = Window.partitionBy(*by, "board").orderBy(F.col("sort_key").asc_nulls_last(), *tie_break())
    return (
        expanded.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, "board", F.col("rank").cast("int").alias("rank"), "code", "name", "value")
    )
