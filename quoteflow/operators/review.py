"""Checks of generated reports: their figures, their length, and whether their data had arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.joins import asof_dates, broadcast_if_small
from quoteflow.operators.report import usable

SHORTEST, LONGEST = 300, 500  # characters a narrative is asked to have

# Phrases a figure follows, and what must come after it.
FIGURE_PHRASES = {
    "up": ("上涨", "只"),
    "down": ("下跌", "只"),
    "change": ("平均涨跌幅", ""),
    "pe": ("(?:市盈率|PE)均值", ""),
}
# The headline figure each one is held against.
TRUE_FIGURES = {"up": "up_count", "down": "down_count", "change": "avg_change", "pe": "latest_pe"}

_EXACT = "decimal(30,12)"


def stated_number(narrative: Column, phrase: str, unit: str) -> Column:
    """The first number within two characters after ``phrase`` (and before ``unit``, if given), as text."""
    pattern = rf"{phrase}[^0-9\-，。]{{0,2}}(-?[0-9]++(?:\.[0-9]++)?+)" + (rf"\s*{unit}" if unit else "")
    return F.nullif(F.regexp_extract(narrative, pattern, 1), F.lit(""))


def agrees(stated: Column, true_value: Column) -> Column:
    """Whether ``true_value`` is within half a unit of the last digit ``stated``; false if there is none."""
    decimals = F.length(F.regexp_extract(stated, r"\.([0-9]+)", 1))
    unit = F.when(decimals == 0, F.lit("1")).otherwise(F.concat(F.lit("0."), F.lpad(F.lit("1"), decimals, F.lit("0"))))
    distance = F.abs(stated.try_cast(_EXACT) - true_value.cast("string").try_cast(_EXACT))
    return F.coalesce(distance * 2 <= unit.try_cast(_EXACT), F.lit(False))


def check_drafts(drafts: DataFrame, figures: DataFrame) -> DataFrame:
    """Each draft's length, the figures it states, and those that disagree with ``figures``.

    ``figures`` has the headline figures per ``report_date``.  A stated figure
    without a true one counts as wrong; a figure not stated does not.
    """
    narrative = F.col("narrative")
    length = F.coalesce(F.length(F.regexp_replace(narrative, r"(?U)\s", "")), F.lit(0))
    stated = {name: stated_number(narrative, *phrase) for name, phrase in FIGURE_PHRASES.items()}
    rows = drafts.select("report_date", "generated_at", length.alias("n_chars"),
                         *[text.alias(f"_{name}") for name, text in stated.items()])
    wrong = [F.when(F.col(f"_{name}").isNotNull() & ~agrees(F.col(f"_{name}"), F.col(TRUE_FIGURES[name])), F.lit(name))
             for name in stated]
    true_figures = broadcast_if_small(figures.select("report_date", *TRUE_FIGURES.values()))
    return rows.join(true_figures, "report_date", "left").select(
        "report_date", "generated_at", "n_chars", F.col("n_chars").between(SHORTEST, LONGEST).alias("length_ok"),
        *[F.col(f"_{name}").cast("double").alias(f"stated_{name}") for name in stated],
        F.array_compact(F.array(*wrong)).alias("wrong_figures"))


def _arrivals(rows: DataFrame) -> DataFrame:
    """Per snapshot date, when the last row of its first run landed."""
    runs = rows.groupBy("snapshot_date", "run_id").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    first = runs.groupBy("snapshot_date").agg(F.min(F.struct("first", "run_id", "last")).alias("run"))
    return first.select("snapshot_date", F.col("run.last").alias("landed_at"))


def outdated_reports(drafts: DataFrame, quotes: DataFrame, valuation: DataFrame) -> DataFrame:
    """Published reports generated before their inputs had landed, with the first reason that applies.

    A date's published report is its newest usable draft.  Its inputs are the
    quotes landed for the date and the newest valuation landed for it or an
    earlier date.  Only landing times are read of both, one row per date.
    """
    published = drafts.where(usable()).groupBy("report_date").agg(F.max("generated_at").alias("generated_at"))
    quote_times = _arrivals(quotes).select(F.col("snapshot_date").alias("report_date"), F.col("landed_at").alias("quotes_landed_at"))
    valuation_times = broadcast_if_small(_arrivals(valuation).select(
        F.col("snapshot_date").alias("valuation_date"), F.col("landed_at").alias("valuation_landed_at")))
    pairs = asof_dates(published, "report_date", valuation_times, "valuation_date", "valuation_date")
    reason = (F.when(F.col("quotes_landed_at").isNull(), "no_quotes")
              .when(F.col("generated_at") < F.col("quotes_landed_at"), "late_quotes")
              .when(F.col("generated_at") < F.col("valuation_landed_at"), "late_valuation"))
    return (published.join(quote_times, "report_date", "left").join(pairs, "report_date")
            .join(valuation_times, "valuation_date", "left")
            .select("report_date", "generated_at", "quotes_landed_at", "valuation_landed_at", reason.alias("reason"))
            .where("reason IS NOT NULL"))
