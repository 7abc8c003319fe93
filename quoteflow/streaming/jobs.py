"""Streaming jobs: landing, quarantine, per-date summaries, bar history and headline figures.

Each job takes a streaming DataFrame of raw landings (the columns of the
warehouse table it lands), an output folder and a checkpoint folder, and
returns the started query.  Outputs are read back with the ``read_*``
functions.  State outputs are small per-key tables: one row per date for
summaries, k rows per date for top lists, one row per (symbol, bar date)
for the bar history, one row per (landing date, market, year) for the
valuation sums behind the report's P/E figures.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteflow.functions.numeric import to_summable
from quoteflow.operators import clean, history, metrics, rankings
from quoteflow.operators.landing import BAR_KEYS, QUOTE_KEYS, VALUATION_KEYS
from quoteflow.schemas import (
    BAR_COLUMNS,
    DEFAULT_MARKET,
    QUOTE_COLUMNS,
    VALUATION_COLUMNS,
    text_schema,
)
from quoteflow.sources.paths import path_exists
from quoteflow.sources.tables import typed_valuation
from quoteflow.streaming.landing import (
    AppendOutput,
    LandingStream,
    StateOutput,
    read_appended,
    read_state,
    start,
)


def _dirs(out_dir: str) -> dict:
    base = out_dir.rstrip("/")
    return {"owners": f"{base}/_owners", "landed": f"{base}/landed",
            "quarantine": f"{base}/quarantine", "summary": f"{base}/summary",
            "top": f"{base}/top_gainers", "history": f"{base}/bar_history",
            "pe_yearly": f"{base}/pe_yearly"}


# ---------------------------------------------------------------- quotes

def _keep_columns(columns: Sequence[str]):
    return lambda landed: landed.select(*columns)


def _summary_merge(previous: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Per-date running breadth counts and exact change sums."""
    quotes = clean.with_change(clean.clean_quotes(landed))
    c = F.col("change_pct")
    partial = quotes.groupBy("snapshot_date").agg(
        F.count(F.when(c > 0, 1)).alias("up_count"),
        F.count(F.when(c < 0, 1)).alias("down_count"),
        F.count(F.when(c == 0, 1)).alias("flat_count"),
        F.sum(to_summable(c)).cast("decimal(38,8)").alias("change_sum"),
        F.count(c).alias("change_n"),
    )
    both = partial if previous is None else partial.unionByName(previous)
    return both.groupBy("snapshot_date").agg(
        *[F.sum(x).cast("bigint").alias(x) for x in ("up_count", "down_count", "flat_count")],
        F.sum("change_sum").cast("decimal(38,8)").alias("change_sum"),
        F.sum("change_n").cast("bigint").alias("change_n"),
    )


def _top_merge(k: int):
    def merge(previous: DataFrame | None, landed: DataFrame) -> DataFrame:
        rows = clean.clean_quotes(landed).select("snapshot_date", "code", "name", "change_pct")
        if previous is not None:
            rows = rows.unionByName(previous.select("snapshot_date", "code", "name", "change_pct"))
        return rankings.top_gainers(rows, k, ["snapshot_date"])
    return merge


def quote_stream(out_dir: str, land: bool = True, quarantine: bool = False,
                 summary: bool = False, top_k: int | None = None) -> LandingStream:
    """A landing handler for quotes with the chosen outputs."""
    d = _dirs(out_dir)
    outputs = []
    if land:
        outputs.append(AppendOutput(d["landed"], _keep_columns(
            ["snapshot_date", "run_id", "fetched_at", "landed_at", *QUOTE_COLUMNS])))
    if quarantine:
        outputs.append(AppendOutput(d["quarantine"], clean.quarantine_quotes))
    if summary:
        outputs.append(StateOutput(d["summary"], _summary_merge))
    if top_k:
        outputs.append(StateOutput(d["top"], _top_merge(top_k)))
    return LandingStream(d["owners"], QUOTE_KEYS, outputs)


def land_quotes(stream: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Land quote fetches as they arrive into ``out_dir/landed``."""
    return start(stream, quote_stream(out_dir, **kw), checkpoint_dir)


def quarantine_quotes(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Route unusable landed quote rows to ``out_dir/quarantine``."""
    return start(stream, quote_stream(out_dir, land=False, quarantine=True), checkpoint_dir)


def daily_market_summary(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep per-date breadth and mean change current in ``out_dir/summary``."""
    return start(stream, quote_stream(out_dir, land=False, summary=True), checkpoint_dir)


def daily_top_gainers(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      k: int = 10) -> StreamingQuery:
    """Keep each date's top ``k`` gainers current in ``out_dir/top_gainers``."""
    return start(stream, quote_stream(out_dir, land=False, top_k=k), checkpoint_dir)


def _landed_schema(text_columns) -> StructType:
    keys = StructType().add("snapshot_date", "date").add("run_id", "long")
    return StructType([*keys, *text_schema(text_columns)])


def read_landed_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, _dirs(out_dir)["landed"], _landed_schema(QUOTE_COLUMNS))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, _dirs(out_dir)["quarantine"], _landed_schema(
        ["code", "name", "price", "change_pct", "reason"]))


def _summary_state(spark: SparkSession, out_dir: str) -> DataFrame:
    state = read_state(spark, _dirs(out_dir)["summary"])
    mean = F.round(F.try_divide(F.col("change_sum"), F.col("change_n").cast("decimal(20,0)")), 2)
    return state.select("snapshot_date", "up_count", "down_count", "flat_count", "change_n",
                        mean.cast("double").alias("avg_change"))


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return _summary_state(spark, out_dir).where(F.col("change_n") > 0).drop("change_n")


def read_top_gainers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, _dirs(out_dir)["top"]).select(
        "snapshot_date", F.col("rank").cast("int").alias("rank"), "code", "name", "change_pct")


# ------------------------------------------------------------------ bars

def _history_merge(previous: DataFrame | None, landed: DataFrame) -> DataFrame:
    rows = history.bar_history_rows(landed)
    if previous is not None:
        rows = rows.unionByName(previous.select(*rows.columns))
    return history.merge_bar_history(rows)


def bar_stream(out_dir: str, land: bool = True, upsert: bool = False) -> LandingStream:
    d = _dirs(out_dir)
    outputs = []
    if land:
        outputs.append(AppendOutput(d["landed"], _keep_columns(
            ["snapshot_date", "symbol", "run_id", "fetched_at", "landed_at", *BAR_COLUMNS]),
            ("snapshot_date", "symbol")))
    if upsert:
        outputs.append(StateOutput(d["history"], _history_merge))
    return LandingStream(d["owners"], BAR_KEYS, outputs)


def land_index_bars(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Land bar fetches per (date, symbol) as they arrive into ``out_dir/landed``."""
    return start(stream, bar_stream(out_dir), checkpoint_dir)


def upsert_index_bars(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge bar landings into ``out_dir/bar_history`` as they arrive."""
    return start(stream, bar_stream(out_dir, land=False, upsert=True), checkpoint_dir)


def read_landed_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, _dirs(out_dir)["landed"], _landed_schema(
        ["symbol", *BAR_COLUMNS])).select("snapshot_date", "symbol", "run_id", *BAR_COLUMNS)


def read_bar_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, _dirs(out_dir)["history"]).select(
        "symbol", "bar_date", *history.BAR_VALUES, "snapshot_date")




# ------------------------------------------------------------- valuation

# Exact P/E sums of one (landing date, market, year) keep this type in every
# state version, so the versions share one schema.
PE_SUM_DECIMAL = "decimal(34,8)"


def _pe_year_merge(previous: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Per (landing date, market, year) running exact P/E sums and counts."""
    pe = clean.valuation_year(typed_valuation(landed))
    v = to_summable("avg_pe")
    keys = ("snapshot_date", "market", "year")
    partial = pe.groupBy(*keys).agg(F.sum(v).cast(PE_SUM_DECIMAL).alias("pe_sum"),
                                    F.count(v).alias("pe_n"))
    both = partial if previous is None else partial.unionByName(previous.select(*partial.columns))
    return both.groupBy(*keys).agg(F.sum("pe_sum").cast(PE_SUM_DECIMAL).alias("pe_sum"),
                                   F.sum("pe_n").cast("bigint").alias("pe_n"))


def valuation_stream(out_dir: str, land: bool = True, figures: bool = False) -> LandingStream:
    """A landing handler for valuation with the chosen outputs."""
    d = _dirs(out_dir)
    outputs = []
    if land:
        outputs.append(AppendOutput(d["landed"], _keep_columns(
            ["snapshot_date", "run_id", "fetched_at", "landed_at", "market",
             *VALUATION_COLUMNS])))
    if figures:
        outputs.append(StateOutput(d["pe_yearly"], _pe_year_merge))
    return LandingStream(d["owners"], VALUATION_KEYS, outputs)


def track_valuation(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    land: bool = False) -> StreamingQuery:
    """Keep the yearly P/E sums of every valuation landing current in ``out_dir``."""
    return start(stream, valuation_stream(out_dir, land=land, figures=True), checkpoint_dir)


def _landed_dates(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = _dirs(out_dir)["owners"]
    return spark.read.parquet(path).select("snapshot_date") if path_exists(spark, path) else None


def read_report_metrics(spark: SparkSession, quotes_dir: str, valuation_dir: str,
                        market: str = DEFAULT_MARKET) -> DataFrame:
    """Headline report figures per landed quote date, from two streams' outputs.

    ``quotes_dir`` is the output of a quote stream with the per-date summary
    (``daily_market_summary`` or ``land_quotes(summary=True)``);
    ``valuation_dir`` that of ``track_valuation``.  Every input is a per-date
    (or per date, market and year) table; each quote date takes the newest
    valuation landing on or before it, so a late valuation landing moves the
    figures of every date after it.
    """
    dates = _landed_dates(spark, quotes_dir).select(F.col("snapshot_date").alias("report_date"))
    summary = _summary_state(spark, quotes_dir).withColumnRenamed("snapshot_date", "report_date")
    valuation_dates = _landed_dates(spark, valuation_dir)
    if valuation_dates is None:
        # No valuation has landed yet: every date keeps NULL P/E figures.
        valuation_dates = spark.createDataFrame([], "snapshot_date date")
        yearly = spark.createDataFrame([], "snapshot_date date, year int, avg_pe_val double")
    else:
        state = read_state(spark, _dirs(valuation_dir)["pe_yearly"])
        yearly = state.where(F.col("market") == market).select(
            "snapshot_date", "year",
            F.try_divide(F.col("pe_sum").cast("double"), F.col("pe_n")).alias("avg_pe_val"))
    figures = metrics.pe_figures(yearly, ["snapshot_date"]).withColumnRenamed(
        "snapshot_date", "valuation_date")
    return metrics.headline_metrics(dates, summary.drop("change_n"), valuation_dates, figures)
