"""Ingestion jobs: scans, landing (first write wins), history upserts, audits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.functions.dates import parse_obs_date
from quoteflow.operators import history, landing, metrics
from quoteflow.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize_counted
from quoteflow.schemas import (
    BAR_COLUMNS,
    BAR_NUMERIC,
    CLEAN_QUOTE_COLUMNS,
    QUOTE_COLUMNS,
    VALUATION_COLUMNS,
)
from quoteflow.session import shared_work_dir
from quoteflow.sources import sinks
from quoteflow.sources.csv_landings import read_fetched_files
from quoteflow.sources.paths import path_exists
from quoteflow.sources.tables import (
    read_bars,
    read_quotes,
    read_valuation,
    typed_bars,
    typed_valuation,
)


# ------------------------------------------------------------------ scans

def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row of every run, canonical names, values as text."""
    return read_quotes(spark, data_dir).select("snapshot_date", *QUOTE_COLUMNS)


def scan_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar row of every run with the six numeric columns as doubles."""
    return typed_bars(read_bars(spark, data_dir)).select(
        "snapshot_date", "symbol", "date", *BAR_NUMERIC)


def scan_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valuation row of every run with index level and P/E as doubles."""
    return typed_valuation(read_valuation(spark, data_dir)).select(
        "snapshot_date", "market", "date", "index_val", "avg_pe")


# ---------------------------------------------------------------- landing

def land(incoming: DataFrame, landed_dir: str, keys: Sequence[str],
         partition_by: Sequence[str]) -> None:
    """Append the first run of every landing key not yet stored in ``landed_dir``.

    Within ``incoming`` the first-arriving run of each key wins; keys already
    stored are skipped whole, so landing the same fetches again, or a later
    run of a stored date, changes nothing.
    """
    spark = incoming.sparkSession
    new = landing.landed(incoming, keys)
    stored = sinks.stored_keys(spark, landed_dir,
                               StructType([incoming.schema[k] for k in partition_by]))
    if stored is not None:
        new = landing.skip_landed(new, stored, keys)
    sinks.append_partitioned(new, landed_dir, partition_by)


def _land_job(spark, incoming, landed_dir, keys, partition_by, columns) -> DataFrame:
    land(incoming, landed_dir, keys, partition_by)
    return sinks.read_partitioned(spark, landed_dir, incoming.schema).select(*columns)


def land_quote_snapshots(spark: SparkSession, data_dir: str,
                         landed_dir: str | None = None) -> DataFrame:
    """Land quote fetches as a table partitioned by snapshot_date."""
    landed_dir = landed_dir or shared_work_dir(spark, "landed-quotes")
    incoming = read_quotes(spark, data_dir)
    return _land_job(spark, incoming, landed_dir, landing.QUOTE_KEYS, ["snapshot_date"],
                     ["snapshot_date", "run_id", *QUOTE_COLUMNS])


def land_index_bars(spark: SparkSession, data_dir: str,
                    landed_dir: str | None = None) -> DataFrame:
    """Land bar fetches as a table partitioned by snapshot_date and symbol."""
    landed_dir = landed_dir or shared_work_dir(spark, "landed-bars")
    incoming = read_bars(spark, data_dir)
    return _land_job(spark, incoming, landed_dir, landing.BAR_KEYS, ["snapshot_date", "symbol"],
                     ["snapshot_date", "symbol", "run_id", *BAR_COLUMNS])


def land_market_valuation(spark: SparkSession, data_dir: str,
                          landed_dir: str | None = None) -> DataFrame:
    """Land valuation fetches as a table partitioned by snapshot_date."""
    landed_dir = landed_dir or shared_work_dir(spark, "landed-valuation")
    incoming = read_valuation(spark, data_dir)
    return _land_job(spark, incoming, landed_dir, landing.VALUATION_KEYS, ["snapshot_date"],
                     ["snapshot_date", "run_id", "market", *VALUATION_COLUMNS])


def land_all(spark: SparkSession, data_dir: str, warehouse_dir: str) -> str:
    """Land all three datasets into ``warehouse_dir`` as a warehouse folder."""
    base = warehouse_dir.rstrip("/")
    land(read_quotes(spark, data_dir), f"{base}/spot_quotes", landing.QUOTE_KEYS,
         ["snapshot_date"])
    land(read_bars(spark, data_dir), f"{base}/index_bars", landing.BAR_KEYS,
         ["snapshot_date", "symbol"])
    land(read_valuation(spark, data_dir), f"{base}/market_valuation", landing.VALUATION_KEYS,
         ["snapshot_date"])
    return base


def land_raw_files(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land raw CSV files of all three datasets as a warehouse folder; return the landed quotes.

    ``raw_dir`` holds the folders ``spot_quotes``, ``index_bars`` and
    ``market_valuation``, laid out as :func:`read_fetched_files` describes.
    Bars may be absent.  Landing the same files again changes nothing.
    The three tables are landed side by side.
    """
    raw, base = raw_dir.rstrip("/"), (warehouse_dir or shared_work_dir(spark, "warehouse")).rstrip("/")
    fetched = read_fetched_files(spark, f"{raw}/spot_quotes", QUOTE_COLUMNS)
    valuation = read_fetched_files(spark, f"{raw}/market_valuation", VALUATION_COLUMNS, ["market"])
    bars = read_fetched_files(spark, f"{raw}/index_bars", BAR_COLUMNS, ["symbol"], required=False)
    with ThreadPoolExecutor() as pool:
        for done in [
            pool.submit(land, bars, f"{base}/index_bars", landing.BAR_KEYS, ["snapshot_date", "symbol"]),
            pool.submit(land, fetched, f"{base}/spot_quotes", landing.QUOTE_KEYS, ["snapshot_date"]),
            pool.submit(land, valuation, f"{base}/market_valuation", landing.VALUATION_KEYS, ["snapshot_date"]),
        ]:
            done.result()
    return sinks.read_partitioned(spark, f"{base}/spot_quotes", fetched.schema).select(
        "snapshot_date", "run_id", "landed_at", *QUOTE_COLUMNS)


# ------------------------------------------------------- history upserts

def _first_run(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first run of each key, ``run``, and the history partitions it has rows in, ``parts``."""
    return runs.groupBy(*keys).agg(F.min("run").alias("run"), F.min_by("parts", "run").alias("parts"))


def upsert_history(incoming: DataFrame, table_dir: str, keys: Sequence[str], group: str,
                   to_history, columns: Sequence[str]) -> DataFrame:
    """Merge raw landing rows into a history table and return the table.

    Only the first run of each landing key counts, whichever run is merged
    first.  ``table_dir`` holds the landed rows and the history, both
    partitioned by ``group`` and calendar year, and a list of merged runs with
    the partitions they have rows in.  A merge adds the rows of runs not seen
    before and rebuilds just the partitions that they, or a later run that
    they displace, have rows in; no other stored file is opened.
    The list of runs is written last, so a merge that stopped is repeated whole.
    """
    spark, base, keys, parts = incoming.sparkSession, table_dir.rstrip("/"), list(keys), [group, "year"]
    dated = incoming.withColumn("year", F.year(parse_obs_date("date")))
    runs = dated.groupBy(*keys, "run_id").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.collect_set(F.when(F.col("year").isNotNull(), F.struct(*parts))).alias("parts"))
    offered = _first_run(runs.select(*keys, F.struct("first_landed_at", "run_id").alias("run"), "parts"), keys)
    first_merge = not path_exists(spark, f"{base}/runs")
    merged = sinks.read_partitioned(spark, f"{base}/runs", offered.schema)
    known = _first_run(merged, keys).withColumnsRenamed({"run": "known", "parts": "displaced"})
    new, found = materialize_counted(offered.join(known, keys, "left").where("known IS NULL OR run < known").drop("known"))
    if found or first_merge:
        dated = dated.where("year IS NOT NULL")
        chosen = new.select(*keys, "run.run_id")
        rows = dated.join(F.broadcast(chosen) if found <= BROADCAST_ROW_LIMIT else chosen, [*keys, "run_id"], "left_semi")
        storing = [lambda: sinks.append_partitioned(rows, f"{base}/landed", parts)]
        touched = new.select(F.explode(F.array_union("parts", F.coalesce("displaced", F.array().cast(new.schema["parts"].dataType))))
                             .alias("part")).select("part.*").distinct()
        merging = rows
        if not first_merge:
            storing.pop()()  # the merge below reads what is stored here
            touched = broadcast_if_small(touched)
            counted = broadcast_if_small(_first_run(merged.unionByName(new.drop("displaced")), keys).select(*keys, "run.run_id"))
            merging = (sinks.read_partitioned(spark, f"{base}/landed", dated.schema).join(touched, parts, "left_semi")
                       .join(counted, [*keys, "run_id"], "left_semi"))
        rebuilt = to_history(merging)
        # A row without a date stands for each rebuilt year, so a year left without rows is replaced too.
        rebuilt = rebuilt.withColumn("year", F.year(rebuilt.columns[1])).unionByName(touched, allowMissingColumns=True)
        storing.append(lambda: sinks.overwrite_partitions(rebuilt, f"{base}/history", parts))
        with ThreadPoolExecutor(len(storing)) as pool:
            for done in [pool.submit(store) for store in storing]:
                done.result()
        new.drop("displaced").write.mode("append").parquet(f"{base}/runs")
    history_schema = to_history(dated).withColumn("year", F.lit(0)).schema
    stored = sinks.read_partitioned(spark, f"{base}/history", history_schema)
    return stored.where(F.col(history_schema.names[1]).isNotNull()).select(*columns)


BAR_HISTORY_COLUMNS = ("symbol", "bar_date", *history.BAR_VALUES, "snapshot_date")
VALUATION_HISTORY_COLUMNS = ("market", "obs_date", "index_val", "avg_pe", "snapshot_date")


def upsert_index_bar_history(spark: SparkSession, data_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Merge all bar landings into the history keyed by (symbol, bar_date)."""
    return upsert_history(
        read_bars(spark, data_dir), table_dir or shared_work_dir(spark, "bar-history"),
        landing.BAR_KEYS, "symbol",
        lambda rows: history.merge_bar_history(history.bar_history_rows(rows)), BAR_HISTORY_COLUMNS)


def upsert_valuation_history(spark: SparkSession, data_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """Merge all valuation landings into the history keyed by (market, obs_date)."""
    return upsert_history(
        read_valuation(spark, data_dir), table_dir or shared_work_dir(spark, "valuation-history"),
        landing.VALUATION_KEYS, "market",
        lambda rows: history.merge_valuation_history(history.valuation_history_rows(rows)),
        VALUATION_HISTORY_COLUMNS)


# ---------------------------------------------------------------- audits

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and canonical columns of each input and of the cleaned quotes."""
    return profile(read_quotes(spark, data_dir), read_bars(spark, data_dir),
                   read_valuation(spark, data_dir))


def profile(quotes: DataFrame, bars: DataFrame, valuation: DataFrame) -> DataFrame:
    """Counts of quotes, bars, valuation and cleaned quotes with their columns."""
    required = F.col("code").isNotNull() & F.col("price").isNotNull()
    return metrics.table_profile([
        (quotes, [("spot", QUOTE_COLUMNS, None), ("spot_clean", CLEAN_QUOTE_COLUMNS, required)]),
        (bars, [("hist", BAR_COLUMNS, None)]),
        (valuation, [("pe", VALUATION_COLUMNS, None)]),
    ])


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, arrival, lateness and kept flag of every landing of every dataset."""
    return (
        landing.landing_audit(read_quotes(spark, data_dir), "spot_quotes")
        .unionByName(landing.landing_audit(read_bars(spark, data_dir), "index_bars"))
        .unionByName(landing.landing_audit(read_valuation(spark, data_dir), "market_valuation"))
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: runs of each dataset and how late the quotes arrived."""
    return landing.snapshot_coverage(read_quotes(spark, data_dir), read_bars(spark, data_dir),
                                     read_valuation(spark, data_dir))

