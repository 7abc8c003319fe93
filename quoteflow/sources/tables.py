"""Readers for the landed tables of a warehouse folder.

A warehouse folder holds one Parquet table per dataset:

* ``spot_quotes``      quote cross-sections, one landing per crawler run
* ``index_bars``       index daily bars, one landing per (date, symbol, run)
* ``market_valuation`` market P/E history, one landing per run
* ``report_drafts``    generated report narratives
* ``security_sectors`` sector assignments of securities

A table is either ``<name>.parquet`` (file or folder) or a folder ``<name>``.
Each reader selects the declared columns, so Parquet reads only what the
caller's plan needs, and checks the vendor width so that a landing with a
missing or extra column fails instead of binding values to the wrong names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quoteflow.schemas import (
    BAR_COLUMNS,
    BAR_NUMERIC,
    EMPTY_BARS_SCHEMA,
    QUOTE_COLUMNS,
    VALUATION_COLUMNS,
)
from quoteflow.functions.numeric import to_number
from quoteflow.sources.paths import partition_values, path_exists

QUOTE_META = ("snapshot_date", "run_id", "fetched_at", "landed_at")
BAR_META = ("snapshot_date", "symbol", "run_id", "fetched_at", "landed_at")
VALUATION_META = ("snapshot_date", "run_id", "fetched_at", "landed_at", "market")
DATE_FOLDER = "snapshot_date"  # partition column of landed tables
DRAFT_COLUMNS = ("report_date", "generated_at", "model", "temperature", "narrative")


class MissingSourceError(FileNotFoundError):
    """A required dataset has no landing."""


class LandingWidthError(ValueError):
    """A landing does not have the vendor's column count."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _stored_at(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Paths of a dataset that exist, the preferred one first."""
    candidates = (table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}")
    return [path for path in candidates if path_exists(spark, path)]


def folder_dates(spark: SparkSession, data_dir: str, name: str, **fixed: str) -> list[date] | None:
    """Landed dates of a table partitioned by ``snapshot_date``, ascending, from folder names alone.

    ``fixed`` holds values of further partition columns, such as a symbol.
    None if the table is not partitioned by date.
    """
    for path in _stored_at(spark, data_dir, name):
        found = partition_values(spark, path, [DATE_FOLDER, *fixed])
        if found:
            return sorted({date.fromisoformat(day) for day, *rest in found if day and rest == list(fixed.values())})
    return None


def landed_dates(spark: SparkSession, data_dir: str, name: str) -> list[date]:
    """Every landed date of a dataset, ascending: one value per day of the calendar."""
    dates = folder_dates(spark, data_dir, name)
    if dates is None:
        rows = _read(spark, data_dir, name).select(DATE_FOLDER).distinct().collect()
        dates = sorted(r[0] for r in rows)
    return dates


def newest_folder(spark: SparkSession, data_dir: str, name: str, as_of=None, **fixed: str) -> list[date] | None:
    """The newest landed date on or before ``as_of`` as a list, None if folder names do not tell."""
    dates = folder_dates(spark, data_dir, name, **fixed)
    return dates and [d for d in dates if as_of is None or d <= date.fromisoformat(str(as_of))][-1:]


def _read(spark: SparkSession, data_dir: str, name: str, dates: Sequence[date] | None = None) -> DataFrame:
    """The stored table; with ``dates``, only those landings, and no file of another date is opened if it has folders."""
    for path in _stored_at(spark, data_dir, name):
        folders = [f"{path}/{DATE_FOLDER}={day}" for day in dates or ()]
        folders = [f for f in folders if path_exists(spark, f)]
        try:
            table = spark.read.option("basePath", path).parquet(*folders) if folders else spark.read.parquet(path)
            return table if dates is None or folders else table.where(F.col(DATE_FOLDER).isin(list(dates)))
        except AnalysisException as err:
            # A folder without data files (nothing landed yet) has no schema.
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    raise MissingSourceError(f"no landing of {name} under {data_dir}")


def check_width(df: DataFrame, meta, vendor, dataset: str) -> None:
    """Fail unless the table is exactly the metadata plus the vendor columns."""
    extra = [c for c in df.columns if c not in meta]
    if len(extra) != len(vendor) or set(extra) != set(vendor):
        raise LandingWidthError(
            f"{dataset}: expected {len(vendor)} vendor columns {list(vendor)}, "
            f"found {len(extra)}: {extra}"
        )


def read_quotes(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Every quote row of every run, vendor values as text.  Required.

    Like the other readers, it can be limited to the landings of some ``dates``.
    """
    df = _read(spark, data_dir, "spot_quotes", dates)
    check_width(df, QUOTE_META, QUOTE_COLUMNS, "spot_quotes")
    return df.select(*QUOTE_META, *QUOTE_COLUMNS)


def read_bars(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Every index bar row of every run, vendor values as text.

    Bars are optional: an absent source gives an empty table.
    """
    try:
        df = _read(spark, data_dir, "index_bars", dates)
    except MissingSourceError:
        empty = spark.createDataFrame([], EMPTY_BARS_SCHEMA)
        return empty.select(
            "snapshot_date", "symbol", F.lit(None).cast("bigint").alias("run_id"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            "date", *[F.col(c).cast("string").alias(c) for c in BAR_NUMERIC],
        )
    check_width(df, BAR_META, BAR_COLUMNS, "index_bars")
    return df.select(*BAR_META, *BAR_COLUMNS)


def read_valuation(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Every valuation row of every run, vendor values as text.  Required."""
    df = _read(spark, data_dir, "market_valuation", dates)
    check_width(df, VALUATION_META, VALUATION_COLUMNS, "market_valuation")
    return df.select(*VALUATION_META, *VALUATION_COLUMNS)


DRAFT_SCHEMA = ("report_date date, generated_at timestamp_ntz, model string, "
                "temperature double, narrative string")


def read_drafts(spark: SparkSession, data_dir: str, required: bool = True) -> DataFrame:
    """Generated report narratives, one row per generation attempt.

    With ``required=False`` an absent table reads as no drafts.
    """
    try:
        return _read(spark, data_dir, "report_drafts").select(*DRAFT_COLUMNS)
    except MissingSourceError:
        if required:
            raise
        return spark.createDataFrame([], DRAFT_SCHEMA)


def read_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector assignments of securities: ``code, sector, valid_from, landed_at``."""
    return _read(spark, data_dir, "security_sectors").select("code", "sector", "valid_from", "landed_at")


def typed_bars(bars: DataFrame) -> DataFrame:
    """Bars with the six numeric columns converted; ``date`` stays text."""
    return bars.select(
        *[c for c in bars.columns if c not in BAR_NUMERIC],
        *[to_number(c).alias(c) for c in BAR_NUMERIC],
    )


def typed_valuation(pe: DataFrame) -> DataFrame:
    """Valuation with index level and P/E converted; ``date`` stays text."""
    return pe.select(
        *[c for c in pe.columns if c not in ("index_val", "avg_pe")],
        to_number("index_val").alias("index_val"),
        to_number("avg_pe").alias("avg_pe"),
    )


def register_views(views: dict) -> None:
    """Expose DataFrames to SQL under the given names (``spot``, ``hist``, ...).

    Views are session-scoped and lazy: registering reads nothing.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def standard_views(spark: SparkSession, data_dir: str) -> dict:
    """The raw and cleaned tables of a warehouse under their customary SQL names.

    ``spot``, ``hist`` and ``pe`` are every landed row as read; ``spot_clean``,
    ``hist_clean`` and ``pe_clean`` add the cleaning of the analysis jobs.
    """
    from quoteflow.operators import clean

    spot = read_quotes(spark, data_dir)
    hist = typed_bars(read_bars(spark, data_dir))
    pe = typed_valuation(read_valuation(spark, data_dir))
    return {
        "spot": spot,
        "hist": hist,
        "pe": pe,
        "spot_clean": clean.clean_quotes(spot),
        "hist_clean": clean.bar_change_pct(hist),
        "pe_clean": clean.valuation_year(pe),
    }
