"""Readers for raw CSV landings as the crawler saves them.

A landing folder holds one headed UTF-8 CSV per date, ``<yyyyMMdd>.csv``.
Columns bind by position to the canonical names under a declared all-text
schema (nothing is inferred, so ``000001`` stays ``000001``), and the date
of each row comes from its file name.  Rows whose width differs from the
vendor's fail the read (``FAILFAST``) instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.functions.numeric import to_number
from quoteflow.schemas import (
    BAR_COLUMNS,
    BAR_NUMERIC,
    QUOTE_COLUMNS,
    VALUATION_COLUMNS,
    text_schema,
)
from quoteflow.sources.paths import has_partition, path_exists
from quoteflow.sources.tables import MissingSourceError

# pandas-style CSV: quotes doubled inside quoted fields.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
                    "encoding": "UTF-8", "pathGlobFilter": "*.csv", "multiLine": "true",
                    # Every column is parsed, so a row of another width fails whatever is selected.
                    "columnPruning": "false"}

FILE_DATE = r"(\d{8})\.csv$"


def read_landing_files(spark: SparkSession, path: str, names, required: bool = True) -> DataFrame:
    """All dated CSV files under ``path`` with canonical names and ``snapshot_date``.

    A missing folder, or one without CSV files, is an error when ``required``
    and an empty table otherwise.
    """
    schema = text_schema(names)
    raw, has_files = None, False
    if path_exists(spark, path):
        raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
        has_files = bool(raw.inputFiles())
    if not has_files:
        if required:
            raise MissingSourceError(f"no CSV landing under {path}")
        raw = spark.createDataFrame([], schema)
        return raw.select(F.lit(None).cast("date").alias("snapshot_date"), *names)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_name"), FILE_DATE, 1), "yyyyMMdd")
    return raw.select(day.alias("snapshot_date"), *names)


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Quote landings: 14 text columns plus ``snapshot_date``.  Required."""
    return read_landing_files(spark, path, QUOTE_COLUMNS, required=True)


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Index bar landings with the six numeric columns as doubles.

    Optional: an absent or empty folder gives zero rows.
    """
    bars = read_landing_files(spark, path, BAR_COLUMNS, required=False)
    return bars.select("snapshot_date", "date", *[to_number(c).alias(c) for c in BAR_NUMERIC])


def read_valuation_files(spark: SparkSession, path: str) -> DataFrame:
    """Valuation landings with index level and P/E as doubles.  Required."""
    pe = read_landing_files(spark, path, VALUATION_COLUMNS, required=True)
    return pe.select("snapshot_date", "date", to_number("index_val").alias("index_val"),
                     to_number("avg_pe").alias("avg_pe"))


def read_fetched_files(spark: SparkSession, path: str, names, keys=(), required: bool = True) -> DataFrame:
    """Raw CSV files of several runs with the columns of a warehouse table.

    Folder names tell what each file is:
    ``snapshot_date=<date>/run_id=<number>/landed_at=<time>/``, then one level
    for each of ``keys`` (``symbol=...`` or ``market=...``).  Vendor columns
    bind by position and stay text; an empty field is NULL.
    """
    folders = text_schema(["snapshot_date", "run_id", "landed_at", *keys])
    schema = StructType([*text_schema(names), *folders])
    raw = None
    if path_exists(spark, path):
        raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if raw is None or not has_partition(spark, path, folders.names):
        if required:
            raise MissingSourceError(f"no CSV landing under {path}")
        raw = spark.createDataFrame([], schema)
    arrived = F.col("landed_at").cast("timestamp_ntz")
    return raw.select(F.col("snapshot_date").cast("date").alias("snapshot_date"),
                      F.col("run_id").cast("bigint").alias("run_id"),
                      arrived.alias("fetched_at"), arrived.alias("landed_at"), *keys, *names)
