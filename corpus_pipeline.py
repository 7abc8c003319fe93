"""Prepare a document table for language-model training, stage by stage.

Every stage takes the session, the documents its predecessor kept and the data
folder, and returns a DataFrame that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import decontamination, language, near_duplicates, packing, personal_data
from quoteflow.llm.queries import tokenizer_file
from quoteflow.llm.tables import saved
from quoteflow.session import shared_work_dir


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, as ids may be missing or repeated.

    The keys are saved with the rows, because a second scan could number them differently.
    """
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without letters, and longer ones that fit no language of the table."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, language.fit(docs), id_col="row", least_share=0.05)
    return found.where(F.col("language") != language.UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles: that of the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, id_col=ROW, shingle_words=5, threshold=0.8)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW)
    first = (rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id")
             .agg(F.min(order).alias("first")).select(f"first.{ROW}"))
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _numbered(docs)
    hit = decontamination.benchmark_overlap(rows, benchmark, id_col=ROW).where("n_hit > 0")
    return rows.join(hit.select(ROW), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    masked = personal_data.mask_personal_data(rows, "row")
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*(columns.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 4096 tokens."""
    return packing.packed_sequences(docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
