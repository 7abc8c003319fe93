"""The training-data operators applied to whole tables of a data folder.

Each function takes the session and the folder and returns a compact result:
ids, counts and digests that can be compared without moving texts.  Models are
trained on about two thirds of the documents, chosen by a checksum of their id,
so that the rest can measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (decontamination, language, lexical_search, near_duplicates, packing, personal_data,
                           repeated_passages, repeated_text, toxicity, vector_search)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept out of all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def tokenizer_file() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document: ``doc_id, held_out, score, predicted``."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.fit(documents, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document, and the items they come from."""
    hits = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, on components in steps of 1/256."""
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double")))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", finite).alias("embedding"))
    best = vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes found elsewhere too."""
    return (repeated_text.without_repeated_text(_table(spark, data_dir, "documents"), length=400)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents = _table(spark, data_dir, "documents")
    filters = language.fit(documents.where(~held_out()))
    return language.identify(documents, filters).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document; counts and digest cover those written plainly."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(plain, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of twenty words seen earlier."""
    return (repeated_passages.without_repeated_passages(_table(spark, data_dir, "documents"), window=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.packed_sequences(_table(spark, data_dir, "documents"), tokenizer_file(), size=4096)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return lexical_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)
