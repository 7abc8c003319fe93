"""All pipeline stages on a small made-up corpus."""

import random

import corpus_pipeline

from . import rows
from .test_models import texts


def test_stages_keep_columns_and_clean_documents(spark, tmp_dir):
    docs = rows.documents(spark, seed=9, n=40).cache()
    clean = docs.orderBy("doc_id").collect()[8]
    spark.createDataFrame([(1, " ".join(clean.text.split()[:12]))], "item_id long, text string").write.parquet(
        f"{tmp_dir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tmp_dir).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before.count()
    left = {r.doc_id for r in kept.collect()}
    assert left < {r.doc_id for r in docs.collect()}
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()} == left


def test_documents_that_fit_no_language_are_dropped(spark, tmp_dir):
    """The added texts are made up; the short one is too short to judge."""
    odd = [(1000, "wvyx fjpq " * 30, None, 0), (1001, "wvyx", None, 0), (1002, "12 !?", None, 0)]
    docs = texts(spark, 1)
    kept = corpus_pipeline.identify_language(spark, docs.union(spark.createDataFrame(odd, docs.schema)), tmp_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(120), 1001]


def test_rows_with_missing_or_repeated_ids(spark, tmp_dir):
    rng = random.Random(3)
    a, b, c = (" ".join(rows.words(rng, 40)) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (1, a), (1, a), (0, c), (2, c), (2, b)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tmp_dir)
    assert sorted(map(tuple, kept.collect())) == [(0, c), (1, a), (2, b)]
    spark.createDataFrame([(1, a), (2, c)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, tmp_dir).collect()] == [(2, b)]
