"""The compact results over whole tables."""

import hashlib
import os

from quoteflow.llm import queries
from quoteflow.llm.personal_data import KINDS, plain_spans


def test_personal_data_digests(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s.kind == k for s in spans) for k in KINDS]
