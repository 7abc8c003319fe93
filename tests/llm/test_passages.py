"""Repeated passages and strings, and benchmark overlap, against brute force."""

import re
from collections import Counter, defaultdict

import pytest

from quoteflow.llm.decontamination import benchmark_overlap
from quoteflow.llm.repeated_passages import without_repeated_passages
from quoteflow.llm.repeated_text import without_repeated_text

from . import rows

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("bucket_bytes", [2_000_000, 1])
def test_passages_seen_earlier_are_removed(spark, bucket_bytes):
    docs = rows.documents(spark)
    seen, expected = set(), {}
    for doc_id, text in sorted(rows.texts_of(docs).items()):
        words, gone = SPACED.findall(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = without_repeated_passages(docs, bucket_bytes=bucket_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert any(r.n_removed for r in got)


@pytest.mark.parametrize("bucket_bytes", [2_000_000, 1])
def test_strings_found_elsewhere_are_removed(spark, bucket_bytes):
    docs = rows.documents(spark, seed=2)
    texts = {k: v.encode() for k, v in rows.texts_of(docs).items()}
    counts = Counter(t[i:i + 90] for t in texts.values() for i in range(len(t) - 89))
    expected = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 89):
            if counts[text[i:i + 90]] > 1:
                gone[i:i + 90] = b"\1" * 90
        expected[doc_id] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                            bytes(c for c, g in zip(text, gone) if not g))
    got = without_repeated_text(docs, length=90, bucket_bytes=bucket_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert any(r.n_removed for r in got)


def test_benchmark_windows_are_found_whole(spark):
    docs = rows.documents(spark, seed=3)
    texts = rows.texts_of(docs)
    long = max(texts.values(), key=len).split()
    items = [(1, " ".join(long[40:75])), (2, "The, END!"), (3, None), (4, ""), (10, " ".join(long[60:70]).upper()),
             (None, " ".join(long[200:215])), (5, " ".join(long[500:509]) + " other")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    expected = {}
    for doc_id, text in texts.items():
        words, hit, found = pattern.findall(text.translate(lower)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        expected[doc_id] = (len(words), len(hit), sorted(str(f) for f in found if f is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs, benchmark).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert benchmark_overlap(docs, rows.empty(benchmark)).where("n_hit > 0").count() == 0


def test_empty_tables_give_empty_results(spark):
    none = rows.empty(rows.documents(spark, n=2))
    benchmark = none.select("text", none.doc_id.alias("item_id"))
    assert without_repeated_passages(none).count() == 0
    assert without_repeated_text(none).count() == 0
    assert benchmark_overlap(none, benchmark).count() == 0


def test_repeated_and_unnamed_rows_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "b")], "doc_id long, text string")
    got = sorted((r.n_removed, r.n_words) for r in without_repeated_passages(docs).collect())
    assert got == [(0, 1), (0, 40), (40, 40), (40, 40)]
    assert without_repeated_text(docs, length=50).where("n_removed > 0").count() == 3


def test_regular_words_are_told_apart(spark):
    docs = spark.createDataFrame(rows.regular_words(), "doc_id long, text string")
    assert without_repeated_passages(docs, window=15).where("n_removed > 0").count() == 0
    assert without_repeated_text(docs, length=1000).where("n_removed > 0").count() == 0
    assert benchmark_overlap(docs, docs.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")).where("n_hit > 0").count() == 1
