"""Anchors against a plain reading of the rule, and where made-up texts match."""

import re

import xxhash
from pyspark.sql import functions as F

from quoteflow.llm.fingerprints import fingerprints, likeness, matching_passages

from . import rows


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def expected_anchors(text, size):
    words = re.findall(r"[^\W_]+", text.lower()) or re.findall(r"\S", text)
    hashes = [signed(xxhash.xxh64(w.encode(), seed=42).intdigest()) for w in words]
    padded = [None] * (size - 1) + hashes
    out = []
    for i in range(len(padded) if words else 0):
        stretch = padded[i:i + size]
        least = min(h for h in stretch if h is not None)
        if least == stretch[0] or len(stretch) == size and least == stretch[-1]:
            seed = 42
            for h in stretch:
                if h is not None:
                    seed = xxhash.xxh64((h % (1 << 64)).to_bytes(8, "little"), seed=seed).intdigest()
            out.append((i, signed(seed)))
    return out


def test_anchors_follow_the_rule(spark):
    docs = rows.documents(spark, seed=11, n=30)
    for size in (1, 5, 8):
        got = fingerprints(docs, stretch=size).collect()
        assert {r.doc_id: list(zip(r.places, r.anchors)) for r in got} == {
            i: expected_anchors(text, size) for i, text in rows.texts_of(docs).items()}


def test_odd_texts(spark):
    texts = [None, " \n", "!?", "one", "日本語の文", "One, one!", "one one"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id int, text string, anchors array<int>")
    got = {r.doc_id: r for r in fingerprints(docs.union(docs.where("doc_id = 3"))).collect()}
    assert [got[i].fingerprint == "" for i in range(7)] == [True, True, False, False, False, False, False]
    assert got[5].fingerprint == got[6].fingerprint
    assert len(got[4].anchors) > 2  # every character is a word
    assert fingerprints(docs.limit(0)).count() == 0


def test_an_insertion_moves_anchors_but_keeps_them(spark):
    words = [f"w{i * i}" for i in range(400)]
    edited = words[:200] + [f"new{i}" for i in range(20)] + words[200:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "other words"), (4, None), (5, "")],
                                 "doc_id int, text string")
    prints = fingerprints(docs).cache()
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 1), (4, 5)], "a int, b int")
    left, right = (prints.select(F.col("doc_id").alias(c), F.col("anchors").alias(f"{c}_anchors")) for c in "ab")
    alike = {(r.a, r.b): r.x for r in pairs.join(left, "a").join(right, "b")
             .select("a", "b", likeness("a_anchors", "b_anchors").alias("x")).collect()}
    assert alike[1, 2] > 0.85 and alike[1, 3] == 0 and alike[1, 1] == alike[4, 5] == 1
    found = matching_passages(pairs.where("a = 1 AND b = 2"), prints).orderBy("first").collect()
    assert [r["shift"] for r in found] == [0, -20]
    assert found[0]["last"] <= 200 + 7 and found[1]["first"] >= 200
