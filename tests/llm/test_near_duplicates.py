"""Near-duplicate groups against all pairs, and the early-stopping rule."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from quoteflow.llm.near_duplicates import _early_shingles, _ranked, least_matches, near_duplicates

from . import rows


def _check_against_all_pairs(docs) -> dict:
    """Compare the groups of ``docs`` with those found by comparing every pair, and return them."""
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for doc_id, text in rows.texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        size = min(2, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    return group


def test_groups_equal_those_of_all_pairs(spark):
    group = _check_against_all_pairs(rows.documents(spark, seed=4))
    assert len(set(group.values())) < len(group) - 10


def test_variants_around_the_threshold(spark, monkeypatch):
    """Texts of different lengths made from one text, some pairs of which are just similar enough."""
    monkeypatch.setattr("quoteflow.llm.near_duplicates._CROWD", 20)
    random, texts = Random(8), []
    for _ in range(160):
        words = [f"w{i}" for i in range(random.randint(88, 100))]
        for place in random.sample(range(len(words)), random.randint(2, 9)):
            words[place] = f"x{random.randrange(400)}"
        texts.append(" ".join(words))
    group = _check_against_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 10 < len(set(group.values())) < 150


def test_rarest_shingles_of_each_set(spark):
    """Sets that mostly consist of frequent shingles, some of which are needed to fill the rarest fifth."""
    random, sets = Random(5), {}
    for node in range(300):
        own = random.sample(range(-40, 0), 30) + random.sample(range(100, 2000), random.randint(0, 12))
        sets[node] = np.array(sorted(own), np.int64)
    shared_by = Counter(int(s) for own in sets.values() for s in own)
    expected = set()
    for node, own in sets.items():
        ranked = sorted(own.tolist(), key=lambda s: (shared_by[s], s))
        expected |= {(node, s, i) for i, s in enumerate(ranked, 1) if i <= 0.2 * len(own) + 1.000001 and shared_by[s] > 1}
    table = spark.createDataFrame([(n, len(own), n, bytearray(own.tobytes())) for n, own in sets.items()],
                                  "node long, n long, component long, shingles binary")
    got = [(r.node, r.shingle, r.place) for r in _early_shingles(table, "bigint", 0.8).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_frequent_shingles_become_rows_only_where_they_come_early():
    frequent = np.arange(100, 0, -1)
    own = [np.arange(1, 101), np.arange(1, 201)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2]), pa.array([100, 200]), pa.array([1, 2]), pa.array([s.tobytes() for s in own])],
        names=["node", "n", "component", "shingles"])
    rows = pa.Table.from_batches(_ranked(frequent, 0.8, early=True)(batch)).to_pylist()
    assert [(r["node"], r["shingle"], r["place"]) for r in rows] == [(1, 101 - i, i) for i in range(1, 22)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "a B c"), (6, None)],
                                 "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicates(docs).where("doc_id IS NOT NULL").collect())
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (5, 1, 3, False), (6, 0, 6, True)]
    assert near_duplicates(docs).count() == 5
    assert near_duplicates(rows.empty(docs)).count() == 0


def test_pairs_near_the_threshold_outlast_early_batches():
    assert least_matches(40, 0.8, 1e-9) < 0.8 * 40 - 8
    assert least_matches(200, 0.8, 1e-9) > 110


def test_regular_words_are_told_apart(spark):
    docs = spark.createDataFrame([(i, text.split()[9]) for i, text in rows.regular_words()], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 2
