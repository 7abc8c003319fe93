"""Ranked search against the scores of all made-up documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from quoteflow.llm.lexical_search import BLOCK, Collection, Shard, ranked_search

from . import rows

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def all_scores(texts, items):
    counts = {i: Counter(WORDS.findall((t or "").translate(LOWER))) for i, t in texts.items()}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    number, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    found_in = Counter(term for c in counts.values() for term in c)
    out = {}
    for item, terms in items.items():
        scores = []
        for doc, own in counts.items():
            spread = 50 + 50 * lengths[doc] * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * found_in[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * spread)) for t in terms if own[t])
            if score:
                scores.append((-score, doc))
        out[item] = [(n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores))]
    return out


@pytest.mark.parametrize("shard_postings, item_terms", [(1_000_000, 2_000_000), (40, 30)])
def test_equals_scores_of_all_documents(spark, shard_postings, item_terms):
    docs = rows.documents(spark, seed=13, n=150)
    texts = rows.texts_of(docs)
    some = [t for t in texts.values() if 20 < len(t) < 900]
    asked = [(i, some[i * 7][:200].upper()) for i in range(9)] + [(20, None), (21, ""), (22, "?"), (23, "unheard-of0"), (1, "end")]
    terms = {}
    for item, text in asked:
        terms.setdefault(item, set()).update(WORDS.findall((text or "").translate(LOWER)))
    expected = {i: found[:7] for i, found in all_scores(texts, terms).items() if found}
    items = spark.createDataFrame(asked, "item_id long, text string")
    got = {}
    for r in ranked_search(docs, items, k=7, shard_postings=shard_postings, item_terms=item_terms).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {i: sorted(found) for i, found in got.items()} == expected


def test_blocks_are_rejected_unread():
    random = np.random.default_rng(5)
    number = 20_000
    pairs = [np.sort(random.choice(number, n, replace=False)) for n in (40, 15_000, 15_000, 15_000)]
    documents, terms = np.concatenate(pairs), np.repeat(np.arange(4), [len(p) for p in pairs])
    shard = Shard(Collection.of(number, number * 50, np.bincount(terms)), random.integers(20, 80, number), documents, terms,
                  random.integers(1, 4, len(terms)))
    found, scores = shard.best(np.arange(4), 10)
    assert len(found) == 10 and set(found) <= set(pairs[0])
    assert shard.unpacked < len(terms) / BLOCK / 4


def test_empty_tables(spark):
    docs = rows.documents(spark, n=3)
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert ranked_search(rows.empty(docs), items).count() == 0
    assert ranked_search(docs, rows.empty(items)).count() == 0
