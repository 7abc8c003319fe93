"""Highest inner products against a full comparison."""

import numpy as np
import pytest

from quoteflow.llm.vector_search import DualSearch, cover_tree, top_inner_products


@pytest.mark.parametrize("block_rows", [20_000, 40])
def test_equals_full_comparison(spark, block_rows):
    random = np.random.default_rng(7)
    vectors = random.integers(-9, 9, (400, 6))
    vectors[100:220] = vectors[3]  # one vector that many rows share
    odd = [(9001, None), (9002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9003, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + odd,
                               "vec_id long, embedding array<double>")
    got = {}
    for r in top_inner_products(df, df.where("vec_id % 20 = 0"), k=5, block_rows=block_rows).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 400, 20))
    for query, found in got.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert sorted(found) == [(n + 1, i, scores[i]) for n, i in enumerate(order)]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_inner_products(df, df.where("vec_id = 1")).collect()][0] == (1, 1, 2, 3.0)
    assert top_inner_products(df.limit(0), df).count() == 0
    assert top_inner_products(df, df.limit(0)).count() == 0


def clustered(random, centres, each):
    """Vectors in tight groups around directions of different length."""
    around = random.normal(size=(centres, 16)) * 40
    return np.round(np.repeat(around, each, axis=0) + random.normal(size=(centres * each, 16)))


def test_clustered_vectors_spare_most_comparisons():
    vectors = clustered(np.random.default_rng(2), 40, 300)
    ids = np.arange(len(vectors))
    asked = ids[::20]
    job = DualSearch(vectors[asked], asked, vectors, ids, 5)
    job.run()
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :5]
    assert (job.found == order).all()
    assert job.compared < scores.size / 3


def test_children_are_covered_and_apart():
    vectors = clustered(np.random.default_rng(3), 12, 400)
    nodes, inner = [cover_tree(vectors)], 0
    while nodes:
        node = nodes.pop()
        assert np.sqrt(((vectors[node.rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-9
        nodes += node.children
        if node.children:
            inner += 1
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            assert max(c.radius for c in node.children) <= node.radius / 2
            centres = np.array([c.centre for c in node.children])
            apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + np.eye(len(centres)) * 1e9
            assert apart.min() > node.radius / 2
    assert inner
