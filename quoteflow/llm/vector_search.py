"""Exact highest-inner-product search with a pair of cover trees.

Vectors are spread over blocks around pivots.  A query is first searched for in
the block around it, which gives a score to beat, and then in those blocks only
that can hold a better vector.  Each task builds a cover tree of one block's
vectors and one of the queries sent to it, and walks both together.
A pair of nodes is dropped when no vector under the one can beat the worst kth
score among the queries under the other; that follows from the nodes' centres
and covering radii.  Results are exact whatever the pivots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import map_batches, saved
from quoteflow.session import ensure_workers_import_package

BLOCK_ROWS = 20_000
QUERY_ROWS = 4_000
LEAF = 256
MOST_CHILDREN = 256
PIVOTS = 64
TILE = 2_048  # vectors compared at once


@dataclass
class Node:
    """``rows`` all lie within ``radius`` (the covering radius) of ``centre``; children split them."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"]


def cover_tree(vectors: np.ndarray, leaf: int = LEAF, per_child: int = 32) -> Node:
    """A cover tree: children lie within half their parent's radius of one of its vectors, which are further apart.

    A node stays whole if that takes more than one centre for every ``per_child`` vectors,
    or 256 in all, as with vectors that form no clusters; splitting it would spare no comparison.
    """

    def build(rows: np.ndarray, first: int) -> Node:
        own = vectors[rows]
        near = np.sqrt(((own - vectors[first]) ** 2).sum(axis=1))
        node = Node(vectors[first], float(near.max()), rows, [])
        if len(rows) <= leaf or not node.radius:
            return node
        centres, owner = [first], np.zeros(len(rows), np.int64)
        while near.max() > node.radius / 2:
            if len(centres) >= min(MOST_CHILDREN, len(rows) // per_child):
                return node
            farthest = int(near.argmax())
            to_new = np.sqrt(((own - own[farthest]) ** 2).sum(axis=1))
            closer = to_new < near
            near[closer], owner[closer] = to_new[closer], len(centres)
            centres.append(int(rows[farthest]))
        node.children = [build(rows[owner == i], centre) for i, centre in enumerate(centres)]
        return node

    return build(np.arange(len(vectors)), 0)


class DualSearch:
    """The best ``k`` rows of ``vectors`` for each query, other than the query itself."""

    def __init__(self, queries, query_ids, vectors, ids, k: int, least=None):
        """``least`` holds for each query a score that at least ``k`` other vectors reach."""
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.least = np.full(len(queries), -np.inf) if least is None else least
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0

    def run(self) -> None:
        if len(self.queries) and len(self.vectors):
            self._visit(cover_tree(self.queries, leaf=32, per_child=4), [cover_tree(self.vectors)])

    def _worst(self, rows: np.ndarray) -> float:
        """What a vector must reach to be of use to any of these queries."""
        return np.maximum(self.scores[rows, -1], self.least[rows]).min()

    def _visit(self, query: Node, candidates: list[Node]) -> None:
        """Search ``candidates`` for the queries under one node, most promising first."""
        while True:
            centres = np.stack([n.centre for n in candidates])
            radii = np.array([n.radius for n in candidates])
            # The highest inner product of any vector of one ball with any of the other.
            bounds = (centres @ query.centre + np.sqrt((centres ** 2).sum(axis=1)) * query.radius
                      + radii * (np.sqrt((query.centre ** 2).sum()) + query.radius)) * (1 + 1e-9) + 1e-6
            keep = bounds >= self._worst(query.rows)
            order = np.argsort(-bounds[keep], kind="stable")
            candidates, bounds = [np.array(candidates, object)[keep][i] for i in order], bounds[keep][order]
            if not candidates:
                return
            if not query.children or all(not n.children for n in candidates):
                break
            if max(n.radius for n in candidates) <= query.radius:
                for child in query.children:
                    self._visit(child, candidates)
                return
            candidates = [c for n in candidates for c in (n.children or [n])]
        if query.children:
            for child in query.children:
                self._visit(child, candidates)
            return
        for node, bound in zip(candidates, bounds):
            if bound < self._worst(query.rows):
                break
            if node.children:
                self._visit(query, node.children)
            else:
                self._compare(query.rows, node.rows)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        for i in range(0, len(rows), LEAF):
            for j in range(0, len(others), TILE):
                self._compare_tile(rows[i:i + LEAF], others[j:j + TILE])

    def _compare_tile(self, rows: np.ndarray, others: np.ndarray) -> None:
        self.compared += len(rows) * len(others)
        scores = self.queries[rows] @ self.vectors[others].T
        scores[self.query_ids[rows][:, None] == self.ids[others]] = -np.inf
        k = self.k
        least = np.maximum(self.scores[rows, -1], self.least[rows])
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        query, other = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        # The best k of these few and of those found before, smaller ids first among equals.
        touched, place = np.unique(query, return_inverse=True)
        rows = rows[touched]
        place = np.concatenate([place, np.repeat(np.arange(len(rows)), k)])
        score = np.concatenate([scores[query, other], self.scores[rows].ravel()])
        found = np.concatenate([self.ids[others[other]], self.found[rows].ravel()])
        order = np.lexsort((found, -score, place))
        begins = np.searchsorted(place[order], np.arange(len(rows)))
        chosen = order[begins[:, None] + np.arange(k)]
        self.scores[rows], self.found[rows] = score[chosen], found[chosen]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(float)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query vector the ``k`` other vectors with the highest inner product.

    Returns ``query_id, rank`` (from 1), ``id_col`` and ``score``; fewer than
    ``k`` rows if there are fewer other vectors.  Ties go to the smaller id.
    Scores are exact for whole-number components.  Ids are whole numbers; a
    query never finds its own id.  Vectors that are null, empty, hold a null
    or non-finite component, or differ in length from most take no part, and
    neither do rows without an id.  Other columns are ignored.

    Only the smallest ``k + 1`` ids of equal vectors can appear in a result,
    so further copies are left out before the search.
    """
    spark = vectors.sparkSession
    ensure_workers_import_package(spark)
    complete = ("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND "
                "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")

    def cleaned(df):
        return df.select(F.col(id_col).cast("bigint").alias("id"),
                         F.col(vector_col).cast("array<double>").alias("vector")).where(complete)

    sizes = cleaned(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    dimensions = int(sizes.n)
    same_size = F.size("vector") == dimensions
    # A few copies of each distinct vector; the partial ranking runs before the shuffle.
    copies = Window.partitionBy("vector").orderBy("id")
    data = saved(cleaned(vectors).where(same_size).withColumn("copy", F.row_number().over(copies))
                 .where(F.col("copy") <= k + 1).drop("copy"))
    asked = saved(cleaned(queries).where(same_size).dropDuplicates(["id"]))

    # Neighbouring vectors share a block where possible.  Pivots are a small sample; crowded ones are split.
    pivots = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    centres = np.array([r.vector for r in pivots]).reshape(-1, dimensions)

    def assign(batch):
        own = _matrix(batch.column(1), dimensions)
        distance = (own ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * own @ centres.T
        nearest = distance.argmin(axis=1)
        radius = np.sqrt(((own - centres[nearest]) ** 2).sum(axis=1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(radius)],
                                         names=["id", "vector", "pivot", "radius"])

    schema = "id bigint, vector array<double>, pivot bigint, radius double"
    placed = saved(map_batches(data, assign, schema))
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts").alias("part")
    packed = [F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("vectors")]
    blocks = saved(placed.join(F.broadcast(parts), "pivot")  # one row per pivot
                   .groupBy("pivot", part).agg(*packed, F.max("radius").alias("radius")))
    # One row per block, without its vectors.
    bounds = [(r.pivot, r.part, r.radius) for r in blocks.select("pivot", "part", "radius").collect()]

    def search(batch):
        for i in range(batch.num_rows):
            query_ids, queries, least, ids, own = (batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                                                   for c in ("query_ids", "queries", "least", "ids", "vectors"))
            job = DualSearch(queries.reshape(-1, dimensions), query_ids, own.reshape(-1, dimensions), ids, k, least)
            job.run()
            real = np.isfinite(job.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(job.found[real]), pa.array(job.scores[real])],
                names=["query_id", "id", "score"])

    def searched(sent):
        """Search for ``id, vector, least`` in the block (``pivot, part``) of each row, many queries at once."""
        sizes = sent.groupBy("pivot", "part").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("groups"))
        groups = (sent.join(F.broadcast(sizes), ["pivot", "part"])  # one row per block
                  .groupBy("pivot", "part", F.pmod(F.xxhash64("id", F.lit(1)), "groups").alias("group"))
                  .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries"),
                       F.collect_list("least").alias("least")))
        return map_batches(groups.join(blocks, ["pivot", "part"]).select("query_ids", "queries", "least", "ids", "vectors"),
                           search, "query_id bigint, id bigint, score double")

    # Queries first meet the block around them, then only those that can hold a better vector.
    near = saved(map_batches(asked, assign, schema).join(F.broadcast(parts), "pivot")
                 .select("id", "vector", "pivot", part, F.lit(float("-inf")).alias("least")))
    first = saved(searched(near))
    reached = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("reached"))

    def others(batch):
        own = _matrix(batch.column(1), dimensions)
        least, pivot, own_part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (4, 2, 3))
        length = np.sqrt((own ** 2).sum(axis=1))
        for block, number, radius in bounds:
            most = (own @ centres[block] + length * radius) * (1 + 1e-9) + 1e-6 * (1 + length)
            wanted = np.flatnonzero((most >= least) & ~((pivot == block) & (own_part == number)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(wanted)) for i in (0, 1)), pa.array(np.full(len(wanted), block)),
                 pa.array(np.full(len(wanted), number)), pa.array(least[wanted])],
                names=["id", "vector", "pivot", "part", "least"])

    known = near.drop("least").join(reached, "id", "left").withColumn("least", F.coalesce("reached", F.lit(float("-inf"))))
    second = searched(saved(map_batches(known.select("id", "vector", "pivot", "part", "least"), others,
                                        "id bigint, vector array<double>, pivot bigint, part bigint, least double")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.unionByName(second).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
