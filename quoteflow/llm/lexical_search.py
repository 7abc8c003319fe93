"""Ranked search for words with Block-Max MaxScore.

Documents are indexed in shards, and each shard is searched for every item.
The lists of an item's words are read from the one that can add most to a score
downwards.  Once the lists left cannot lift a new document into the best ``k``,
only documents already found stay candidates.  In the lists left, blocks of
postings carry their highest score, which rejects most candidates before their
block is unpacked.  The best of all shards are merged.

Scores are whole numbers, so they do not depend on how documents are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import binary_rows, map_batches, saved
from quoteflow.session import ensure_workers_import_package

BLOCK = 64  # postings
SHARD_POSTINGS = 1_000_000
ITEM_TERMS = 2_000_000  # terms of the items searched for at once


@dataclass(frozen=True)
class Collection:
    """What scores need to know of all documents: their number, all their terms, and each term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, length: int, found_in: np.ndarray) -> Collection:
        rarity = (2 * documents + 2) / (2 * found_in + 1)
        return cls(documents, length, np.floor(1000 * np.log(rarity)).astype(np.int64))

    def scores(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What ``counts`` occurrences of each term add for documents of the given ``lengths``."""
        spread = 50 + 50 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * spread))


class Shard:
    """The postings of some documents, packed in blocks per term.

    ``documents, terms, counts`` list which document has which term how often.
    """

    def __init__(self, collection: Collection, lengths: np.ndarray, documents: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray):
        self._collection, self._lengths = collection, lengths
        order = np.lexsort((documents, terms))
        documents, terms, counts = documents[order], terms[order], counts[order]
        self._terms, begins = np.unique(terms, return_index=True)
        sizes = np.diff(np.append(begins, len(terms)))
        blocks = -(-sizes // BLOCK)
        self._first = np.concatenate([[0], np.cumsum(blocks)])  # first block of each term
        within = np.arange(self._first[-1]) - np.repeat(self._first[:-1], blocks)
        self._at = np.append(np.repeat(begins, blocks) + within * BLOCK, len(terms))
        scores = collection.scores(terms, counts, lengths[documents])
        self._best = np.maximum.reduceat(scores, self._at[:-1]) if len(scores) else scores
        self._last = documents[self._at[1:] - 1]
        self._bounds = np.maximum.reduceat(self._best, self._first[:-1]) if len(scores) else scores
        self._documents = documents.astype(np.min_scalar_type(len(lengths)))
        self._counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        self.unpacked = 0

    def _add(self, total: np.ndarray, term: int, blocks: np.ndarray) -> None:
        """Unpack ``blocks`` of a term and add their scores to ``total``."""
        self.unpacked += len(blocks)
        begins = self._at[blocks]
        sizes = self._at[blocks + 1] - begins
        place = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        documents = self._documents[place]
        total[documents] += self._collection.scores(
            np.full(len(place), self._terms[term]), self._counts[place].astype(np.int64), self._lengths[documents])

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, smaller numbers first among equals, and their scores."""
        lists = np.flatnonzero(np.isin(self._terms, terms))
        lists = lists[np.argsort(-self._bounds[lists], kind="stable")]
        left = np.append(np.cumsum(self._bounds[lists][::-1])[::-1], 0)  # most that the lists from here on can add
        total, least, i = np.zeros(len(self._lengths), np.int64), 1, 0

        def kth(scores):
            return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1

        while i < len(lists) and left[i] >= least:
            self._add(total, lists[i], np.arange(self._first[lists[i]], self._first[lists[i] + 1]))
            least, i = kth(total), i + 1
        candidates = np.flatnonzero(total + left[i] >= least)
        for i in range(i, len(lists)):
            first, end = self._first[lists[i]], self._first[lists[i] + 1]
            block = first + np.searchsorted(self._last[first:end], candidates)
            inside = block < end
            most = np.where(inside, self._best[np.minimum(block, end - 1)], 0)
            good = total[candidates] + most + left[i + 1] >= least
            self._add(total, lists[i], np.unique(block[good & inside]))
            candidates = candidates[good]
            least = max(least, kth(total[candidates]))
        candidates = candidates[total[candidates] >= least]
        order = np.lexsort((candidates, -total[candidates]))[:k]
        return candidates[order], total[candidates[order]]


def _item_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in tokens.slices(batch.column(1)):
        words = tokens.find_words(data, offsets, tokens.ALNUM_WORDS_FOLDED)
        owner = tokens.row_of(words.rows, np.arange(len(words.hashes)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(words.hashes.view(np.int64))],
                                         names=["item", "term"])


def _postings(vocabulary):
    """Length of each text and how often it has each term of the sorted ``vocabulary``."""
    def run(batch):
        known = vocabulary.value
        for row, data, offsets in tokens.slices(batch.column(1)):
            words = tokens.find_words(data, offsets, tokens.ALNUM_WORDS_FOLDED)
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            hits = np.flatnonzero(known[place] == words.hashes)
            pairs, counts = np.unique(tokens.row_of(words.rows, hits) * len(known) + place[hits], return_counts=True)
            owner, terms = np.divmod(pairs, len(known))
            sizes = np.bincount(owner, minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(np.diff(words.rows)),
                 binary_rows(terms.astype(np.int32), sizes), binary_rows(counts.astype(np.int32), sizes)],
                names=["id", "n", "terms", "counts"])
    return run


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of all rows of a binary column, and how many each row has."""
    data, offsets = tokens.text_bytes(column)
    return data.view(np.int32), np.diff(offsets) // 4


def _found_in(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, counts = np.unique(_flat(batch.column(0))[0], return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(counts)], names=["term", "n"])


def _search(collection, items, k: int, shard_postings: int):
    """Index the documents of a task shard by shard, and search each shard for all items."""
    def search(batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.sort_by("id")
        terms, sizes = _flat(table.column("terms").combine_chunks())
        counts, _ = _flat(table.column("counts").combine_chunks())
        shard = Shard(collection.value, table.column("n").to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                      terms, counts.astype(np.int64))
        found = [shard.best(wanted, k) for wanted in items.value]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(d) for d, _ in found]), pa.int32()),
             table.column("id").combine_chunks().take(pa.array(np.concatenate([d for d, _ in found]))),
             pa.array(np.concatenate([s for _, s in found]))], names=["place", "id", "score"])

    def run(batches):
        held, postings = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                held.append(part)
                postings += len(_flat(part.column("terms"))[0])
                if postings >= shard_postings:
                    yield search(held)
                    held, postings = [], 0
        if held:
            yield search(held)
    return run


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", shard_postings: int = SHARD_POSTINGS,
                  item_terms: int = ITEM_TERMS) -> DataFrame:
    """For every item, the ``k`` documents that match its words best.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lowered.  Rare terms and short documents count more; an item's terms
    count once each.  Returns ``item_col, rank`` (from 1), ``id_col`` and
    ``score``, equal scores by ascending document id, and only scores above
    0.  Null and empty texts match nothing.  Rows that repeat an item id form
    one item with the terms of all.  Documents without an id count in the
    statistics but are not returned; repeated ones take a rank each.  Other
    columns are ignored.

    Items are searched for in parts of about ``item_terms`` terms, which are
    sent to every task; only their terms are indexed.
    """
    spark = documents.sparkSession
    ensure_workers_import_package(spark)
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((texts, "id"), (asked, "item")))
    wanted = saved(map_batches(asked, _item_terms, f"item {item_kind}, term bigint").distinct())
    parts = math.ceil(wanted.count() / item_terms)
    found = None
    for part in range(parts):
        chosen = (wanted.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
                  .groupBy("item").agg(F.collect_list("term").alias("terms")).collect())
        if not chosen:
            continue
        best = _best_documents(texts, kind, [np.array(r.terms, np.int64).view(np.uint64) for r in chosen], k, shard_postings)
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(chosen)], f"place int, item {item_kind}")
        named = best.join(F.broadcast(names), "place").select(  # as many rows as items sent to every task
            F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        found = named if found is None else found.unionByName(named)
    return spark.createDataFrame([], f"{item_col} {item_kind}, rank int, {id_col} {kind}, score bigint") \
        if found is None else found


def _best_documents(texts: DataFrame, kind: str, items: list[np.ndarray], k: int, shard_postings: int) -> DataFrame:
    """``place`` in ``items``, ``rank, id, score``."""
    share = texts.sparkSession.sparkContext.broadcast
    vocabulary = np.unique(np.concatenate(items))
    rows = saved(map_batches(texts, _postings(share(vocabulary)), f"id {kind}, n bigint, terms binary, counts binary"))
    sizes = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(vocabulary), np.int64)
    for r in (map_batches(rows.select("terms"), _found_in, "term int, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()):  # one row for each term asked for
        found_in[r.term] = r.n
    collection = share(Collection.of(int(sizes[0]), max(1, int(sizes[1])), found_in))
    places = share([np.searchsorted(vocabulary, terms) for terms in items])
    found = rows.where("id IS NOT NULL").mapInArrow(
        _search(collection, places, k, shard_postings), f"place int, id {kind}, score bigint")
    best = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
