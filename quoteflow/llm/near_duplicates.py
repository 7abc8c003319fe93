"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Each text becomes its set of word shingles.  Texts with equal sets form one
class, which takes part once, so copies are never paired with each other.
Bands of the MinHash signature bring similar classes into common buckets.
Within a bucket every class is first compared with the most central one.
Buckets that then still hold several components are not compared pair by pair,
which would take the square of their size: their classes are paired across
components if they share a shingle that is rare enough for both.  A candidate
pair's signatures are compared batch by batch and dropped as soon as
the posterior probability of reaching the threshold is under ``miss``; every
survivor is decided on the full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import binary_rows, components, discard, hash_filter, in_filter, map_batches, saved

BANDS, ROWS_PER_BAND = 40, 5  # a pair at similarity 0.8 misses every band once in 7 million
_FACTORS = np.random.default_rng(77).integers(1 << 20, 1 << 32, BANDS * ROWS_PER_BAND,
                                              dtype=np.uint32) | np.uint32(1)
_LANES = 4096  # shingles hashed at once
_CROWD = 2000  # sets sharing a shingle that one task pairs with the smaller ones among them


def _shingle_sets(column: pa.Array, size: int):
    """The sorted distinct shingle hashes of each row, in order."""
    for _, data, offsets in tokens.slices(column):
        words = tokens.find_words(data, offsets, tokens.SPACED_WORDS_FOLDED)
        for begin, end in zip(words.rows[:-1], words.rows[1:]):
            own = words.hashes[begin:end]
            yield np.unique(tokens.gram_hashes(own, min(size, len(own)))) if len(own) else own


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [(low[i:i + _LANES] * _FACTORS).min(axis=0) for i in range(0, len(low), _LANES)]
    return np.minimum.reduce(parts)


def _describe(size: int):
    nothing = np.zeros(BANDS * ROWS_PER_BAND, np.uint32)

    def run(batch):
        counts, keys, signatures = [], [[], []], [np.zeros((0, len(nothing)), np.uint32)]
        for shingles in _shingle_sets(batch.column(1), size):
            counts.append(len(shingles))
            for key, seed in zip(keys, (1, 2)):
                key.append(int(tokens.mix(shingles * np.uint64(seed) ^ np.uint64(seed)).sum(dtype=np.uint64))
                           - (1 << 63) if len(shingles) else None)
            signatures.append(_signature(shingles) if len(shingles) else nothing)
        full = np.vstack(signatures)
        buckets = np.zeros((len(full), BANDS), np.uint64)
        for i in range(ROWS_PER_BAND):
            buckets = tokens.mix(buckets ^ full[:, i * BANDS:(i + 1) * BANDS]) + np.arange(BANDS, dtype=np.uint64)
        # Eight bits of each hash are enough to compare pairs; a chance match only delays the exact check.
        short = (full >> np.uint32(12)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys[0], pa.int64()), pa.array(keys[1], pa.int64()),
             binary_rows(short.ravel(), np.full(len(full), short.shape[1])),
             binary_rows(buckets.ravel(), np.full(len(full), BANDS))],
            names=["id", "n", "set_a", "set_b", "signature", "buckets"])
    return run


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return tokens.text_bytes(column)[0].view(kind).reshape(len(column), -1)


def _bands(batch):
    keys = _matrix(batch.column(2), np.int64)
    owner = pa.array(np.repeat(np.arange(len(keys)), BANDS))
    yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(keys.ravel())],
                                     names=["node", "n", "bucket"])


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal positions out of ``compared`` at which a pair stays a candidate.

    With every similarity equally likely beforehand, the chance that a pair
    with m matches reaches ``threshold`` equals that of at most m successes
    in ``compared + 1`` draws of that probability.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def _prune(threshold: float, miss: float):
    steps = [(n, least_matches(n, threshold, miss)) for n in range(BANDS, BANDS * ROWS_PER_BAND + 1, BANDS)]

    def run(batch):
        left, right = _matrix(batch.column(2), np.uint8), _matrix(batch.column(3), np.uint8)
        alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for compared, least in steps:
            part = slice(compared - BANDS, compared)
            matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        yield batch.select([0, 1]).take(pa.array(alive))
    return run


def _sets(size: int, bitmap: np.ndarray):
    """Shingle sets of the rows (``id, id_hash, text``) whose id is in the filter."""
    def run(batch):
        batch = batch.filter(pa.array(in_filter(bitmap, batch.column(1).to_numpy().view(np.uint64))))
        sets = list(_shingle_sets(batch.column(2), size))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), binary_rows(np.concatenate([np.zeros(0, np.uint64), *sets]),
                                          np.array([len(s) for s in sets], np.int64))],
            names=["node", "shingles"])
    return run


def _shingles(batch):
    """One row for each shingle of the sets in the only column."""
    yield pa.RecordBatch.from_arrays([pa.array(tokens.text_bytes(batch.column(0))[0].view(np.int64))], names=["shingle"])


def _ranked(frequent: np.ndarray, threshold: float, early: bool):
    """One row for each shingle of the sets (``node, n, component, shingles``) that is not in ``frequent``.

    With ``early``, one for each that is, and that stands among the rarest
    shingles of its set, with its place there.  ``frequent`` runs from rare to
    common, and stands after all others.
    """
    order = np.argsort(frequent)
    known = frequent[order]

    def run(batch):
        sizes = batch.column(1).to_numpy()
        for first, data, offsets in tokens.slices(batch.column(3)):
            shingles = data.view(np.int64)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) // 8)
            at = np.searchsorted(known, shingles)
            common = (np.append(known, 0)[at] == shingles) & (at < len(known))
            place = np.zeros(len(owner), np.int64)
            chosen = np.flatnonzero(~common)
            if early:
                others = np.bincount(owner[chosen], minlength=len(offsets) - 1)
                chosen = np.flatnonzero(common)
                chosen = chosen[np.lexsort((order[at[chosen]], owner[chosen]))]
                own = owner[chosen]
                place[chosen] = others[own] + np.arange(len(own)) - np.searchsorted(own, own) + 1
                chosen = chosen[place[chosen] <= _prefix(sizes[first + own], threshold)]
            rows = pa.array(first + owner[chosen])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(rows) for i in range(3)), pa.array(shingles[chosen]), pa.array(place[chosen])],
                names=["node", "n", "component", "shingle", "place"])
    return run


def _prefix(n, threshold: float):
    """Among how many of its rarest shingles a set of ``n`` has one that a similar set holds too."""
    return n * (1 - threshold) + 1 + 1e-6


def _confirm(threshold: Fraction):
    def run(batch):
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(common * threshold.denominator >= (len(a) + len(b) - common) * threshold.numerator)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with ``value`` of both nodes from ``table``."""
    return (pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias("left_value")), "a")
            .join(table.select(F.col("node").alias("b"), F.col(value).alias("right_value")), "b")
            .select("a", "b", "left_value", "right_value"))


def _links(pairs, classes, texts, kind, size, threshold, miss) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``threshold``."""
    schema = f"a {kind}, b {kind}"
    likely = saved(map_batches(_with_both(pairs, classes, "signature"), _prune(threshold, miss), schema))
    nodes = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    bitmap = hash_filter(nodes.select(F.xxhash64("id").alias("id_hash")), "id_hash")
    sets = saved(map_batches(texts.where("id IS NOT NULL").select("id", F.xxhash64("id").alias("id_hash"), "text"),
                             _sets(size, bitmap), f"node {kind}, shingles binary").dropDuplicates(["node"]))
    links = saved(map_batches(_with_both(likely, sets, "shingles"),
                              _confirm(Fraction(str(threshold))), schema))
    discard(likely, sets)
    return links


def _early_shingles(sets: DataFrame, kind: str, threshold: float) -> DataFrame:
    """The rarest shingles of each set (``node, n, component, shingles``) that other sets hold too, with their place.

    Fewer than 1,000 shingles can each make up over a thousandth of the sets' contents.
    Each set places those itself, after its other shingles, so only the few
    that come early become rows, and no task gets all rows of a frequent one.
    """
    counts = saved(map_batches(sets.select("shingles"), _shingles, "shingle bigint")
                   .groupBy("shingle").agg(F.count(F.lit(1)).alias("shared_by")).where("shared_by > 1"))
    total = sets.agg(F.coalesce(F.sum(F.length("shingles")), F.lit(0))).first()[0] // 8
    is_frequent = f"shared_by * 1000L > {total}"
    frequent = counts.where(is_frequent).orderBy("shared_by", "shingle").toArrow()["shingle"].to_numpy()
    schema = f"node {kind}, n bigint, component {kind}, shingle bigint, place bigint"
    columns = sets.select("node", "n", "component", "shingles")
    others = (map_batches(columns, _ranked(frequent, threshold, early=False), schema)
              .join(counts.where(f"NOT {is_frequent}"), "shingle", "left").fillna(1, ["shared_by"]))
    place = F.row_number().over(Window.partitionBy("node").orderBy("shared_by", "shingle")).cast("bigint")
    early = saved(others.withColumn("place", place).where(F.col("place") <= _prefix(F.col("n"), threshold))
                  .where("shared_by > 1").select("node", "n", "component", "shingle", "place")
                  .unionByName(map_batches(columns, _ranked(frequent, threshold, early=True), schema)))
    discard(counts)
    return early


def _sharing_rare_shingles(nodes: DataFrame, texts: DataFrame, kind: str, size: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (``node, n, component``) in different components that may reach ``threshold``.

    With shingles ordered from rare to common, the first one that two similar
    sets share stands early enough in both to leave room for the overlap they
    need.  In the smaller set that is about a ninth of its shingles at a
    threshold of 0.8, in the larger one a fifth.  Variants of one text that each
    changed more than that share only later shingles, and are never paired.
    """
    bitmap = hash_filter(nodes.select(F.xxhash64("node").alias("id_hash")), "id_hash")
    hashed = texts.where("id IS NOT NULL").select("id", F.xxhash64("id").alias("id_hash"), "text")
    sets = saved(map_batches(hashed, _sets(size, bitmap), f"node {kind}, shingles binary").dropDuplicates(["node"])
                 .join(nodes, "node"))
    early = _early_shingles(sets, kind, threshold)
    # Of two components that share a shingle, at least one is not the most frequent there.
    most = (early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("most"),
                                    F.sum("rows").alias("crowd"), F.count(F.lit(1)).alias("components"))
            .where("components > 1"))
    # The larger sets of a crowded shingle are dealt over several tasks, and each task gets all smaller ones.
    parts = F.ceil(F.col("crowd") / _CROWD)
    marked = saved(early.join(most, "shingle").withColumn("parts", parts)
                   .select("shingle", "node", "n", "component", "place", "parts",
                           (F.col("component") == F.col("most")).alias("in_most")))
    smaller = (marked.where(F.col("place") <= F.col("n") * ((1 - threshold) / (1 + threshold)) + 1 + 1e-6)
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
    larger = marked.select("shingle", F.pmod(F.xxhash64("node"), "parts").alias("part"), "in_most",
                           *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "component", "place")))
    overlap = f"{threshold / (1 + threshold)} * (n + other_n) - 1e-6"
    met = (smaller.where("NOT in_most").drop("in_most").join(larger.drop("in_most"), ["shingle", "part"])
           .unionByName(smaller.where("in_most").drop("in_most")
                        .join(larger.where("NOT in_most").drop("in_most"), ["shingle", "part"])))
    pairs = saved(met.where("component != other_component")
                  .where("n < other_n OR n = other_n AND node < other_node")
                  .where(f"least(n - place, other_n - other_place) + 1 >= {overlap}")
                  .where(f"n >= {threshold - 1e-9} * other_n")
                  .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
                  .distinct())
    discard(sets, early, marked)
    return pairs


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-9) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are runs without white space, A-Z lowered; a text shorter than one
    shingle counts as a single shingle.  Returns one row per input row:
    ``id_col, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document.  Null
    and wordless texts have no shingles and are linked with nothing.  Rows
    without an id have no component and are kept; rows that repeat an id
    count as one document if their texts agree.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = saved(map_batches(texts, _describe(shingle_words),
                                  f"id {kind}, n bigint, set_a bigint, set_b bigint, signature binary,"
                                  " buckets binary"))
    classes = saved(described.where("set_a IS NOT NULL AND id IS NOT NULL").groupBy("set_a", "set_b")
                    .agg(F.min("id").alias("node"), F.first("n").alias("n"),
                         F.first("signature").alias("signature"), F.first("buckets").alias("buckets")))
    members = saved(described.select("id", "n", "set_a", "set_b"))
    discard(described)

    bands = map_batches(classes.select("node", "n", "buckets"), _bands, f"node {kind}, n bigint, bucket bigint")
    crowds = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = saved(bands.join(crowds, "bucket"))
    central = crowded.groupBy("node").agg(F.sum("size").alias("centrality"))
    leaders = (crowded.join(central, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("centrality", "node")).alias("leader"), F.max_by("n", F.struct("centrality", "node")).alias("leader_n")))
    led = saved(crowded.join(leaders, "bucket"))
    discard(crowded)
    alike = "least({0}, {1}) >= {2} * greatest({0}, {1})"

    def verified(pairs):
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return _links(ordered, classes, texts, kind, shingle_words, threshold, miss)

    slack = threshold - 1e-9
    links = verified(led.where("node != leader").where(alike.format("n", "leader_n", slack))
                     .select(F.col("node").alias("a"), F.col("leader").alias("b")))
    # Only classes that this has not joined yet can still add a link that matters.
    groups = components(links)
    placed = (led.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x != y").select("bucket"))
    rest = saved(placed.join(mixed, "bucket").groupBy("node").agg(F.first("n").alias("n"), F.first("component").alias("component")))
    discard(led)
    more = verified(_sharing_rare_shingles(rest, texts, kind, shingle_words, threshold))
    groups = components(links.unionByName(more))

    labelled = (classes.select("set_a", "set_b", "node").join(groups, "node")
                .select("set_a", "set_b", "component"))
    copies = classes.select("set_a", "set_b", "node")
    return (members.join(copies, ["set_a", "set_b"], "left").join(labelled, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
