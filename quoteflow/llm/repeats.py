"""Find windows of neighbouring items (words or bytes) that occur more than once
in a table of texts.

Consecutive windows that share their smallest gram form one run.  A run travels
as one packed string to the bucket of that gram; equal windows always share a
bucket.  Runs whose gram occurs only once are never packed.  Copies of a run are
combined before they are sent, so a passage found in a large part of the texts
reaches its bucket a few times only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import binary_rows, discard, hash_filter, in_filter, map_batches, saved
from quoteflow.session import ensure_workers_import_package

# Buckets with more text than this are not sorted in one task; their
# windows are counted one by one by a distributed aggregate instead.
BUCKET_BYTES = 2_000_000
SORTED_BYTES = 500_000  # text of small buckets sorted at once
FREQUENT = 100_000  # at most this many runs are frequent enough to be joined apart
FILTER_BITS = 25


@dataclass(frozen=True)
class Items:
    """The items of some texts, with their bytes: item i is ``data[at[i]:at[i + 1]]``."""

    hashes: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    at: np.ndarray


def word_items(data: np.ndarray, offsets: np.ndarray) -> Items:
    """Words between white space, each followed by one space in ``data``."""
    words = tokens.find_words(data, offsets, tokens.SPACED_WORDS)
    lengths = words.ends - words.starts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    packed = np.full(at[-1], 0x20, np.uint8)
    letters = np.ones(at[-1], bool)
    letters[at[1:] - 1] = False
    packed[letters] = data[tokens.SPACED_WORDS.inside[data]]
    return Items(words.hashes, words.rows, packed, at)


def byte_items(data: np.ndarray, offsets: np.ndarray) -> Items:
    return Items(tokens.BYTE_VALUES[data], offsets, data, np.arange(len(data) + 1))


def gather(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given pieces of ``data``, which may overlap, one after another."""
    shift = begins - (np.cumsum(lengths) - lengths)
    return data[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@dataclass(frozen=True)
class Search:
    """What counts as a repeat: ``window`` items, grouped by their smallest gram."""

    items: Callable[[np.ndarray, np.ndarray], Items]
    window: int
    gram: int

    def runs(self, items: Items):
        """Per run of windows: its first item, number of windows and bucket."""
        hashes = tokens.Runs(items.hashes)
        grams = hashes.of_length(self.gram)
        least = tokens.window_minima(grams, self.window - self.gram + 1)
        starts = np.flatnonzero(tokens.spans_within(items.rows, self.window, len(items.hashes)))
        chosen = least[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
        counts = np.diff(np.append(np.flatnonzero(new), len(starts)))
        return hashes, starts[new], counts, grams[chosen[new]]


def _buckets(search: Search):
    def run(batch):
        for _, data, offsets in tokens.slices(batch.column(0)):
            buckets, counts = np.unique(search.runs(search.items(data, offsets))[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), pa.array(counts)],
                                             names=["bucket", "n"])
    return run


def _runs(search: Search, bitmap, packed: bool):
    """Runs of each text (``id, id_hash, text``) as rows, without or with their strings.

    Without strings, those whose bucket is in the filter; with them, those
    whose hash combined with that of the text's id is.
    """
    def run(batch):
        for row, data, offsets in tokens.slices(batch.column(2)):
            items = search.items(data, offsets)
            hashes, starts, counts, buckets = search.runs(items)
            ends = starts + counts + search.window - 1
            owner = tokens.row_of(items.rows, starts)
            values = hashes.between(starts, ends)
            ids = batch.column(1).to_numpy().view(np.uint64)[row:][owner]
            wanted = in_filter(bitmap.value, values ^ ids if packed else buckets)
            starts, ends, owner = starts[wanted], ends[wanted], owner[wanted]
            lengths = items.at[ends] - items.at[starts]
            columns = [batch.column(0).take(pa.array(owner + row)),
                       pa.array(hashes.between(items.rows[:-1], items.rows[1:])[owner].view(np.int64)),
                       pa.array(starts - items.rows[owner]), pa.array(counts[wanted]),
                       pa.array(buckets[wanted].view(np.int64)), pa.array(values[wanted].view(np.int64)), pa.array(lengths)]
            names = ["id", "text_key", "start", "n", "bucket", "run", "bytes"]
            if packed:
                columns.append(binary_rows(gather(items.data, items.at[starts], lengths), lengths))
                names.append("packed")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def unpack(search: Search, packed: pa.Array) -> Items:
    return search.items(*tokens.text_bytes(packed))


def _single_windows(search: Search):
    def run(batch):
        items = unpack(search, batch.column("packed"))
        starts = np.flatnonzero(tokens.spans_within(items.rows, search.window, len(items.hashes)))
        owner = tokens.row_of(items.rows, starts)
        value = tokens.Runs(items.hashes).between(starts, starts + search.window)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(owner)) for c in ("bucket", "run", "first")]
            + [pa.array(starts - items.rows[owner]), pa.array(value.view(np.int64))],
            names=["bucket", "run", "first", "place", "value"])
    return run


def ranges(flags: np.ndarray, owner: np.ndarray, place: np.ndarray):
    """Stretches of flagged neighbouring places of one owner: owner, from, to."""
    owner, place = owner[flags], place[flags]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(owner)) - 1 if len(owner) else np.zeros(0, np.int64)
    return owner[new], place[new], place[last] + 1


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``bucket`` so that no bucket is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(keys != keys[-1], False)) if keys[0] == keys[-1] else \
            int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if cut or (held and held[-1].column("bucket")[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pieces(buckets: pa.Table, size: int = SORTED_BYTES) -> Iterator[pa.Table]:
    """Whole buckets of a table sorted by bucket, few enough at once to hold about ``size`` bytes of runs."""
    keys = buckets.column("bucket").to_numpy()
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    held = np.cumsum(buckets.column("bytes").to_numpy())[ends - 1]
    start, before = 0, 0
    while start < len(keys):
        last = max(np.searchsorted(held, before + size, "right") - 1, np.searchsorted(ends, start, "right"))
        yield buckets.slice(start, ends[last] - start)
        start, before = int(ends[last]), held[last]


def _with_facts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """``runs`` joined to the one row of ``facts`` per (bucket, run).

    A run with a large share of all rows would fill one task of a shuffled
    join.  There can only be few of those, so they are sent to every task.
    """
    frequent = facts.where(F.col("copies") > max(1000, runs.count() // FREQUENT))
    keys = ["bucket", "run"]
    others = runs.join(F.broadcast(frequent.select(keys)), keys, "left_anti")
    return runs.join(F.broadcast(frequent), keys).unionByName(others.join(facts, keys))


def repeated_spans(texts: DataFrame, search: Search, mark: Callable[[pa.Table], Iterator[pa.RecordBatch]],
                   keep_first: bool, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Spans of items covered by repeated windows: ``id, text_key, begin, end``.

    ``texts`` has columns ``id`` and ``text``.  ``mark`` gets whole buckets of
    different runs in order of first occurrence and returns the windows
    (``bucket, run, from, to``) that another run of the bucket has as well; with
    ``keep_first`` only an earlier run counts, and the first copy of a run stays.
    """
    spark = texts.sparkSession
    ensure_workers_import_package(spark)
    kind = texts.schema["id"].dataType.simpleString()
    seen = (map_batches(texts.select("text"), _buckets(search), "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1"))
    hashed = texts.select("id", F.xxhash64("id").alias("id_hash"), "text")
    columns = f"id {kind}, text_key bigint, start bigint, n bigint, bucket bigint, run bigint, bytes bigint"
    bitmap = spark.sparkContext.broadcast(hash_filter(seen, "bucket", FILTER_BITS))
    runs = saved(map_batches(hashed, _runs(search, bitmap, packed=False), columns))

    position = F.struct("id", "text_key", "start")
    different = saved(runs.groupBy("bucket", "run").agg(
        F.min(position).alias("first"), F.count(F.lit(1)).alias("copies"), F.max("bytes").alias("bytes")))
    sizes = (different.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.sum("bytes").alias("bucket_bytes"))
             .where("size > 1").drop("size"))
    compared = saved(different.join(sizes, "bucket").select("bucket", "run", "first", "bytes", "bucket_bytes"))
    # Only the first copy of each run that has others in its bucket is sent there.
    places = compared.select(F.xxhash64("first.id").bitwiseXOR(F.col("run")).alias("place"))
    bitmap = spark.sparkContext.broadcast(hash_filter(places, "place", FILTER_BITS))
    strings = (map_batches(hashed, _runs(search, bitmap, packed=True), f"{columns}, packed binary")
               .select("bucket", "run", position.alias("first"), "packed"))
    crowded = saved(strings.alias("s").join(compared.alias("c"), F.expr(
        "s.bucket = c.bucket AND s.run = c.run AND s.first <=> c.first")).select("c.*", "packed")
        .dropDuplicates(["bucket", "run"]))
    discard(compared)

    def sort_buckets(batches):
        for table in whole_buckets(batches):
            for piece in pieces(table):
                yield from mark(piece)

    small = (crowded.where(F.col("bucket_bytes") <= bucket_bytes).drop("bucket_bytes").repartition("bucket")
             .sortWithinPartitions("bucket", "first")
             .mapInArrow(sort_buckets, "bucket bigint, run bigint, from bigint, to bigint"))
    first_type = crowded.schema["first"].dataType.simpleString()
    windows = map_batches(crowded.where(F.col("bucket_bytes") > bucket_bytes), _single_windows(search),
                          f"bucket bigint, run bigint, first {first_type}, place bigint, value bigint")
    counted = windows.groupBy("bucket", "value").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("n"))
    large = (windows.join(counted.where("n > 1"), ["bucket", "value"])
             .where(F.col("first") != F.col("least") if keep_first else F.lit(True))
             .select("bucket", "run", F.col("place").alias("from"), (F.col("place") + 1).alias("to")))
    marks = (small.unionByName(large).groupBy("bucket", "run")
             .agg(F.collect_list(F.struct("from", "to")).alias("marks")))

    facts = saved(different.drop("bytes").join(marks, ["bucket", "run"], "left"))
    found = _with_facts(runs, facts)
    entire = ~position.eqNullSafe(F.col("first")) if keep_first else F.col("copies") > 1
    return (found.withColumn("marks", F.when(entire, F.array(F.struct(F.lit(0).cast("bigint").alias("from"), F.col("n").alias("to"))))
                              .otherwise(F.col("marks")))
            .select("id", "text_key", "start", F.explode("marks").alias("mark"))
            .select("id", "text_key", (F.col("start") + F.col("mark.from")).alias("begin"),
                    (F.col("start") + F.col("mark.to") + (search.window - 1)).alias("end")))


def without_spans(texts: DataFrame, spans: DataFrame, search: Search, kept_type: str) -> DataFrame:
    """Each text without the items in its spans: ``id, n_items, n_removed, n_spans, kept``."""
    kind = texts.schema["id"].dataType.simpleString()
    by_text = spans.groupBy("id").agg(
        F.collect_list("text_key").alias("keys"), F.collect_list("begin").alias("begins"),
        F.collect_list("end").alias("ends"))
    joined = (texts.alias("t").join(by_text.alias("s"), F.expr("t.id <=> s.id"), "left")
              .select("t.id", "t.text", "keys", "begins", "ends"))
    arrow_type = pa.string() if kept_type == "string" else pa.binary()

    def run(batch):
        for row, data, offsets in tokens.slices(batch.column(1)):
            items = search.items(data, offsets)
            keys = tokens.Runs(items.hashes).between(items.rows[:-1], items.rows[1:]).view(np.int64)
            edges = np.zeros(len(items.hashes) + 1, np.int64)
            part = [batch.column(i).slice(row, len(keys)) for i in (2, 3, 4)]
            owner = pa.ListArray.flatten(part[0])
            owners = np.repeat(np.arange(len(keys)), part[0].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            own = owner.to_numpy(zero_copy_only=False) == keys[owners]
            for column, step in ((part[1], 1), (part[2], -1)):
                np.add.at(edges, (column.flatten().to_numpy(zero_copy_only=False) + items.rows[owners])[own], step)
            gone = np.cumsum(edges[:-1]) > 0
            counts = np.concatenate([[0], np.cumsum(gone)])
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            heads = items.rows[:-1][np.diff(items.rows) > 0]
            first[heads] = gone[heads]
            spans_before = np.concatenate([[0], np.cumsum(first)])
            lengths = np.diff(items.at)
            letters = items.data[np.repeat(~gone, lengths)]
            kept_at = np.concatenate([[0], np.cumsum(np.where(gone, 0, lengths))])
            kept = [letters[a:b].tobytes() for a, b in zip(kept_at[items.rows[:-1]], kept_at[items.rows[1:]])]
            if kept_type == "string":
                kept = [text[:-1] for text in kept]
            ends, begins = items.rows[1:], items.rows[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(keys)), pa.array(ends - begins),
                 pa.array(counts[ends] - counts[begins]), pa.array(spans_before[ends] - spans_before[begins]),
                 pa.array(kept, pa.binary()).cast(arrow_type)],
                names=["id", "n_items", "n_removed", "n_spans", "kept"])

    return map_batches(joined, run, f"id {kind}, n_items bigint, n_removed bigint, n_spans bigint, kept {kept_type}")
