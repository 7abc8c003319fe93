"""Find benchmark passages in training documents by winnowing.

Of every window of neighbouring word grams only the smallest gram hash is kept
as a fingerprint.  Equal windows keep the same gram, so every shared run of at
least ``window`` words shares a fingerprint.  Fingerprints that documents and
benchmark items have in common are extended word by word, and only runs of a
full window count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import binary_rows, hash_filter, in_filter, map_batches, saved
from quoteflow.operators.joins import broadcast_if_small

GRAM = 5
_DOCUMENT_EDGE, _ITEM_EDGE = 1, 2  # stand-ins for words beyond a text's ends; never equal


def _fingerprints(window: int, edge: int, whole: list[int] | None, bitmap: np.ndarray | None):
    """Rows ``id, text_key, n_words`` per text, and one further row per fingerprint.

    ``whole`` lists the lengths of items too short for a window, which are
    looked for entire; for the items themselves it is None.
    """
    gram = min(GRAM, window)
    around = np.arange(gram - window, window)

    def run(batch):
        for row, data, offsets in tokens.slices(batch.column(1)):
            words = tokens.find_words(data, offsets, tokens.ALNUM_WORDS_FOLDED)
            hashes, rows = words.hashes, words.rows
            runs = tokens.Runs(hashes)
            keys = runs.between(rows[:-1], rows[1:]).view(np.int64)
            texts = np.arange(len(offsets) - 1)
            grams = runs.of_length(gram)
            least = tokens.window_minima(grams, window - gram + 1)
            chosen = np.unique(least[tokens.spans_within(rows, window, len(hashes))])
            found = [(grams[chosen], chosen, 0)]
            lengths = np.diff(rows)
            for n in whole if whole is not None else np.unique(lengths[(lengths > 0) & (lengths < window)]):
                starts = (np.flatnonzero(tokens.spans_within(rows, int(n), len(hashes))) if whole is not None
                          else rows[:-1][lengths == n])
                found.append((runs.between(starts, starts + int(n)), starts, int(n)))
            value = np.concatenate([f[0] for f in found])
            start = np.concatenate([f[1] for f in found])
            kind = np.concatenate([np.full(len(f[1]), f[2], np.int32) for f in found])
            if bitmap is not None:
                hit = in_filter(bitmap, value)
                value, start, kind = value[hit], start[hit], kind[hit]
            owner = tokens.row_of(rows, start) if len(start) else start
            near = start[:, None] + around
            inside = (near >= rows[owner][:, None]) & (near < rows[owner + 1][:, None]) if len(start) else near > 0
            context = np.where(inside, hashes[np.clip(near, 0, max(0, len(hashes) - 1))], np.uint64(edge)) \
                if len(start) else np.zeros((0, len(around)), np.uint64)
            who = np.concatenate([texts, owner])
            none = len(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(who + row)), pa.array(keys[who]),
                pa.array(lengths[who]),
                pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(value.view(np.int64))]),
                pa.array(np.concatenate([np.zeros(none, np.int64), start - rows[owner]])),
                pa.array(np.concatenate([np.zeros(none, np.int32), kind])),
                binary_rows(context.ravel(), np.concatenate([np.zeros(none, np.int64),
                                                             np.full(len(start), len(around))]))],
                names=["id", "text_key", "n_words", "gram", "start", "whole", "context"])
    return run


def _extend(window: int):
    gram = min(GRAM, window)
    before = window - gram

    def run(batch):
        size = before + window
        left, right = (np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(-1, size)
                       for c in (batch.column("context"), batch.column("item_context")))
        start, whole = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("start", "whole"))
        same = left == right
        back = np.logical_and.accumulate(same[:, :before][:, ::-1], axis=1).sum(axis=1)
        ahead = np.logical_and.accumulate(same[:, before:], axis=1).sum(axis=1)
        begin = np.where(whole > 0, start, start - back)
        end = np.where(whole > 0, start + whole, start + ahead)
        good = np.where(whole > 0, ahead >= whole, (ahead >= gram) & (end - begin >= window))
        out = [batch.column("id"), batch.column("text_key"), batch.column("item_id"), pa.array(begin), pa.array(end)]
        yield pa.RecordBatch.from_arrays(out, names=["id", "text_key", "item_id", "begin", "end"]).filter(pa.array(good))
    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a run of ``window`` words shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lowered.  An item of fewer words than ``window`` counts as one window of
    its own length.  Returns one row per document row: ``id_col, n_words,
    n_hit, item_ids`` (sorted as text, empty if none).  Null and empty texts
    have no words, on either side; items without an id hit words but are not
    listed.  Repeated rows each get the same result; other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item_kind = (x.schema["id"].dataType.simpleString() for x in (texts, items))
    schema = ("id {}, text_key bigint, n_words bigint, gram bigint, start bigint, whole int, context binary")
    known = saved(map_batches(items, _fingerprints(window, _ITEM_EDGE, None, None), schema.format(item_kind))
                  .where("gram IS NOT NULL"))
    short = sorted(r.whole for r in known.where("whole > 0").select("whole").distinct().collect())
    found = saved(map_batches(texts, _fingerprints(window, _DOCUMENT_EDGE, short, hash_filter(known, "gram")),
                              schema.format(kind)))

    item_side = known.select("gram", "whole", F.col("id").alias("item_id"),
                             F.col("context").alias("item_context")).distinct()
    pairs = (found.where("gram IS NOT NULL").join(broadcast_if_small(item_side, 100_000), ["gram", "whole"])
             .select("id", "text_key", "start", "whole", "context", "item_id", "item_context"))
    spans = saved(map_batches(pairs, _extend(window),
                              f"id {kind}, text_key bigint, item_id {item_kind}, begin bigint, end bigint")
                  .distinct())

    earlier = (Window.partitionBy("id", "text_key").orderBy("begin")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = (spans.groupBy("id", "text_key", "begin").agg(F.max("end").alias("end"))
               .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy("id", "text_key")
               .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "done"))).alias("n_hit")))
    listed = (spans.groupBy("id", "text_key")
              .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    hits = covered.alias("c").join(listed.alias("l"), F.expr("c.id <=> l.id AND c.text_key = l.text_key")).select(
        "c.id", "c.text_key", "n_hit", "item_ids")
    return (found.where("gram IS NULL").alias("d")
            .join(hits.alias("h"), F.expr("d.id <=> h.id AND d.text_key = h.text_key"), "left")
            .select(F.col("d.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
