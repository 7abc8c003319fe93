"""Remove passages that an earlier document, or an earlier part of the same one,
already has, counting windows of words exactly by super-k-mer buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import repeats, tokens


def _window_numbers(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number per window of ``length`` words from ``starts``, equal for equal windows only.

    ``words`` are numbers of the words.  Pairs of stretches are numbered in
    sorted order, which doubles the words compared each time.
    """
    numbers, have = words, 1
    while have < length:
        step = min(have, length - have)
        pairs = numbers[:len(numbers) - step].astype(np.int64) << 32 | numbers[step:]
        numbers, have = np.unique(pairs, return_inverse=True)[1], have + step
    return numbers[starts]


def _seen_earlier(search: repeats.Search):
    def mark(table: pa.Table):
        """Sort the windows of whole buckets; all but the first of equal ones are marked."""
        packed = table.column("packed").combine_chunks()
        items = repeats.unpack(search, packed)
        starts = np.flatnonzero(tokens.spans_within(items.rows, search.window, len(items.hashes)))
        owner = tokens.row_of(items.rows, starts)
        words = pa.array([items.data[a:b].tobytes() for a, b in zip(items.at[:-1], items.at[1:])], pa.binary())
        values = _window_numbers(words.dictionary_encode().indices.to_numpy(), starts, search.window)
        order = np.argsort(values, kind="stable")
        again = np.zeros(len(values), bool)
        again[order[1:]] = values[order[1:]] == values[order[:-1]]
        run, begin, end = repeats.ranges(again, owner, starts - items.rows[owner])
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(pa.array(run)) for c in ("bucket", "run")]
            + [pa.array(begin), pa.array(end)], names=["bucket", "run", "from", "to"])
    return mark


def without_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = 20, bucket_bytes: int = repeats.BUCKET_BYTES) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one.  Words are runs without white space, kept as written; windows are
    judged on the input, not on what is left.  Returns one row per input row:
    ``id_col, n_words, n_removed, text`` (kept words joined by one space).
    Null and empty texts have no words.  Rows without an id come before all
    others; rows that repeat both id and text count as one document.  Other
    columns are ignored.
    """
    search = repeats.Search(repeats.word_items, window, max(1, (window + 1) // 3))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeats.repeated_spans(texts, search, _seen_earlier(search), keep_first=True, bucket_bytes=bucket_bytes)
    return repeats.without_spans(texts, spans, search, "string").select(
        F.col("id").alias(id_col), F.col("n_items").alias("n_words"), "n_removed", F.col("kept").alias("text"))
