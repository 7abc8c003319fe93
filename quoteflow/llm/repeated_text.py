"""Remove long strings that occur more than once, byte by byte, with a suffix
array refined by bucket pointers.

Places where a repeat may start are brought together by a shared gram (see
:mod:`repeats`).  Within these groups suffixes are first put into buckets by
their leading bytes.  Each round then splits a bucket by the bucket numbers
found ``depth`` bytes further on, which doubles the depth compared, and later
rounds use the numbers refined by earlier ones.  A suffix that is alone in its
bucket needs no more rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import repeats, tokens

_SEED_BYTES = 8


def _numbers(keys: np.ndarray) -> np.ndarray:
    """Bucket numbers from 1, equal for equal keys, in sorted order."""
    order = np.argsort(keys)
    new = np.zeros(len(order), np.int32)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    out = np.empty(len(order), np.int32)
    out[order] = np.cumsum(new) + 1
    return out


def suffix_buckets(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """A number per place, equal for places whose next ``depth`` bytes are equal.

    ``ends`` holds, for each place, where its text ends; places with fewer than
    ``depth`` bytes left get 0, and so do those whose string occurs once.
    """
    n = len(data)
    seed = min(_SEED_BYTES, depth)
    padded = np.concatenate([data, np.zeros(seed, np.uint8)]).astype(np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(seed):
        grams = grams << np.uint64(8) | padded[i:i + n]
    bucket, known = np.zeros(n, np.int32), seed
    place = np.flatnonzero(np.arange(n) + seed <= ends)
    bucket[place] = _numbers(grams[place])
    while known < depth:
        step = min(known, depth - known)
        place = place[place + step + known <= ends[place]]
        # Both bucket numbers side by side in one key.
        numbers = _numbers(bucket[place].astype(np.int64) << 32 | bucket[place + step].view(np.uint32))
        single = np.bincount(numbers, minlength=1)[numbers] == 1
        # Numbers of places that drop out stay below zero: unlike any other, and still comparable.
        refined = -np.arange(1, n + 1, dtype=np.int32)
        refined[place[~single]] = numbers[~single]
        bucket, place, known = refined, place[~single], known + step
    out = np.zeros(n, np.int32)
    out[place] = bucket[place]
    return out


def _shared(search: repeats.Search):
    def mark(table: pa.Table):
        items = repeats.unpack(search, table.column("packed").combine_chunks())
        owner = np.repeat(np.arange(len(items.rows) - 1), np.diff(items.rows))
        bucket = suffix_buckets(items.data, items.rows[1:][owner], search.window)
        again = np.bincount(bucket, minlength=1)[bucket] > 1
        again &= bucket > 0
        run, begin, end = repeats.ranges(again, owner, np.arange(len(owner)) - items.rows[owner])
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(pa.array(run)) for c in ("bucket", "run")]
            + [pa.array(begin), pa.array(end)], names=["bucket", "run", "from", "to"])
    return mark


def without_repeated_text(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 400, bucket_bytes: int = repeats.BUCKET_BYTES) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8 bytes; matches never cross rows, may overlap, and
    are judged on the input, not on what is left.  Returns one row per input
    row: ``id_col, n_bytes, n_removed, n_spans`` (stretches removed) and
    ``kept`` (binary, since a cut may fall inside a character).  Null texts
    count as empty.  Rows that repeat an id and text are copies like any
    other, so both lose what they share.  Other columns are ignored.
    """
    search = repeats.Search(repeats.byte_items, length, max(1, min(32, length // 2)))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeats.repeated_spans(texts, search, _shared(search), keep_first=False, bucket_bytes=bucket_bytes)
    return repeats.without_spans(texts, spans, search, "binary").select(
        F.col("id").alias(id_col), F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", "kept")
