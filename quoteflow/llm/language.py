"""Language identification with bit-sliced Bloom filters over n-grams.

One table of bitmasks holds a Bloom filter per language, bit l of every mask
belonging to language l.  Looking an n-gram up in it returns, at once, all
languages that contain the n-gram.  A text's language is the one that contains
most of its n-grams, after taking off the share that its filter would answer
for unknown n-grams by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quoteflow.llm import tokens
from quoteflow.llm.tables import first_rows, map_batches

UNDETERMINED = "und"
GRAM = 4  # bytes
ENOUGH = 50  # bytes of letters from which on a text can be found to fit no language
_BITS = 18

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text with a space around it, and where each text's begin.

    ASCII letters are lowered, other ASCII characters count as spaces.
    """
    counts = np.diff(offsets)
    rows = offsets + GRAM * np.arange(len(offsets))
    padded = np.full(rows[-1] + GRAM, 0x20, np.uint8)
    padded[np.arange(len(data)) + 1 + GRAM * np.repeat(np.arange(len(counts)), counts)] = _LETTERS[data]
    out = np.zeros(rows[-1], np.uint32)
    for i in range(GRAM):
        out = out << np.uint32(8) | padded[i:i + rows[-1]]
    return out, rows


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashed = tokens.mix(values.astype(np.uint64) + np.uint64(1))
    return hashed >> np.uint64(64 - _BITS), hashed & np.uint64((1 << _BITS) - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks`` is the bit-sliced table; ``chance`` is each filter's rate of false answers."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: list[str], members: list[np.ndarray]) -> "LanguageFilters":
        masks = np.zeros(1 << _BITS, np.uint64)
        for bit, values in enumerate(members):
            for places in _places(values):
                masks[places] |= np.uint64(1 << bit)
        filled = [(masks >> np.uint64(bit) & np.uint64(1)).mean() for bit in range(len(languages))]
        return cls(languages, masks, np.array(filled) ** 2)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that it contains."""
        values, rows = grams(data, offsets)
        first, second = _places(values)
        found = self.masks[first] & self.masks[second]
        found[values == 0x20202020] = 0
        lettered = np.add.reduceat(values != 0x20202020, rows[:-1], dtype=np.int64)
        total = np.maximum(lettered, 1)
        counts = np.stack([np.add.reduceat(found >> np.uint64(bit) & np.uint64(1), rows[:-1])
                           for bit in range(len(self.languages))], axis=1)
        return np.clip((counts / total[:, None] - self.chance) / (1 - self.chance), 0, 1)


def _count(batch):
    for row, data, offsets in tokens.slices(batch.column(1)):
        values, rows = grams(data, offsets)
        owners = np.unique(batch.column(0).slice(row, len(rows) - 1).to_pylist(), return_inverse=True)
        keys = np.repeat(owners[1], np.diff(rows)).astype(np.uint64) << np.uint64(32) | values
        keys, counts = np.unique(keys[values != 0x20202020], return_counts=True)
        names = pa.array(owners[0].tolist(), pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([names, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                          pa.array(counts)], names=["language", "gram", "n"])


def fit(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 3000,
        least_share: float = 5e-5, relative: float = 0.5) -> LanguageFilters:
    """Learn each language's n-grams from at most ``per_language`` of its documents.

    The documents are drawn by a hash of their text.  A language contains an
    n-gram that makes up ``least_share`` of its n-grams, and at least
    ``relative`` times the share it has in any other language; so no language
    has more than ``1 / least_share`` n-grams.  Rows with a null text or
    language are not used.  At most 64 languages.
    """
    known = (documents.select(F.col(lang_col).cast("string").alias("language"), F.col(text_col).alias("text"))
             .where("language IS NOT NULL AND text IS NOT NULL").withColumn("key", F.xxhash64("text")))
    # The keys alone are ranked; a text joins its key only if it was drawn.
    last = (first_rows(known.select("language", "key"), "language", ["key"], per_language)
            .groupBy("language").agg(F.max("key").alias("last")).collect())
    if len(last) > 64:
        raise ValueError(f"{len(last)} languages; one table of masks holds 64")
    drawn = F.lit(False)
    for row in last:
        drawn = drawn | ((F.col("language") == row.language) & (F.col("key") <= row.last))
    counts = (map_batches(known.where(drawn).select("language", "text"), _count,
                          "language string, gram bigint, n bigint")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("language")))
    most = F.max("share").over(Window.partitionBy("gram"))
    rows = (shares.where(F.col("share") >= least_share).withColumn("most", most)
            .where(F.col("share") >= relative * F.col("most")).select("language", "gram").toPandas())
    languages = sorted(row.language for row in last)
    members = [rows.loc[rows["language"] == name, "gram"].to_numpy(np.uint32) for name in languages]
    return LanguageFilters.of(languages, members)


def identify(documents: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
             text_col: str = "text", least_share: float = 0.0) -> DataFrame:
    """The language of every whole text: ``id_col, language, score``.

    The score is the winning language's part of all corrected shares (0 to 1);
    ties go to the name that sorts first.  Texts that are null or have no
    letter are ``und`` with score 0, as is everything if no language was
    learned, and every text with ``ENOUGH`` letters of whose n-grams no language
    contains ``least_share``.  Repeated rows get equal results; other columns
    are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    schema = StructType([texts.schema["id"], StructField("language", StringType()), StructField("score", DoubleType())])

    def run(batch):
        model = shared.value
        for row, data, offsets in tokens.slices(batch.column(1)):
            n = len(offsets) - 1
            ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80))])[offsets]
            lettered = ascii_letters[1:] > ascii_letters[:-1]
            for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                lettered[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode()))
            if model.languages:
                shares = model.shares(data, offsets)
                best, total = shares.argmax(axis=1), shares.sum(axis=1)
                if least_share > 0:
                    letters = np.concatenate([[0], np.cumsum(_LETTERS[data] != 0x20)])[offsets]
                    lettered = lettered & ((np.diff(letters) < ENOUGH) | (shares.max(axis=1) >= least_share))
                scores = np.where(lettered & (total > 0), shares.max(axis=1) / np.maximum(total, 1e-12), 0.0)
                names = [model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
            else:
                names, scores = [UNDETERMINED] * n, np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(names, pa.string()), pa.array(scores)],
                names=["id", "language", "score"])

    return map_batches(texts, run, schema).withColumnRenamed("id", id_col)
