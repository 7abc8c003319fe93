"""Fingerprints of documents from closed syncmers.

A text is read as overlapping stretches of a few words.  A stretch becomes an
anchor if its smallest word, by hash, is its first or its last one.  That depends
on the stretch alone, not on the text around it, so two texts choose the same
anchors wherever they agree, and an edit changes only the anchors it touches.
Each anchor keeps its place, which shows where two texts match.

Everything is a DataFrame expression, so no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRETCH_WORDS = 8

# Scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Han): each character counts as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORDS = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[{_UNSPACED}]"


def _with_smallest(df: DataFrame, values: str, width: int) -> DataFrame:
    """Add ``smallest``: for each place of the array ``values``, the least of up to ``width`` from there on.

    Each step doubles the values covered; they may overlap.
    """
    df, have = df.withColumn("smallest", F.col(values)), 1
    while have < width:
        step = min(have, width - have)
        later = F.slice("smallest", F.lit(step + 1), F.size("smallest"))
        df, have = df.withColumn("smallest", F.zip_with("smallest", later, lambda a, b: F.least(a, b))), have + step
    return df


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 stretch: int = STRETCH_WORDS) -> DataFrame:
    """The anchors of every document: ``id_col, anchors, places, fingerprint``.

    ``anchors`` are 64-bit hashes of stretches of ``stretch`` words in text
    order, and ``places`` the number of words before each one's end.  About
    one word in ``stretch / 2`` starts an anchor.  Shorter stretches at both
    ends of a text take part, so every text with a word has an anchor.  Case
    and punctuation are ignored; a text without words is read as single
    characters.  ``fingerprint`` writes places and anchors as text; equal texts
    have equal fingerprints.  Null and blank texts have no anchors and an
    empty fingerprint.  There is one output row per input row, repeated or
    not; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.select(F.col(id_col), text.alias("_text")).withColumn(
        "words", F.regexp_extract_all(F.lower("_text"), F.lit(_WORDS), F.lit(0)))
    marks = F.regexp_extract_all("_text", F.lit(r"\S"), F.lit(0))
    hashed = found.select(id_col, F.transform(F.when(F.size("words") > 0, F.col("words")).otherwise(marks),
                                              lambda w: F.xxhash64(w)).alias("hashes"))
    around = F.array_repeat(F.lit(None).cast("bigint"), stretch - 1)
    rows = _with_smallest(hashed.select(id_col, F.concat(around, "hashes").alias("hashes")), "hashes", stretch)

    def at_edge(i):
        smallest = F.get("smallest", i)
        return smallest.eqNullSafe(F.get("hashes", i)) | smallest.eqNullSafe(F.get("hashes", i + (stretch - 1)))

    # The last places hold the end of the text; a text without words has only the empty ones before it.
    places = F.when(F.size("hashes") >= stretch, F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), at_edge))
    anchored = (rows.withColumn("places", F.coalesce(places, F.array().cast("array<int>")))
                .select(id_col, "places", F.transform("places", lambda i: F.xxhash64(
                    *(F.get("hashes", i + n) for n in range(stretch)))).alias("anchors")))
    return anchored.select(id_col, "anchors", "places", written("places", "anchors").alias("fingerprint"))


def written(places: str | Column, anchors: str | Column) -> Column:
    """Places and the lower half of each anchor as text."""
    parts = F.zip_with(places, anchors, lambda i, a: F.concat_ws(
        ":", i.cast("string"), F.lower(F.hex(a.bitwiseAND(F.lit(0xFFFFFFFF))))))
    return F.array_join(parts, " ")


def likeness(left: str | Column, right: str | Column) -> Column:
    """How much two texts have in common, from 0 to 1: the share of their different anchors found in both.

    Two texts without anchors are alike.
    """
    shared, all_anchors = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(all_anchors == 0, 1.0).otherwise(2.0 * shared / (shared + all_anchors))


def matching_passages(pairs: DataFrame, prints: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where the texts of each pair (``a, b``) match.

    ``prints`` comes from :func:`fingerprints`.  Returns ``a, b, shift,
    n_anchors, first, last``: anchors at ``first`` to ``last`` of ``a`` stand
    ``shift`` words earlier in ``b``.  Anchors that occur more than once in
    one of the texts are left out, since they do not tell which place is meant.
    """
    places = (prints.select(id_col, F.explode(F.arrays_zip("anchors", "places")).alias("at"))
              .groupBy(id_col, F.col("at.anchors").alias("anchor"))
              .agg(F.min("at.places").alias("place"), F.count(F.lit(1)).alias("n")).where("n = 1"))
    left, right = (places.select(F.col(id_col).alias(side), "anchor", F.col("place").alias(f"{side}_place"))
                   for side in "ab")
    return (pairs.select("a", "b").distinct().join(left, "a").join(right, ["b", "anchor"])
            .groupBy("a", "b", (F.col("a_place") - F.col("b_place")).alias("shift"))
            .agg(F.count(F.lit(1)).alias("n_anchors"), F.min("a_place").alias("first"), F.max("a_place").alias("last")))
