"""Language and toxicity models learn from made-up texts and generalise to others."""

import random

from quoteflow.llm import language, toxicity

from . import rows

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "tz", "ei", "grn"], "cc": ["ñe", "ció", "que", "xa"]}


def texts(spark, seed, n=120):
    """Made-up texts of three languages; a third holds one of a few marked words."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(40)]
        bad = i % 3 == 0
        if bad:
            words[rng.randrange(40)] = "zork" + rng.choice(["", "en", "ig"])
        out.append((i, " ".join(words), lang, int(bad)))
    return spark.createDataFrame(out, "doc_id long, text string, lang string, toxic int")


ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "x"), (5, "日本")]


def test_languages(spark):
    filters = language.fit(texts(spark, 1))
    fresh = texts(spark, 2)
    found = {r.doc_id: r for r in language.identify(fresh, filters).collect()}
    right = [found[r.doc_id].language == r.lang for r in fresh.collect()]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = language.identify(spark.createDataFrame(ODD, "doc_id long, text string"), filters).collect()
    assert [r.language for r in sorted(odd)][:3] == ["und"] * 3
    assert all(r.language in SYLLABLES for r in sorted(odd)[3:])


def test_nothing_to_learn_languages_from(spark):
    docs = texts(spark, 1, 5)
    filters = language.fit(rows.empty(docs))
    assert {r.language for r in language.identify(docs, filters).collect()} == {"und"}
    assert language.identify(rows.empty(docs), filters).count() == 0


def test_toxicity(spark):
    known = texts(spark, 3, 600)
    model = toxicity.fit(known, known.select("doc_id", "toxic"))
    fresh = texts(spark, 4, 200)
    scores = {r.doc_id: r.score for r in toxicity.score(fresh, model).collect()}
    right = [(scores[r.doc_id] >= 0.7) == (r.toxic == 1) for r in fresh.collect()]
    assert sum(right) >= 0.95 * len(right)
    odd = toxicity.score(spark.createDataFrame(ODD, "doc_id long, text string"), model, lang_col=None).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(rows.empty(known), model).count() == 0


def test_toxicity_thresholds_hold_on_all_labelled_rows(spark):
    """Among made-up texts, "zork" is always toxic, while "blif" also occurs in many of the others."""
    rng = random.Random(6)
    out = []
    for i in range(3300):
        words = ["".join(rng.choice(SYLLABLES["aa"]) for _ in range(rng.randint(1, 3))) for _ in range(12)]
        if i < 300 or i % 30 == 0:
            words[rng.randrange(12)] = "zork" if i < 150 else "blif"
        out.append((i, " ".join(words), "aa", int(i < 300)))
    known = spark.createDataFrame(out, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(known, known.select("doc_id", "toxic"), per_label=100)
    flagged = {r.doc_id for r in toxicity.score(known, model).where("flagged").collect()}
    assert len(flagged) >= 100
    assert sum(i < 300 for i in flagged) >= 0.89 * len(flagged)


def test_without_two_labels_scores_are_the_base_rate(spark):
    known = texts(spark, 3, 9)
    model = toxicity.fit(known, known.where("toxic = 0").select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score(known, model).collect()} == {0.0}
