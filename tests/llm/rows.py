"""Made-up documents for the tests: copies, near copies, shared passages and odd rows."""

import random

LETTERS = "abcdefghijklmnoprstuvé"


def words(rng, n):
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 5))) for _ in range(n)]


def documents(spark, seed=1, n=80):
    """``doc_id, text`` and columns that clash with names used inside the operators."""
    rng = random.Random(seed)
    passage, base = words(rng, 60), words(rng, 150)
    texts = [None, "", " \n ", "one", "the end", "a " * 90]
    for i in range(n):
        own = words(rng, rng.choice([3, 12, 40, 120]))
        if i % 4 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 20):rng.randint(30, 60)]
        if i % 5 == 0:
            own = list(base)
            for _ in range(rng.randint(0, 12)):
                own[rng.randrange(len(own))] = rng.choice(words(rng, 3))
        texts.append(rng.choice([" ", " ", "\n"]).join(own))
    texts += texts[6:12]
    texts.append(" ".join(words(rng, 9000)))
    rows = [(i * 3, text, "en", i, "x", 0) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, bucket string, n int")


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def empty(df):
    return df.limit(0)


def regular_words():
    """Two texts that differ in every letter of one long word, made of letters in a pattern that fools weak hashes."""
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: 98, 98: 97})
    around = [f"w{i}" for i in range(9)]
    return [(i, " ".join([*around, w, *around])) for i, w in ((1, word), (2, word.translate({97: 98, 98: 97})))]
