"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed to embeddings, together with their first letters so that
unseen forms of a known word still count.  Filters over one, two and three
neighbouring words respond along the whole text; each filter's strongest
response feeds a logistic output.  After training, a filter's response to a
word is a fixed number, so scoring only adds up table rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import binary_rows, first_rows, map_batches

BUCKETS = 1 << 15  # for words, and as many again for word beginnings
PREFIX_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS, DIMENSIONS = 8, 12
STEPS = 1 << 12  # of the score, in which thresholds are set
_PAD = 2 * BUCKETS  # follows each text, so that every word starts a full window


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows per word, each text followed by padding; and where texts begin."""
    words = tokens.find_words(data, offsets, tokens.ALNUM_WORDS_FOLDED)
    letters = tokens.Runs(tokens.BYTE_VALUES[tokens.ALNUM_WORDS_FOLDED.folded[data]])
    prefix = letters.between(words.starts, np.minimum(words.ends, words.starts + PREFIX_BYTES))
    counts, pad = np.diff(words.rows), max(WIDTHS)
    rows = words.rows + pad * np.arange(len(words.rows))
    out = np.full((rows[-1], 2), _PAD, np.int32)
    place = np.arange(len(words.hashes)) + pad * np.repeat(np.arange(len(counts)), counts)
    out[place, 0] = words.hashes % np.uint64(BUCKETS)
    out[place, 1] = prefix % np.uint64(BUCKETS) + np.uint64(BUCKETS)
    return out, rows


@dataclass
class Classifier:
    embeddings: np.ndarray  # (2 * BUCKETS + 1, DIMENSIONS)
    filters: np.ndarray  # (one per word of each width, DIMENSIONS, FILTERS)
    weights: np.ndarray  # (widths * FILTERS)
    bias: float

    def responses(self, table: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        """Each width's responses at every word, from the table of single words' shares."""
        shares = table[words[:, 0]] + table[words[:, 1]]
        out, part = [], 0
        for width in WIDTHS:
            total = shares[:, part * FILTERS:(part + 1) * FILTERS].copy()
            for i in range(1, width):
                total[:-i] += shares[i:, (part + i) * FILTERS:(part + i + 1) * FILTERS]
            out.append(total)
            part += width
        return out

    def table(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        flat = self.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
        return (self.embeddings[rows] @ flat).astype(np.float32)

    def scores(self, table: np.ndarray, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        pooled = [np.maximum(np.maximum.reduceat(r, rows[:-1]), 0) for r in self.responses(table, words)]
        return 1 / (1 + np.exp(-(np.concatenate(pooled, axis=1) @ self.weights + self.bias)))


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.1,
          seed: int = 5) -> Classifier:
    """Fit the classifier to texts given as padded word features, by Adagrad."""
    random = np.random.default_rng(seed)
    model = Classifier(random.normal(0, 0.3, (_PAD + 1, DIMENSIONS)),
                       random.normal(0, 0.3, (sum(WIDTHS), DIMENSIONS, FILTERS)),
                       np.full(len(WIDTHS) * FILTERS, 0.3) * np.tile([1, 1, 1, -1], len(WIDTHS) * FILTERS // 4), 0.0)
    model.embeddings[_PAD] = 0
    seen = [np.full(x.shape, 1e-2) for x in (model.embeddings, model.filters, model.weights)]
    seen_bias = 1e-2
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            words = np.concatenate([texts[i] for i in chosen])
            rows = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            used, place = np.unique(words, return_inverse=True)
            responses = model.responses(model.table(used), place.reshape(words.shape))
            best = np.stack([[r[a:b].argmax(axis=0) + a for a, b in zip(rows[:-1], rows[1:])] for r in responses], 1)
            pooled = np.stack([np.take_along_axis(r, best[:, i], 0) for i, r in enumerate(responses)], 1)
            pooled = np.maximum(pooled, 0)
            flat = pooled.reshape(len(chosen), -1)
            error = 1 / (1 + np.exp(-(flat @ model.weights + model.bias))) - labels[chosen]
            back = error[:, None, None] * model.weights.reshape(len(WIDTHS), FILTERS) * (pooled > 0)
            steps = [np.zeros((len(used), DIMENSIONS)), np.zeros_like(model.filters), error @ flat]
            part = 0
            for i, width in enumerate(WIDTHS):
                for j in range(width):
                    at = np.minimum(best[:, i] + j, len(words) - 1)
                    for side in (0, 1):
                        rows_used = place.reshape(words.shape)[at, side]
                        vectors = model.embeddings[used[rows_used]]
                        steps[1][part + j] += np.einsum("bfd,bf->df", vectors, back[:, i])
                        np.add.at(steps[0], rows_used, back[:, i, :, None] * model.filters[part + j].T[None])
                part += width
            seen[0][used] += steps[0] ** 2
            model.embeddings[used] -= rate * steps[0] / np.sqrt(seen[0][used])
            model.embeddings[_PAD] = 0
            for value, total, step in ((model.filters, seen[1], steps[1]), (model.weights, seen[2], steps[2])):
                total += step ** 2
                value -= rate * step / np.sqrt(total)
            seen_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def _featurise(batch):
    for row, data, offsets in tokens.slices(batch.column(3)):
        words, rows = features(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column(i).slice(row, len(rows) - 1) for i in range(3)]
            + [binary_rows(words.ravel(), 2 * np.diff(rows))], names=["id", "label", "language", "words"])


def _threshold(counts: np.ndarray, least_precision: float) -> float:
    """The lowest score from which on at least that share of texts is labelled.

    ``counts`` holds the texts labelled 0 and those labelled 1 by step of their score.
    """
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    precise = np.flatnonzero(counts.any(axis=0) & (above[1] >= least_precision * above.sum(axis=0)))
    return float(precise[0]) / STEPS if len(precise) else 1.0


@dataclass(frozen=True)
class ToxicityModel:
    classifier: Classifier | None
    base_rate: float
    thresholds: dict[str, float]  # by language; other languages take that of ""


def _texts(documents: DataFrame, id_col: str, text_col: str, lang_col: str | None) -> DataFrame:
    language = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    return documents.select(F.col(id_col).alias("id"), language.alias("language"), F.col(text_col).alias("text"))


def _scored(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``id, language, score`` of every text."""
    kind = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(
        (model.classifier, model.classifier.table() if model.classifier else None))
    base_rate = model.base_rate

    def run(batch):
        classifier, table = shared.value
        for row, data, offsets in tokens.slices(batch.column(2)):
            words, rows = features(data, offsets)
            scores = classifier.scores(table, words, rows) if classifier else np.full(len(rows) - 1, base_rate)
            yield pa.RecordBatch.from_arrays([batch.column(i).slice(row, len(scores)) for i in (0, 1)]
                                             + [pa.array(scores.astype(float))], names=["id", "language", "score"])

    return map_batches(texts, run, f"id {kind}, language string, score double")


def _thresholds(scored: DataFrame, known: DataFrame, fitted: Counter, least_precision: float) -> dict[str, float]:
    """Thresholds by language from all ``known`` labels, which leave out the ``fitted`` texts.

    Texts are counted as if the fitted ones, known by language and label, had
    scores like the others: without them labels would not have their true shares.
    """
    step = F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts: dict[str, np.ndarray] = {}
    # Scores are joined, not texts.
    for r in scored.join(known, "id").groupBy("language", "label", step.alias("step")).count().collect():
        counts.setdefault(r["language"] or "", np.zeros((2, STEPS)))[r["label"], r["step"]] += r["count"]
    for name, own in counts.items():
        own *= 1 + np.array([[fitted[name, label]] for label in (0, 1)]) / np.maximum(own.sum(axis=1, keepdims=True), 1)
    out = {name: _threshold(own, least_precision) for name, own in counts.items() if name and own[1].any()}
    return out | ({"": _threshold(sum(counts.values()), least_precision)} if counts else {})


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", lang_col: str | None = "lang", per_label: int = 1500,
        least_precision: float = 0.9) -> ToxicityModel:
    """Train on labelled documents and calibrate one threshold per language.

    At most ``per_label`` documents labelled 1 and twice as many labelled 0,
    drawn by a hash of their id, reach the driver, as word features.  The
    classifier is trained on four fifths of them.  All other labelled documents
    are scored to set, for each language, the lowest threshold that keeps
    ``least_precision``.  Rows with a null id or label are not used.  With fewer
    than two labels present every score is the base rate.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)"))
    ranked = first_rows(known.withColumn("key", F.xxhash64("id")), "label", ["key", "id"], 2 * per_label)
    drawn = ranked.where(F.col("rank") <= per_label * (2 - F.col("label"))).drop("rank", "key")
    texts = _texts(documents, id_col, text_col, lang_col)
    # At most 3 * per_label rows, so safe to send to every executor.
    chosen = texts.join(F.broadcast(drawn), "id").select("id", "label", "language", "text")
    kind = chosen.schema["id"].dataType.simpleString()
    sample = map_batches(chosen, _featurise, f"id {kind}, label int, language string, words binary").collect()
    sample.sort(key=lambda r: (bytes(r.words), r.label, str(r.id)))
    labels_ = np.array([r.label for r in sample], float)
    if len(set(labels_.tolist())) < 2:
        return ToxicityModel(None, float(labels_.mean()) if len(labels_) else 0.0, {})
    words = [np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in sample]
    order = np.random.default_rng(11).permutation(len(words))
    fitted = order[len(order) // 5:]
    model = ToxicityModel(train([words[i] for i in fitted], labels_[fitted]), float(labels_.mean()), {})
    seen = documents.sparkSession.createDataFrame([(sample[i].id,) for i in fitted], f"id {kind}")
    others = known.join(F.broadcast(seen), "id", "left_anti")
    by_label = Counter((sample[i].language or "", sample[i].label) for i in fitted)
    return replace(model, thresholds=_thresholds(_scored(texts, model), others, by_label, least_precision))


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str | None = "lang") -> DataFrame:
    """Score every whole text: ``id_col, score`` (0 to 1) and ``flagged``.

    The score depends on the text alone; ``flagged`` compares it with the
    threshold of the document's language.  Null, empty and wordless texts get
    the score of a text in which no filter responds.  Repeated rows get equal
    results; other columns are ignored.
    """
    default = model.thresholds.get("", 0.7)
    limit = F.lit(default)
    for name, value in sorted(model.thresholds.items()):
        limit = F.when(F.col("language") == name, value).otherwise(limit)
    return (_scored(_texts(documents, id_col, text_col, lang_col), model)
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= limit).alias("flagged")))
