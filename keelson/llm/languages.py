"""Language identification with averaged subword embeddings.

A text's feature vector is the mean embedding of its hashed byte n-grams, and
a linear softmax on top gives the languages' probabilities. Both are trained
by stochastic gradient descent in numpy on a bounded sample of labelled
documents; a part of the sample sets the softmax temperature and the lowest
confidence at which a prediction is accepted. As the model is linear up to the
softmax, prediction only averages one table of scores per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson import session
from keelson.llm import tables

UNKNOWN = "und"
BUCKETS = 1 << 14
# ASCII characters that are no letters become blanks.
ONLY_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str, step: int = 1 << 18) -> Iterator[np.ndarray]:
    """Hash buckets of all runs of 2, 3 and 4 bytes of the lower-case words,
    a stretch of the text at a time."""
    data = b" " + b" ".join(text.lower().encode().translate(ONLY_LETTERS).split()) + b" "
    for at in range(0, len(data) - 1, step):
        part = np.frombuffer(data[at:at + step + 3], np.uint8).astype(np.uint32)
        grams = part[:-1] * np.uint32(257) + part[1:]
        yield _bucket(grams[:step])
        for k in (2, 3):
            if len(part) > k:
                grams = grams[:-1] * np.uint32(257) + part[k:]
                yield _bucket(grams[:step])


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint32(2654435761)) >> np.uint32(18)


@dataclass
class LanguageModel:
    """``scores[b, l]``: what one n-gram of bucket b adds for language l."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether it is accepted."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for buckets in features(text):
            total += self.scores[buckets].sum(0, dtype=np.float64)
            n += len(buckets)
        p = softmax((total / max(n, 1) + self.bias)[None] / self.temperature)[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(x: np.ndarray, y: np.ndarray, n_languages: int, dim: int = 16, epochs: int = 30,
        rate: float = 0.5, batch: int = 16, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times output weights, and the bias, by gradient descent.

    Rows of ``x`` are n-gram shares of a document, which sum to 1. They are
    tiny, so embeddings take steps ``len(bucket)`` times larger.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1, (x.shape[1], dim)).astype(np.float32)
    weights, bias = np.zeros((dim, n_languages), np.float32), np.zeros(n_languages, np.float32)
    for epoch in range(epochs):
        order, step = rng.permutation(len(x)), rate * (1 - epoch / epochs)
        for start in range(0, len(x), batch):
            rows = order[start:start + batch]
            hidden = x[rows] @ embedding
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= step * 20 * hidden.T @ error
            bias -= step * error.sum(0)
            embedding -= step * 200 * x[rows].T @ back
    return embedding @ weights, bias


def draw(docs: DataFrame, per_language: int) -> DataFrame:
    """``lang, text``: of each language ``per_language`` distinct texts, or all
    if it has fewer, chosen by hash. Rows without either are unused."""
    keyed = (docs.where("text IS NOT NULL AND lang IS NOT NULL")
             .select("lang", "text", F.xxhash64("text").alias("key")))
    keys = tables.materialise(keyed.select("lang", "key").distinct(), "text-keys")
    # Only about twice the texts needed are ranked, however many there are.
    share = keys.groupBy("lang").agg((F.lit(2.0 * per_language + 100) / F.count("*")).alias("share"))
    place = F.shiftrightunsigned("key", 11) / float(1 << 53)
    order = Window.partitionBy("lang").orderBy("key")
    chosen = (keys.join(F.broadcast(share), "lang").where(place < F.col("share"))
              .withColumn("k", F.row_number().over(order)).where(F.col("k") <= per_language)
              .select("lang", "key"))
    return (keyed.join(F.broadcast(chosen), ["lang", "key"])
            .groupBy("lang", "key").agg(F.min("text").alias("text")).select("lang", "text"))


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` distinct
    texts of each language. Without labelled rows the model knows no language
    and rejects all."""
    session.ship_package(docs.sparkSession)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                counted = sum((np.bincount(b, minlength=BUCKETS) for b in features(text)),
                              np.zeros(BUCKETS, np.int64))
                at = np.flatnonzero(counted)
                rows.append((at.astype(np.uint16).tobytes(),
                             (counted[at] / max(counted.sum(), 1)).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r[0] for r in rows], pa.binary()),
                 pa.array([r[1] for r in rows], pa.binary())], ["lang", "buckets", "shares"])

    rows = draw(docs, per_language).mapInArrow(shares, "lang string, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["buckets"])))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row["buckets"], np.uint16)] = np.frombuffer(row["shares"], np.float32)
    y = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    held = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    model = LanguageModel(languages, *fit(x[~held], y[~held], len(languages)))
    if held.any():
        calibrate(model, x[held], y[held])
    return model


def calibrate(model: LanguageModel, x: np.ndarray, y: np.ndarray, lost: float = 0.001) -> None:
    """Set the temperature that makes the held-out labels most likely, and the
    confidence that all but the share ``lost`` of right predictions reach (at
    most one half)."""
    raw = x @ model.scores + model.bias
    likely = lambda t: np.log(softmax(raw / t)[np.arange(len(y)), y] + 1e-12).sum()
    model.temperature = float(max(np.geomspace(0.05, 20, 60), key=likely))
    p = softmax(raw / model.temperature)
    right = p.argmax(1) == y
    if right.any():
        model.threshold = float(min(0.5, np.quantile(p.max(1)[right], lost)))


def predicted(model: LanguageModel, docs: DataFrame) -> Column:
    """For ``docs.text``: a struct of ``lang_pred``, ``score`` (0 to 1) and
    ``accepted``. Null texts and texts without a letter get ``und``, score 0,
    and are not accepted."""
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = list(map(shared.value.predict, texts.to_pylist()))
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
            ["lang_pred", "score", "accepted"])

    # Marked so that a later filter on it does not run it a second time.
    return predict.asNondeterministic()(docs["text"])


def keep_known(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, columns unchanged. The
    model learns from the labelled documents among them."""
    model = train(docs)
    return (docs.select(F.struct("*").alias("doc"), predicted(model, docs).alias("found"))
            .where("found.accepted").select("doc.*"))
