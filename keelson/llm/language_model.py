"""Scoring of texts with a hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it,
times that of the word within its class. Classes are hashes of word endings.
The class softmax is a maximum-entropy model with four features: the previous
word, the two previous words together, and two skip features (the second and
third word back alone). A feature's value for a class says how much more often
the class follows that context than usual. It comes from counts over the corpus,
kept per hash slot of the context. How much each feature counts is learned from
every document too, with the word in question left out of the counts, by gradient
steps that every partition adds its part to. All sums are over the whole
cluster, so the model doesn't depend on how the corpus is divided.

Counts of the most frequent words (a fixed number) go to every worker; the
long tail of rare words, which grows with the corpus, is joined by Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import session
from keelson.llm import tables
from keelson.llm.bpe import Cache

CLASSES = 32        # class 0 holds the end of a text only
HISTORY = 4         # features per word
FREQUENT = 200_000  # words whose counts every worker holds
SLOTS = 1 << 16     # per feature; every worker holds all, 128 bytes each
SMOOTHING = 20.0    # words seen in a context before its own counts outweigh the usual
ROUNDS = 4          # of learning; each takes twice as many documents as the one before
PIECE = 4 << 20     # bytes of text that a task takes apart at once
END = b""           # no word is empty


def held_out():
    """Every seventh document, by a checksum of its id, is left for tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def code(word: bytes) -> int:
    """Hash and class of a word in one number; the end of a text is 0."""
    return zlib.crc32(word) << 8 | zlib.crc32(word[-3:]) % (CLASSES - 1) + 1 if word else 0


_CODES = Cache(code)


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def count_words(docs: DataFrame, flush: int = 500_000) -> DataFrame:
    """``word, class, c`` over all texts; each task sums before it sends."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()),
                 pa.array([code(word) & 255 for word in found], pa.int32())], ["word", "c", "class"])
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(tokens(text.as_py()))
                if len(found) > flush:
                    yield rows(found)
                    found = Counter()
        yield rows(found)

    return (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(counted, "word binary, c long, class int")
            .groupBy("word", "class").agg(F.sum("c").alias("c")))


def history(hashes: np.ndarray, slots: int, starts: Sequence[int] = (0,)) -> np.ndarray:
    """Table rows of each word's features, from the words before it in its text.
    ``starts`` are the places where texts begin, ``slots`` is a power of two."""
    def before(found: np.ndarray) -> np.ndarray:
        found = np.roll(found, 1)
        found[starts] = 0
        return found

    starts = np.asarray(starts)
    one = before(hashes)
    two = before(one)
    three = before(two)
    both = (one * 0x9E3779B1 + two * 0x85EBCA6B) >> 16
    return np.stack([k * slots + (found & (slots - 1)) for k, found in enumerate((one, two, three, both))])


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each word; the last weight row is the bias.
    No weight is above 0, so nothing overflows."""
    logits = weights.take(rows[0], 0)
    for row in rows[1:]:
        logits += weights.take(row, 0)
    logits += weights[-1]
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(CLASSES, logits.dtype) + 1e-30)[:, None]
    return logits


@dataclass
class Words:
    """The tokens of some texts, one after the other."""

    texts: slice         # which texts of the batch
    distinct: pa.Array   # each different token once
    codes: np.ndarray    # their codes
    ids: np.ndarray      # the place of every token in ``distinct``
    starts: np.ndarray   # where each text begins


def split_texts(texts: pa.Array) -> Iterator[Words]:
    """``tokens`` of many texts, some MB at a time. Each different word of a piece is
    looked up once."""
    step = max(1, PIECE * len(texts) // max(1, texts.nbytes))
    for at in range(0, len(texts), step):
        part = texts[at:at + step]
        lists = pc.ascii_split_whitespace(pc.ascii_lower(part.view(pa.string())))
        found = pa.concat_arrays([lists.flatten(), pa.array([END.decode()])]).dictionary_encode()
        distinct, ids = found.dictionary.view(pa.binary()), found.indices.to_numpy()
        # Space around a text leaves empty words, which are no ends.
        real = ids[:-1] != ids[-1]
        ends = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy()[1:]]
        ids = np.insert(ids[:-1][real], ends, ids[-1])
        codes = np.fromiter(map(_CODES.__getitem__, distinct.to_numpy(zero_copy_only=False)),
                            np.int64, len(distinct))
        yield Words(slice(at, at + len(part)), distinct, codes, ids,
                    np.concatenate([[0], ends[:-1] + np.arange(1, len(part))]))


def _stretches(batches: Iterator[pa.RecordBatch], slots: int,
               size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature rows and classes of at most ``size`` words at a time."""
    def joined() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows, classes = (np.concatenate(parts, -1) for parts in zip(*waiting))
        for at in range(0, len(classes), size):
            yield rows[:, at:at + size], classes[at:at + size]

    waiting, n = [], 0
    for batch in batches:
        for words in split_texts(batch.column("text")):
            codes = words.codes[words.ids]
            waiting.append((history(codes >> 8, slots, words.starts), codes & 255))
            n += len(codes)
            if n >= size:
                yield from joined()
                waiting, n = [], 0
    if waiting:
        yield from joined()


def count_contexts(texts: DataFrame, slots: int) -> np.ndarray:
    """How often each class follows each slot, over all texts, and a last row
    of zeros."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((HISTORY, slots * CLASSES), np.int32)
        for rows, classes in _stretches(batches, slots, 1 << 20):
            for k, row in enumerate(rows):
                found = np.bincount((row - k * slots) * CLASSES + classes, minlength=slots * CLASSES)
                np.add(table[k], found, out=table[k], casting="unsafe")
        table = table.reshape(-1, CLASSES)
        used = np.flatnonzero(table.any(1))
        for at in range(0, len(used), 1 << 14):
            some = used[at:at + (1 << 14)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), *[pa.array(column, pa.int64()) for column in table[some].T]], ["slot", *names])

    names = [f"c{i}" for i in range(CLASSES)]
    found = (texts.mapInArrow(counted, ", ".join(f"{name} long" for name in ["slot", *names]))
             .groupBy("slot").agg(*[F.sum(name).cast("float").alias(name) for name in names]).toArrow())
    table = np.zeros((HISTORY * slots + 1, CLASSES), np.float32)
    for i, name in enumerate(names):
        table[found.column("slot").to_numpy(), i] = found.column(name).to_numpy()
    return table


def usual_shares(table: np.ndarray) -> np.ndarray:
    """The share of each class among all words."""
    usual = table[:len(table) // HISTORY].sum(0, dtype=np.float64) + 1
    return (usual / usual.sum()).astype(np.float32)


def feature_values(table: np.ndarray) -> np.ndarray:
    """Turn the counts into the log of how much more often than usual each class
    follows each slot, in place; the last row gets the log of the usual shares."""
    usual = usual_shares(table)
    seen = table.sum(1, keepdims=True)
    table += SMOOTHING * usual
    table /= usual
    table /= seen + SMOOTHING
    np.log(table, out=table)
    table[-1] = np.log(usual)
    return table


def preferences(table: np.ndarray, usual: np.ndarray, drawn: np.ndarray, rows: np.ndarray,
                classes: np.ndarray) -> np.ndarray:
    """By how much each feature prefers a word's class to another one, which a hash
    of the context draws from ``drawn``. The word itself doesn't count."""
    others = drawn[(rows[-2] * 0x9E3779B1 + rows[-1] * 0x85EBCA6B >> 15) % len(drawn)]
    flat, base = table.ravel(), SMOOTHING * usual
    own = flat.take(rows * CLASSES + classes) - 1 + base[classes]
    other = flat.take(rows * CLASSES + others) + base[others]
    return np.where(classes == others, 0, np.log(own / other * (usual[others] / usual[classes])))


def feature_weights(texts: DataFrame, table: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """The weights of the features under which the words of all ``texts`` are most
    likely next to words drawn by their usual shares (noise-contrastive estimation).

    Every text is used in one round. A round adds up gradient and curvature over all
    partitions and takes a Newton step, in which the rounds before keep their weight;
    a slight pull towards even weights keeps them finite."""
    weights, curvature, slots = np.full(HISTORY, 1 / HISTORY), 10.0 * np.eye(HISTORY), len(table) // HISTORY
    usual = usual_shares(table)
    drawn = np.searchsorted(np.cumsum(usual)[:-1], (np.arange(1 << 16) + 0.5) / (1 << 16))
    names = [f"g{i}" for i in range(HISTORY * (HISTORY + 1))]
    shared = texts.sparkSession.sparkContext.broadcast(table)
    part = F.pmod(F.xxhash64("text"), F.lit((1 << ROUNDS) - 1))
    for k in range(ROUNDS):
        def gradient(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((HISTORY + 1, HISTORY))
            for rows, classes in _stretches(batches, slots, step):
                x = preferences(shared.value, usual, drawn, rows, classes)
                missed = 1 / (1 + np.exp(weights.astype(np.float32) @ x))
                total[0] += x @ missed
                total[1:] += x * (missed * (1 - missed)) @ x.T
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in total.ravel()], names)

        sums = (texts.where(part.between((1 << k) - 1, (2 << k) - 2))
                .mapInArrow(gradient, ", ".join(f"{name} double" for name in names))
                .agg(*[F.sum(name) for name in names]).first())
        total = np.array([v or 0.0 for v in sums]).reshape(HISTORY + 1, HISTORY)
        curvature = curvature + total[1:]
        weights = weights + np.linalg.solve(curvature, total[0])
    return weights


def train_classes(docs: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Weights of the class softmax: a row per slot, and the bias. The highest
    of each slot is 0, which leaves the softmax as it is."""
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    table = count_contexts(texts, slots)
    weights = feature_weights(texts, table)
    values = feature_values(table)
    values[:-1] *= np.repeat(weights, slots)[:, None].astype(np.float32)
    values[:-1] -= values[:-1].max(1, keepdims=True)
    return values


@dataclass
class Model:
    """``counts`` has every word; the rest has a bounded size."""

    counts: DataFrame
    frequent: dict[bytes, float]  # log10(count + 1)
    weights: np.ndarray
    class_log: np.ndarray         # log10 of the size of each class
    n_tokens: int
    n_distinct: int


def train(docs: DataFrame) -> Model:
    """Learn counts and class weights from every row's whole ``text``."""
    session.ship_package(docs.sparkSession)
    counts = tables.materialise(count_words(docs), "word-counts")
    classes = counts.groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()
    size = np.ones(CLASSES)
    for row in classes:
        size[row["class"]] += row["c"] + row["v"]
    top = counts.orderBy(F.desc("c"), "word").limit(FREQUENT).select("word", "c")
    frequent = {bytes(r["word"]): float(np.log10(r["c"] + 1)) for r in top.toLocalIterator()}
    return Model(counts, frequent, train_classes(docs), np.log10(size),
                 sum(r["c"] for r in classes), sum(r["v"] for r in classes))


def class_scores(weights: np.ndarray, class_log: np.ndarray, codes: np.ndarray,
                 starts: Sequence[int] = (0,)) -> np.ndarray:
    """The classes' part of each text's log10 probability."""
    classes, rows = codes & 255, history(codes >> 8, (len(weights) - 1) // HISTORY, starts)
    logs = np.empty(len(codes))
    for at in range(0, len(codes), 1024):
        part = classes[at:at + 1024]
        p = class_probabilities(weights, rows[:, at:at + 1024])
        logs[at:at + 1024] = np.log10(p[np.arange(len(part)), part] + 1e-30)
    return np.add.reduceat(logs - class_log[classes], starts)


def class_score(weights: np.ndarray, class_log: np.ndarray, words: list[bytes]) -> float:
    """The classes' part of one text's log10 probability."""
    return float(class_scores(weights, class_log, np.array([_CODES[word] for word in words]))[0])


def _rare_words(words: Words, rare: np.ndarray) -> pa.Array:
    """For each text its ``rare`` tokens, each different one with its count."""
    n, texts = len(words.distinct), len(words.starts)
    places = np.flatnonzero(rare)
    text = np.searchsorted(words.starts, places, "right") - 1
    found, counts = np.unique(text * n + words.ids[places], return_counts=True)
    pairs = pa.StructArray.from_arrays([words.distinct.take(pa.array(found % n)), pa.array(counts)],
                                       ["word", "n"])
    ends = np.searchsorted(found, np.arange(texts + 1) * n)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add to each row's ``doc_id, held_out``: ``n_tokens, n_known,
    train_tokens, base_score, score``, log10 probabilities of the whole text.

    The base is a smoothed unigram model. A null or empty text is its end
    token. Repeated rows are scored alike; no rows give no rows.
    """
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.weights, model.class_log))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, class_log = shared.value
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for words in split_texts(batch.column("text")):
                part, starts, n = batch[words.texts], words.starts, len(words.ids)
                logs = np.fromiter(map(frequent.get, words.distinct.to_numpy(zero_copy_only=False),
                                       repeat(-1.0)), np.float64, len(words.distinct))[words.ids]
                known = logs >= 0
                columns = [np.arange(row_id, row_id + len(part)), np.diff(starts, append=n),
                           np.add.reduceat(known, starts, dtype=np.int64),
                           np.add.reduceat(np.where(known, logs, 0), starts),
                           class_scores(weights, class_log, words.codes[words.ids], starts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), *map(pa.array, columns),
                     _rare_words(words, ~known)],
                    ["doc_id", "held_out", "row_id", "n_tokens", "n_frequent", "log_counts",
                     "class_part", "rare"])
                row_id += len(part)

    rows = tables.materialise(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"),
                    F.col("text").cast("binary").alias("text"))
        .mapInArrow(scored, "doc_id long, held_out boolean, row_id long, n_tokens long, "
                            "n_frequent long, log_counts double, class_part double, "
                            "rare array<struct<word: binary, n: long>>"), "scored")
    tail = (rows.select("row_id", F.explode("rare").alias("r")).select("row_id", "r.word", "r.n")
            .join(model.counts.select("word", "c"), "word")
            .groupBy("row_id").agg(F.sum("n").alias("n_rare"),
                                   F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_logs")))
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return rows.drop("rare").join(tail, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * whole).alias("base_score"),
        (logs + F.col("class_part")).alias("score"))
