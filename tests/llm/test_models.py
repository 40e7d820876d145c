"""Language identification, language-model scores and neighbour search."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import jobs, language_model, languages, neighbours


def test_held_out_languages_are_recognised(spark, mid_dir):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    out = jobs.identify_languages(spark, mid_dir).collect()
    held = [r for r in out if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    right = [r["lang_pred"] == labels[r["doc_id"]] for r in held]
    assert sum(right) / len(right) > 0.98
    assert all(0 <= r["score"] <= 1 for r in out)
    assert sum(r["accepted"] for r in out) / len(out) > 0.99


def test_languages_of_odd_rows(spark):
    rows = [(i, f"the cat and dog number {i} the house", "en", 0) for i in range(30)]
    rows += [(50 + i, f"die katze und der hund nummer {i} das haus", "de", 0) for i in range(30)]
    odd = [(100, None, "en", 0), (101, "", "en", 0), (102, "123 ... $$", "en", 0),
           (103, "the dog and house " * 50_000, None, 0), (None, "der hund und das haus", None, 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found int")
    model = languages.train(docs)
    got = {r["doc_id"]: r["p"] for r in
           docs.select("doc_id", languages.predicted(model, docs).alias("p")).collect()}
    assert [got[i]["lang_pred"] for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "en", "de"]
    kept = languages.keep_known(docs)
    assert kept.columns == docs.columns and kept.count() == 62
    assert languages.keep_known(docs.limit(0)).count() == 0
    assert languages.keep_known(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 0


def test_texts_without_a_letter_have_no_language():
    model = languages.LanguageModel(["de"], np.zeros((languages.BUCKETS, 1), np.float32), np.zeros(1))
    for text in ("² ½", "12 ٣", "_ - $", "\u0301", "Ⅷ", "\n"):
        assert model.predict(text) == ("und", 0.0, False)
    assert model.predict("½ ñ")[0] == "de"


def test_copies_do_not_crowd_out_a_language(spark):
    """Few distinct texts in many copies are learned, each once."""
    german = ["der hund und die katze", "das haus und der garten", "ein baum steht im wald"]
    rows = [(t, "de") for t in german for _ in range(700)]
    rows += [(f"the cat and dog number {'x' * (i % 30)} {i} the house", "en") for i in range(900)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    drawn = Counter(r["lang"] for r in languages.draw(docs, 400).collect())
    assert drawn == {"de": 3, "en": 400}
    assert languages.train(docs).predict("die katze und der hund")[0] == "de"


def test_scores_of_the_corpus(spark, mid_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    words = {i: language_model.tokens((t or "").encode()) for i, t in texts.items()}
    counts = Counter(w for i in texts if not held[i] for w in words[i])
    n, v = sum(counts.values()), len(counts)
    out = jobs.score_corpus(spark, mid_dir).collect()
    assert len(out) == len(texts)
    for r in out:
        own = words[r["doc_id"]]
        assert r["held_out"] == held[r["doc_id"]] and r["train_tokens"] == n
        assert r["n_tokens"] == len(own) and r["n_known"] == sum(counts[w] > 0 for w in own)
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    unseen = [r for r in out if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_rare_words_are_joined(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    rows = [(1, "a a b c d"), (2, "A b e\n"), (3, None), (4, ""), (None, "a z"), (5, "a b"), (5, "a b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    model = language_model.train(docs.where("doc_id <= 4"))
    out = language_model.score(docs, model).collect()
    counts = Counter("a a b c d a b e".split() + [""] * 4)
    assert len(out) == len(rows)
    for r in out:
        text = next(t for i, t in rows if i == r["doc_id"])
        own = [*(text or "").lower().split(), ""]
        assert r["n_known"] == sum(w in counts for w in own)
        assert r["base_score"] == pytest.approx(
            sum(math.log10((counts[w] + 1) / (12 + 6 + 1)) for w in own))
        assert r["score"] < 0
    empty = language_model.train(docs.limit(0))
    assert language_model.score(docs, empty).count() == len(rows)


def test_each_different_word_is_looked_up_once():
    # Made up for the test, the byte that is no UTF-8 included.
    texts = [b" Foo  bar \tfoo", b"", b" \n", None, b"a\xffB\x0bc ", b"x\x1cy\x85z\x00 " + b"foo a " * 500]
    for some in (pa.array(texts, pa.binary()), pa.array([b"left out", *texts], pa.binary())[1:]):
        piece, = language_model.split_texts(some)
        distinct = piece.distinct.to_pylist()
        assert sorted(distinct) == sorted({w for t in texts for w in language_model.tokens(t)})
        assert piece.codes.tolist() == [language_model.code(w) for w in distinct]
        found = [[distinct[i] for i in own] for own in np.split(piece.ids, piece.starts[1:])]
        assert found == [language_model.tokens(t) for t in texts]


def test_word_probabilities_sum_to_one(spark):
    """Over all known words and one unknown per class, after any history."""
    docs = spark.createDataFrame([(i, "red fox sees a red dog") for i in range(20)], "doc_id long, text string")
    model = language_model.train(docs)
    sizes = 10 ** model.class_log
    rows = language_model.history(np.array([language_model.code(w) >> 8 for w in (b"red", b"fox", b"")]),
                                  len(model.weights) // language_model.HISTORY)
    p = language_model.class_probabilities(model.weights, rows)
    known = Counter()
    for r in model.counts.collect():
        known[r["class"]] += r["c"] + 1
    total = sum(p[:, k] * (known[k] + 1) / sizes[k] for k in range(language_model.CLASSES))
    assert total == pytest.approx(np.ones(3), rel=1e-5)


def test_every_document_teaches_how_much_features_count(spark):
    """Any single text is enough to move the weights from where they start."""
    for i in range(3):
        docs = spark.createDataFrame([(f"red fox {i} sees a red dog and " * 50,)], "text string")
        table = language_model.count_contexts(docs.select(F.col("text").cast("binary")), 64)
        even = language_model.feature_values(table)[:-1] / language_model.HISTORY
        learned = language_model.train_classes(docs, 64)[:-1]
        spans = [np.ptp(values, axis=1) for values in (learned, even)]
        assert not np.allclose(*spans, rtol=1e-3)


def test_context_counts_more_however_the_corpus_is_divided(spark, mid_dir):
    """What held-out texts gain from context stays the same with more partitions."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    held = docs.where(language_model.held_out()).collect()
    words = [language_model.tokens((r["text"] or "").encode()) for r in held]
    gains = []
    for partitions in (1, 64):
        model = language_model.train(docs.where(~language_model.held_out()).repartition(partitions))
        plain = model.weights * 0
        plain[-1] = model.weights[-1]
        gain = sum(language_model.class_score(model.weights, model.class_log, own)
                   - language_model.class_score(plain, model.class_log, own) for own in words)
        gains.append(gain / sum(map(len, words)))
    assert gains[0] > 0.1 and gains[1] == pytest.approx(gains[0], rel=1e-3), gains


def brute_nearest(vectors, query, k=10):
    ids = np.array(sorted(i for i in vectors if i != query))
    x = np.array([vectors[i] for i in ids], np.float64)
    d = np.sqrt(((x - np.array(vectors[query], np.float64)) ** 2).sum(1))
    order = np.lexsort((ids, d))[:k]
    return [(int(ids[i]), float(d[i])) for i in order]


def test_recall_against_all_vectors(spark, mid_dir):
    folder = mid_dir.replace("sf0.01", "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: r["embedding"] for r in rows}
    found = {}
    for r in jobs.search_embeddings(spark, folder).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    queries = [i for i in vectors if i % 100 == 0]
    assert set(found) == set(queries)
    hits = 0
    for q in queries:
        want = brute_nearest(vectors, q)
        got = [found[q][k] for k in sorted(found[q])]
        assert list(found[q]) and sorted(found[q]) == list(range(1, 11))
        hits += len({i for i, _ in want} & {i for i, _ in got})
        for i, score in got:
            d = np.linalg.norm(np.array(vectors[i], np.float64) - np.array(vectors[q], np.float64))
            assert score == pytest.approx(d, rel=1e-12)
    assert hits / (10 * len(queries)) >= 0.9


def made_up_vectors(spark, n, extra=()):
    """Random directions, in which no vector has clearly nearer neighbours."""
    x = np.random.default_rng(n).normal(size=(n, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = np.concatenate([x, *(np.float32(v)[None] for v in extra)])
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)})
    return x.astype(np.float64), spark.createDataFrame(table)


def check_all_found(x, out, queries, k=10):
    found = {}
    for r in out:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(found) == set(queries)
    for q in queries:
        d = ((x - x[q]) ** 2).sum(1)
        d[q] = np.inf
        assert [found[q][i] for i in range(1, k + 1)] == np.argsort(d, kind="stable")[:k].tolist()


@pytest.mark.parametrize("n", [5_000, 20_000, 60_000])
def test_no_neighbour_is_lost_as_the_table_grows(spark, monkeypatch, n):
    monkeypatch.setattr(neighbours, "SHARE_BYTES", 20_000)  # several shares of queries
    x, table = made_up_vectors(spark, n)
    out = neighbours.nearest(table, F.expr(f"vec_id % {n // 100} = 0")).collect()
    check_all_found(x, out, range(0, n, n // 100))


def test_one_huge_vector_leaves_the_others_neighbours(spark):
    x, table = made_up_vectors(spark, 1_000, extra=[np.full(64, 1e10)])
    check_all_found(x, neighbours.nearest(table, F.expr("vec_id % 50 = 0")).collect(), range(0, 1001, 50))


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(0, 30)] + [(30, [0.0, 1.0]), (31, [2.0, 0.0]), (32, [0.0, 0.0])]
    rows += [(33, None), (34, [1.0, None]), (35, [float("nan"), 1.0]), (36, [float("inf"), 1.0]),
             (37, [1.0, 2.0, 3.0]), (38, []), (None, [1.0, 0.0]), (31, [2.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    out = neighbours.nearest(table, F.col("vec_id").isin(0, 31, 32, 33, 35)).collect()
    got = {q: [(r["vec_id"], r["score"]) for r in sorted(out, key=lambda r: r["rank"]) if r["query_id"] == q]
           for q in (0, 31)}
    assert got[0] == [(i, 0.0) for i in range(1, 11)]
    assert got[31] == [(i, 1.0) for i in range(10)]
    assert {r["query_id"] for r in out} == {0, 31}
    few = neighbours.nearest(table.where("vec_id in (0, 30, 31)"), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in sorted(few, key=lambda r: r["rank"])] == [31, 30]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
