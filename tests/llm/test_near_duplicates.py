"""Near-duplicate groups against a comparison of all pairs."""

import random

from keelson.llm import jobs, near_duplicates
from keelson.llm.components import components


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute(texts):
    """Component of each document, by all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= 75 * (len(x) + len(y) - common):
                    lo, hi = sorted((find(a), find(b)))
                    parent[hi] = lo
    return {i: (len(sets[i]), find(i)) for i in sets}


def check(out, want):
    assert len(out) == len(want)
    for r in out:
        size, component = want[r["doc_id"]]
        assert (r["n_shingles"], r["component_id"]) == (size, component)
        assert r["kept"] == (r["doc_id"] == component)


def test_corpus_groups_match_all_pairs(spark, mid_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    want = brute(texts)
    assert len({c for _, c in want.values()}) < len(want)
    check(jobs.find_near_duplicates(spark, mid_dir).collect(), want)


def test_chains_hubs_and_odd_rows(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts, doc_id = {}, 0
    for _ in range(30):  # copies of one text, each with its own small change
        words = list(base)
        words[rng.randrange(120)] = f"new{doc_id}"
        texts[doc_id] = " ".join(words)
        doc_id += 1
    words = [f"v{i}" for i in range(120)]
    for i in range(12):  # a chain: neighbours are alike, its ends are not
        words[i * 10] = f"c{i}"
        texts[doc_id] = " ".join(words)
        doc_id += 1
    for text in (None, "", "  \n", "one two", "ONE two", "one two three", texts[0], texts[0]):
        texts[doc_id] = text
        doc_id += 1
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()],
                                 "doc_id long, text string, component_id long, bands string")
    check(near_duplicates.mark_duplicates(docs).collect(), brute(texts))
    stay = near_duplicates.keep_first(docs)
    want = {i for i, (_, c) in brute(texts).items() if c == i}
    assert stay.columns == docs.columns and {r["doc_id"] for r in stay.collect()} == want


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {(r["doc_id"], r["component_id"], r["kept"])
           for r in near_duplicates.mark_duplicates(docs).collect()}
    assert out == {(None, None, True), (1, 1, True), (2, 1, False), (3, 3, True)}
    assert sorted(str(r["doc_id"]) for r in near_duplicates.keep_first(docs).collect()) == ["1", "3", "None"]
    assert near_duplicates.mark_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50, 90)] + [(1, 200), (200, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 50 for i in range(50, 91)}, 1: 1, 7: 1, 200: 1}
