"""Quality rules, repeated line runs and licence notices, against plain loops."""

import re
from collections import Counter

from keelson.llm import jobs, licenses, line_runs, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i}" for i in range(80))


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_loop(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    out = jobs.judge_quality(spark, small_dir).collect()
    assert len(out) == len(texts)
    for r in out:
        want = measures(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.MEASURES) == want
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_odd_rows_and_hosts(spark):
    # Made-up texts: blank, repetitive, full of symbols, with a rare white space.
    noisy = " ".join(f"word{i}&&&" for i in range(80))
    texts = [(1, None, "good"), (2, "", None), (3, "a b a b a b c", "good"), (4, PROSE, "good"),
             (5, PROSE, None), (6, noisy, "good"), (7, "x\x0by\x0cz q\n\nx\n x", "good"),
             (None, PROSE, "good"), (8, PROSE, "bad")]
    texts += [(100 + i, noisy, "bad") for i in range(40)] + [(200 + i, PROSE + str(i), "good")
                                                            for i in range(40)]
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts],
                                 "doc_id long, text string, source string, n_words int, kept int")
    judged = {r["doc"]["doc_id"]: r for r in quality.judge(docs).collect()}
    for doc_id, text, _ in texts:
        assert tuple(judged[doc_id]["q"][c] for c in quality.MEASURES) == measures(text)
    # One softer failure passes at a good host, not at a bad one; clean texts pass anywhere.
    assert judged[6]["kept"] and not judged[100]["kept"]
    assert judged[4]["kept"] and judged[5]["kept"] and judged[8]["kept"] and judged[None]["kept"]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 45
    assert quality.keep_good(docs.limit(0)).count() == 0


def soft_failures(text):
    n_words, chars, symbols, dup_lines, repeats = measures(text)
    n_lines = len([x for x in (text or "").split("\n") if WORD.search(x)])
    return {"symbols": 5 * symbols > chars, "lines": 100 * dup_lines > 30 * n_lines,
            "repeats": 100 * repeats > 30 * n_words, "word_length": not 2 * n_words <= chars <= 20 * n_words}


def plain_verdicts(docs, most=0.5):
    """``docs``: (text, host). Rates per host and rule, then each verdict."""
    rates = {}
    hosts = {host: [soft_failures(t) for t, h in docs if h == host] for _, host in docs if host is not None}
    n = sum(map(len, hosts.values()))
    for rule in quality.SOFT_RULES:
        failed = {host: sum(f[rule] for f in found) for host, found in hosts.items()}
        mean, weight = sum(failed.values()) / n, quality.MOST_WEIGHT
        if n > len(hosts) > 1:
            between = sum(len(hosts[h]) * (failed[h] / len(hosts[h]) - mean) ** 2 for h in hosts) / (len(hosts) - 1)
            within = sum(failed[h] * (1 - failed[h] / len(hosts[h])) for h in hosts) / (n - len(hosts))
            size = (n - sum(len(x) ** 2 for x in hosts.values()) / n) / (len(hosts) - 1)
            total = between + (size - 1) * within
            share = (between - within) / total if total > 0 else 0
            weight = min(max(1 / max(share, 1e-9) - 1, quality.LEAST_WEIGHT), quality.MOST_WEIGHT)
        for host in hosts:
            rates[host, rule] = (failed[host] + mean * weight) / (len(hosts[host]) + weight)
    kept = []
    for text, host in docs:
        n_words, *_, repeats = measures(text)
        fails = [rule for rule, bad in soft_failures(text).items() if bad]
        kept.append(n_words >= 50 and 2 * repeats <= n_words and len(fails) <= 1
                    and all(rates.get((host, rule), 0) <= most for rule in fails))
    return kept


def test_verdicts_match_a_plain_loop(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    want = plain_verdicts([(r["text"], r["source"]) for r in docs])
    found = {r["doc_id"]: r["kept"] for r in jobs.judge_quality(spark, small_dir).collect()}
    assert found == {r["doc_id"]: kept for r, kept in zip(docs, want)} and 0 < sum(want) < len(want)


def test_hosts_with_one_document_are_judged_by_the_others(spark):
    noisy = " ".join(f"word{i}&&&" for i in range(80))  # made up: fails one softer rule
    rows = [(i, noisy if i % 10 == 0 else PROSE, f"host{i}") for i in range(200)]
    rows += [(1000 + i, noisy, "bad") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lone = quality.judge(docs.where("doc_id < 1000"))
    assert lone.where("NOT kept").count() == 0
    assert lone.agg({"host_rate": "max"}).first()[0] < 0.11
    mixed = {r["doc_id"] for r in quality.judge(docs).where("NOT kept").select("doc.doc_id").collect()}
    assert mixed >= set(range(1000, 1030))


def test_later_copies_of_long_runs_go(spark):
    passage = [" ".join(f"p{k}x{i}" for i in range(20)) for k in range(4)]
    texts = [(1, "\n".join(["first", *passage, "end one"])),
             (2, "\n".join(["second", *passage[:2], "", *passage[2:], "end two"])),
             (3, "\n".join(passage[:2])),                # 40 words only
             (4, "\n".join(["short line", "short line"])),
             (5, "\n".join(["same"] * 200)),             # repeats itself
             (6, None), (7, ""), (8, "\n".join(passage)), (None, "nobody")]
    docs = spark.createDataFrame([(*t, "en", "s", 9) for t in texts],
                                 "doc_id long, text string, lang string, runs string, n_chars long")
    out = {r["doc"]["doc_id"]: r for r in line_runs.remove_repeats(docs).collect()}
    assert out[1]["text"] == texts[0][1] and out[1]["n_removed"] == 0
    assert out[2]["text"] == "second\nend two" and out[2]["n_removed"] == 5
    assert out[3]["text"] == texts[2][1] and out[4]["text"] == texts[3][1]
    assert out[5]["text"] == "same"
    assert out[6]["text"] is None and out[7]["text"] == "" and out[8]["text"] == ""
    left = {r["doc_id"]: r for r in line_runs.drop_repeats(docs).collect()}
    assert 8 not in left and left[2]["n_chars"] == len("second\nend two") and left[1]["n_chars"] == 9
    assert line_runs.drop_repeats(docs).columns == docs.columns
    assert line_runs.remove_repeats(docs.limit(0)).count() == 0


def test_a_repeated_passage_goes_to_its_last_line(spark):
    # Made-up lines of 60, 10, 10 and 10 words, and of 10, 45 and 10.
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    tail = [line("a", 60), line("b", 10), line("c", 10), line("d", 10)]
    middle = [line("e", 10), line("f", 45), line("g", 10)]
    texts = [(1, "\n".join([*tail, "x", *middle, "y"])), (2, "\n".join(["new", *tail, "end"])),
             (3, "\n".join(["more", *middle, "last"])), (4, "\n".join([*tail[1:], "short"]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    out = {r["doc"]["doc_id"]: r["text"] for r in line_runs.remove_repeats(docs).collect()}
    assert out == {1: texts[0][1], 2: "new\nend", 3: "more\nlast", 4: texts[3][1]}


def brute_removed(texts, min_words):
    """Line numbers that go per document: every start is compared with all
    earlier places that begin alike, as far as both go on alike."""
    places, gone, docs = {}, {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = [(i, x, len(WORD.findall(x))) for i, x in enumerate((text or "").split("\n"))
                 if WORD.search(x)]
        docs[doc_id], gone[doc_id] = lines, set()
        for a in range(len(lines)):
            n = b = 0
            while n < min_words and a + b < len(lines):
                n += lines[a + b][2]
                b += 1
            if n < min_words:
                continue
            earlier = places.setdefault(tuple(x for _, x, _ in lines[a:a + b]), [])
            for other, p in earlier:
                k = b
                while (a + k < len(lines) and p + k < len(docs[other])
                       and lines[a + k][1] == docs[other][p + k][1]):
                    k += 1
                gone[doc_id].update(range(lines[a][0], lines[a + k - 1][0] + 1))
            earlier.append((doc_id, a))
    return gone


def test_corpus_runs_match_a_plain_loop(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for min_words in (7, 50):
        want = brute_removed(texts, min_words)
        assert any(want.values())
        for r in line_runs.remove_repeats(docs, min_words).collect():
            gone = want[r["doc"]["doc_id"]]
            assert r["n_removed"] == len(gone)
            if gone:
                assert r["text"] == "\n".join(x for i, x in enumerate(r["doc"]["text"].split("\n"))
                                              if i not in gone)


def notices(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


def test_corpus_notices_match_a_plain_loop(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    out = jobs.scan_licenses(spark, mid_dir).collect()
    assert len(out) == len(texts) and any(r["n_base"] for r in out)
    for r in out:
        assert tuple(r)[1:6] == notices(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_changed_notices_and_odd_rows(spark):
    # Made-up documents around public licence wordings.
    grant = licenses.TEMPLATES[0][1]
    changed = grant.replace("free of charge", "free of any charge").replace("deal in", "work in")
    texts = [(1, f"Copyright. {grant.upper()}"), (2, f"x y {changed} z"), (3, " ".join(grant.split()[:8])),
             (4, None), (5, ""), (6, "CC-BY-NC, cc by nc; CC BY NC"), (7, "Apache License, Version 2.0"),
             (7, "Apache License, Version 2.0"), (None, "Under the MIT License"), (9, "one two"),
             (10, "GNU General Public License, version 3")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, labels int")
    out = licenses.scan(docs).collect()
    assert len(out) == len(texts)
    by_id = {r["doc_id"]: r for r in out}
    assert by_id[1]["labels"] == "mit" and by_id[1]["score"] == 1.0
    assert by_id[2]["labels"] == "mit" and 0.6 <= by_id[2]["score"] < 1
    assert by_id[3]["labels"] == "" and by_id[10]["labels"] == "gpl-3"
    for doc_id, text in texts:
        assert tuple(by_id[doc_id])[1:6] == notices(text)
    assert licenses.scan(docs.limit(0)).count() == 0


def test_published_notices(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of "
           "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
           "or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons {} License."
    texts = [
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
                  "copy of the MPL was not distributed with this file, You can obtain one at "
                  "http://mozilla.org/MPL/2.0/."),
        ("cc-by", cc.format("Attribution 4.0 International")),
        ("cc-by-sa", cc.format("Attribution-ShareAlike 4.0 International")),
        ("cc-by-sa", cc.format("Attribution-Share Alike 3.0 Unported")),
        ("cc-by-nc", cc.format("Attribution-NonCommercial 4.0 International")),
        ("cc-by-nd", cc.format("Attribution-NoDerivatives 4.0 International")),
        ("cc-by-nc-sa", cc.format("Attribution-NonCommercial-ShareAlike 4.0 International")),
        ("cc-by-nc-nd", cc.format("Attribution-NonCommercial-NoDerivs 3.0 Unported")),
        ("gpl,gpl-3", gnu.format("General Public License", 3)),
        ("gpl,gpl-2", gnu.format("General Public License", 2)),
        ("lgpl", gnu.format("Lesser General Public License", 3)),
        ("agpl", gnu.format("Affero General Public License", 3)),
        ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                     "file except in compliance with the License."),
        ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the "
                "LICENSE file."),
        ("mit", "The MIT License (MIT)"),
        ("cc0", "To the extent possible under law, the author has waived all copyright and related or "
                "neighboring rights to this work."),
        ("", "The Mozilla project has a public license. Creative Commons has attribution rules."),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [label for label, _ in texts]
