"""Detection of licence notices by diagonal voting.

Every run of three words in a document is hashed and joined with the same
runs of the licence templates. A match at document word p and template word t
votes for the diagonal p - t: a place where the whole template would start.
A template found word for word has all its votes on one diagonal; with words
added or left out the votes lie on neighbouring diagonals, which are merged.
A merged span counts when enough of the template's runs were found in it, and
all runs of the words that tell its licence from others.

Everything is built from Spark column functions. The templates are a small
table fixed in this file, so their join is a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm import tables

GRAM = 3
NOT_A_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
# Short phrases count only where all their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Longer texts of public licences and notices, each with the words in it that
# tell the licence from others (none: the whole text does).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without "
            "restriction", ""),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain "
                 "a copy of the license at", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met", ""),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "the gnu general public license"),
]
# Wordings that name a licence: each word of them counts.
NAMES = {
    "mit": ["the mit license mit", "mit license copyright", "licensed under the mit",
            "spdx license identifier mit"],
    "apache-2": ["apache license 2 0", "apache license v2", "apache license v 2", "apache 2 0 license",
                 "spdx license identifier apache 2 0"],
    "bsd": ["bsd 2 clause", "bsd 3 clause", "a bsd style license", "under the bsd license"],
    "gpl-3": ["gnu general public license version 3", "gnu general public license v3",
              "gnu general public license v 3", "gnu gpl version 3", "gnu gpl v3",
              "gnu general public license as published by the free software foundation either version 3",
              "gnu general public license as published by the free software foundation version 3",
              "spdx license identifier gpl 3 0"],
    "gpl-2": ["gnu general public license version 2", "gnu general public license v2",
              "gnu general public license v 2", "gnu gpl version 2", "gnu gpl v2",
              "gnu general public license as published by the free software foundation either version 2",
              "gnu general public license as published by the free software foundation version 2",
              "spdx license identifier gpl 2 0"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license",
             "spdx license identifier lgpl"],
    "agpl": ["gnu affero general public license", "spdx license identifier agpl"],
    "mpl-2": ["mozilla public license version 2", "mozilla public license v 2",
              "mozilla public license v2", "mozilla public license 2 0", "spdx license identifier mpl 2 0"],
    "cc0": ["cc0 1 0 universal", "spdx license identifier cc0",
            "waived all copyright and related or neighboring rights"],
    # What follows tells these two from the licences with further conditions.
    "cc-by": [f"{name} {end}" for end in ("1", "2", "3", "4", "license")
              for name in ("creative commons attribution", "cc by", "creativecommons org licenses by")],
    "cc-by-nc": [f"{name} {end}" for end in ("1", "2", "3", "4", "license")
                 for name in ("creative commons attribution noncommercial",
                              "creative commons attribution non commercial",
                              "creativecommons org licenses by nc")],
    "cc-by-sa": ["creative commons attribution sharealike", "creative commons attribution share alike",
                 "cc by sa", "creativecommons org licenses by sa"],
    "cc-by-nd": ["creative commons attribution noderivatives", "creative commons attribution noderivs",
                 "creative commons attribution no derivative", "cc by nd",
                 "creativecommons org licenses by nd"],
    "cc-by-nc-sa": ["creative commons attribution noncommercial sharealike",
                    "creative commons attribution noncommercial share alike",
                    "creative commons attribution non commercial share alike",
                    "cc by nc sa", "creativecommons org licenses by nc sa"],
    "cc-by-nc-nd": ["creative commons attribution noncommercial noderivatives",
                    "creative commons attribution noncommercial noderivs",
                    "creative commons attribution noncommercial no derivative",
                    "creative commons attribution non commercial no derivative",
                    "cc by nc nd", "creativecommons org licenses by nc nd"],
}


def template_grams(spark) -> DataFrame:
    """``template, label, exact, n_grams, n_telling, t, gram, telling``: each run
    of three words of each template, and whether it must be found; at most a few
    hundred rows."""
    texts = ([(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
             + [(label, name, name, False) for label, names in NAMES.items() for name in names]
             + [(*template, False) for template in TEMPLATES])
    rows = []
    for i, (label, text, telling, exact) in enumerate(texts):
        first = len(text[:text.index(telling)].split())
        n_telling = max(len(telling.split()) - GRAM + 1, 0)
        rows.append((i, label, exact, text, first, n_telling))
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, text string, "
                                        "first int, n_telling int")
    return (table.withColumn("w", F.split("text", " "))
            .select("template", "label", "exact", (F.size("w") - GRAM + 1).alias("n_grams"),
                    "n_telling", "first", F.posexplode(_grams()).alias("t", "gram"))
            .withColumn("telling", (F.col("t") >= F.col("first"))
                        & (F.col("t") < F.col("first") + F.col("n_telling"))).drop("first"))


def _grams():
    """Hashes of all runs of three words of the array column ``w``."""
    return F.when(F.size("w") >= GRAM, F.transform(
        F.sequence(F.lit(0), F.size("w") - GRAM),
        lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(GRAM)])))


def doc_words(docs: DataFrame) -> DataFrame:
    """``doc_id, doc_key, w``: words are runs of a-z, 0-9 and all characters
    beyond ASCII, after A-Z became lower case; null text has none."""
    text = tables.lower_ascii(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", tables.row_key().alias("doc_key"),
                       F.array_remove(F.split(text, NOT_A_WORD), "").alias("w"))


def find_spans(docs: DataFrame, min_coverage: float = 0.6, max_gap: int = 3) -> DataFrame:
    """The verified template spans of every document: ``doc_id, doc_key,
    label, exact, first_word, last_word`` (first and last start of a run plus
    its length), ``coverage``.

    Diagonals up to ``max_gap`` apart are merged. A phrase needs all its runs
    on one diagonal, a template ``min_coverage`` of its runs and all telling ones.
    """
    votes = (doc_words(docs).select("doc_id", "doc_key", F.posexplode(_grams()).alias("p", "gram"))
             .join(F.broadcast(template_grams(docs.sparkSession)), "gram")
             .select("doc_id", "doc_key", "template", "label", "exact", "n_grams", "n_telling",
                     "telling", "p", "t")
             .distinct()  # a repeated row votes once
             .withColumn("diagonal", F.col("p") - F.col("t")))
    owner = ["doc_id", "doc_key", "template", "label", "exact", "n_grams", "n_telling"]
    lines = votes.groupBy(*owner, "diagonal").agg(
        F.collect_set("t").alias("ts"), F.collect_set(F.when(F.col("telling"), F.col("t"))).alias("told"),
        F.min("p").alias("first_word"),
        (F.max("p") + GRAM - 1).alias("last_word"))
    along = Window.partitionBy(*owner).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    opens = F.col("exact") | F.coalesce(apart > max_gap, F.lit(True))
    spans = (lines.withColumn("opens", opens.cast("int"))
             .withColumn("span", F.sum("opens").over(along))
             .groupBy(*owner, "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ts")))).alias("n_found"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("told")))).alias("n_told"),
                  F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")))
    coverage = F.col("n_found") / F.col("n_grams")
    return (spans.withColumn("coverage", coverage)
            .where((coverage >= min_coverage) & (F.col("n_told") == F.col("n_telling")))
            .select("doc_id", "doc_key", "label", "exact", "first_word", "last_word", "coverage"))


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.

    ``n_base`` counts the places of the exact phrases, ``first_word`` and
    ``last_word`` are the first and last such place (null without one).
    ``score`` is the best coverage found, 0 without a notice. Null and empty
    texts have no words; repeated rows get equal results.
    """
    spans = find_spans(docs)
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(
        F.when(condition, F.col("label")))), ",")
    base = F.col("exact")
    found = spans.groupBy(F.col("doc_id").alias("id"), F.col("doc_key").alias("key")).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.lit(True)).alias("labels"),
        F.max("coverage").alias("score"))
    counts = doc_words(docs).select("doc_id", "doc_key", F.size("w").cast("long").alias("n_words"))
    return (counts.join(found, F.col("doc_id").eqNullSafe(F.col("id"))
                        & (F.col("doc_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
