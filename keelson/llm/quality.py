"""Quality rules with a verdict per host.

Each document is measured by rules on its whole text. Failures of each softer
rule are then counted per host (the ``source`` column), and every host's rates
are shrunk towards the rate of all documents with a beta prior. The prior is as
strong as the hosts are alike: their rates are compared with the spread that
chance alone gives hosts of their sizes, so a host with one document is judged
almost wholly by the others.
A document falls if it fails a base rule, several softer ones, or one that its
host fails too often. A document that fails no rule stays, whatever its host.

Everything is built from Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import tables
from keelson.session import join_checked

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Softer rules, as SQL over the measured columns: each is true for a failure.
SOFT_RULES = {
    "symbols": "100 * n_symbols > 20 * word_chars",
    "lines": "100 * n_dup_lines > 30 * n_lines",
    "repeats": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
}
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e6  # documents that the prior counts for
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(hits: Column) -> Column:
    """Words covered by three-word windows that start at the sorted positions
    ``hits``: three for the last one, at most the gap for each other."""
    gaps = F.transform(F.sequence(F.lit(1), F.size(hits) - 1),
                       lambda k: F.least(F.lit(3), F.get(hits, k) - F.get(hits, k - 1)))
    covered = F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)
    return F.when(F.size(hits) == 0, 0).when(F.size(hits) == 1, 3).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each document's text in a struct column ``q``, and
    the given columns in a struct column ``doc``, whatever their names are.

    A null or blank text has no words: all its measures are zero.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    # Arrays that a later step reads by position are columns of their own, so
    # that they are computed once and not once per element.
    return (docs.select(F.struct("*").alias("doc"))
            .withColumn("w", tables.words(F.col("doc.text")))
            .withColumn("lines", lines)
            .withColumn("windows", F.when(F.size("w") >= 3, F.sort_array(F.transform(
                F.sequence(F.lit(0), F.size("w") - 3),
                lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1),
                                              F.get("w", i + 2)).alias("h"), i.alias("at")))))
                .otherwise(F.expr("array()")))
            .withColumn("hits", F.sort_array(F.transform(F.filter(
                F.col("windows"),
                lambda x, k: (x["h"].eqNullSafe(F.get("windows", k - 1)["h"])
                              | x["h"].eqNullSafe(F.get("windows", k + 1)["h"]))),
                lambda x: x["at"])))
            .select("doc", F.struct(
                F.size("w").cast("long").alias("n_words"),
                F.length(F.regexp_replace(text, tables.WHITE_SPACE, "")).cast("long")
                .alias("word_chars"),
                (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
                .alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                .alias("n_dup_lines"),
                _repeat_words(F.col("hits")).cast("long").alias("n_repeat_words"),
                F.size("lines").cast("long").alias("n_lines")).alias("q")))


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} OR "
                  f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def prior(n_hosts: int, n: float, squares: float, failed: float, spread: float) -> tuple[float, float]:
    """Mean of a rule's failure rate and the number of documents it counts for.

    ``n`` documents of ``n_hosts`` hosts failed ``failed`` times; ``squares`` sums
    the hosts' squared sizes and ``spread`` their squared failures over sizes.
    The share of the variance that lies between hosts, as in an analysis of
    variance, gives the weight; without any, hosts count as alike.
    """
    mean = failed / n if n else 0.0
    if n_hosts < 2 or n <= n_hosts:
        return mean, MOST_WEIGHT
    between = (spread - failed * mean) / (n_hosts - 1)
    within = (failed - spread) / (n - n_hosts)
    size = (n - squares / n) / (n_hosts - 1)
    total = between + (size - 1) * within
    share = (between - within) / total if total > 0 else 0.0
    return mean, min(max(1 / max(share, 1e-9) - 1, LEAST_WEIGHT), MOST_WEIGHT)


def host_rates(measured: DataFrame) -> DataFrame:
    """``host`` and, for each softer rule, the share of the host's documents that
    fail it, shrunk towards that of all hosts: f failures in n documents count
    as (f + mean * weight) / (n + weight). Documents without a host take no part.
    """
    hosts = tables.materialise(
        measured.where("host IS NOT NULL").groupBy("host").agg(
            F.count("*").alias("n"),
            *[F.sum(F.coalesce(F.expr(rule), F.lit(False)).cast("long")).alias(name)
              for name, rule in SOFT_RULES.items()]), "hosts")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"),
                     F.sum(F.col("n") * F.col("n")).alias("squares"),
                     *[F.sum(name).alias(name) for name in SOFT_RULES],
                     *[F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_spread")
                       for name in SOFT_RULES]).first()
    rates = []
    for name in SOFT_RULES:
        mean, weight = prior(sums["hosts"], float(sums["n"] or 0), float(sums["squares"] or 0),
                             float(sums[name] or 0), sums[f"{name}_spread"] or 0.0)
        rates.append(((F.col(name) + mean * weight) / (F.col("n") + weight)).alias(f"{name}_rate"))
    return hosts.select("host", *rates)


def judge(docs: DataFrame, max_host_rate: float = 0.5, text_kept: bool = True) -> DataFrame:
    """Measure ``docs`` (``doc_id, text, source`` and any others) and decide.

    Returns ``doc`` (the given columns), ``q`` (the measures), ``host_rate``
    (the highest of the host's rates, null without a host), ``base_failed`` and
    ``kept``. A document may fail one softer rule, but none that its host fails
    at a shrunk rate over ``max_host_rate``. Repeated rows are judged alike; no
    rows give no rows. Without ``text_kept`` the text is left out of ``doc``.
    """
    measured = measure(docs)
    if not text_kept:
        measured = measured.withColumn("doc", F.col("doc").dropFields("text"))
    measured = tables.materialise(measured, "quality")
    flat = measured.select("doc", "q", F.col("doc.source").alias("host"), "q.*")
    judged = join_checked(flat, host_rates(flat.drop("doc", "q")), "host", "left")
    fails = {name: F.coalesce(F.expr(rule), F.lit(False)) for name, rule in SOFT_RULES.items()}
    n_soft = sum((failed.cast("int") for failed in fails.values()), F.lit(0))
    common = [failed & (F.coalesce(f"{name}_rate", F.lit(0.0)) > max_host_rate)
              for name, failed in fails.items()]
    failed = base_failed()
    return judged.select(
        "doc", "q", F.greatest(*[f"{name}_rate" for name in SOFT_RULES]).alias("host_rate"),
        failed.alias("base_failed"),
        (~failed & (n_soft <= 1) & ~F.array_contains(F.array(*common), True)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs).where("kept").select("doc.*")
