"""Removal of line runs that repeat across or within documents.

The lines of a document form a sequence of line names. Prefix doubling names
the 2, 4, 8, ... lines that start at each line, each from two names of half
the length, so positions with equal names continue alike, as neighbours in a
suffix array do. Any run of m lines is then named by the two blocks of 2^k
lines (2^k <= m) at its start and its end.

Two kinds of runs are compared: the shortest with ``min_words`` words that
starts at a line, and the shortest that ends at one. The first place of a run
stays, every later copy goes. Each line of a longer repeated passage lies in
such a run within the passage: one from the passage's start, or one that ends at
the line. So a passage goes as a whole, however long it is and however short its
last lines are. Doubling ends at ``min_words`` lines, as each line has a word.

Everything is built from Spark column functions. The only rows that meet by
content are counted with partial aggregates first, so a passage found in a
third of all documents is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm import tables

MIN_WORDS = 50


def suffix_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The shortest runs of whole lines with at least ``min_words`` words that
    start or end at each line, and their names; each run once.

    Columns: ``doc_id, doc_key, first_line, last_line, name``. Blank lines
    are passed over.
    """
    line_words = F.size(tables.words(F.col("line")))
    lines = (docs.select("doc_id", tables.row_key().alias("doc_key"),
                         F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "doc_key", "pos", F.xxhash64("line").alias("line"),
                     line_words.alias("n_words"))
             .where("n_words > 0")
             # Repeated rows are one document: each of its lines once.
             .repartition("doc_id", "doc_key")
             .dropDuplicates(["doc_id", "doc_key", "pos"]))
    in_doc = Window.partitionBy("doc_id", "doc_key")
    ended = F.sum("n_words").over(in_doc.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    named = lines.withColumn("ended", ended).withColumn("at", F.col("ended") - F.col("n_words"))
    order = in_doc.orderBy("at")
    levels = max(min_words - 1, 1).bit_length()
    named = named.withColumns({"head0": F.col("line"), "tail0": F.col("line")})
    for k in range(1, levels):
        half = 2 ** (k - 1)
        named = named.withColumns({
            f"head{k}": F.xxhash64(f"head{k - 1}", F.lead(f"head{k - 1}", half).over(order)),
            f"tail{k}": F.xxhash64(F.lag(f"tail{k - 1}", half).over(order), f"tail{k - 1}")})
    heads = F.array(*[f"head{k}" for k in range(levels)])
    tails = F.array(*[f"tail{k}" for k in range(levels)])
    # The lines that start within min_words words of this one's start, and
    # those that end within min_words words of its end.
    ahead = order.rangeBetween(0, min_words - 1)
    back = in_doc.orderBy("ended").rangeBetween(1 - min_words, 0)

    def block(run, first_line, last_line, first_heads, last_tails):
        return F.struct(first_line.alias("first_line"), last_line.alias("last_line"),
                        F.count("*").over(run).alias("m"), F.sum("n_words").over(run).alias("words"),
                        first_heads.alias("heads"), last_tails.alias("tails"))

    pos = F.col("pos")
    named = named.select(
        "doc_id", "doc_key", "n_words",
        block(ahead, pos, F.last("pos").over(ahead), heads, F.last(tails).over(ahead)).alias("ahead"),
        block(back, F.first("pos").over(back), pos, F.first(heads).over(back), tails).alias("back"))
    # A run that needs its last line is the shortest from its start already.
    runs = F.array(F.when(F.col("ahead.words") >= min_words, F.col("ahead")),
                   F.when(F.col("back.words") - F.col("n_words") >= min_words, F.col("back")))
    level = F.floor(F.log2("r.m")).cast("int")
    return (named.select("doc_id", "doc_key", F.explode(runs).alias("r")).where("r IS NOT NULL")
            .select("doc_id", "doc_key", "r.first_line", "r.last_line",
                    F.xxhash64("r.m", F.get("r.heads", level), F.get("r.tails", level)).alias("name")))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines that repeat an earlier place, by ``doc_id``,
    then line: ``doc_id, doc_key, runs`` with ``runs`` an ordered list of
    (``first_line``, ``last_line``), lines counted from 0."""
    blocks = tables.materialise(suffix_blocks(docs, min_words), "line-blocks")
    place = F.struct("doc_id", "doc_key", "first_line")
    firsts = (blocks.groupBy("name").agg(F.count("*").alias("n"), F.min(place).alias("first"))
              .where("n > 1").select("name", "first"))
    copies = blocks.join(firsts, "name").where(place != F.col("first"))
    in_doc = Window.partitionBy("doc_id", "doc_key").orderBy("first_line")
    before = F.max("last_line").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_line") > before + 1, F.lit(True)).cast("int")
    return (copies.withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(in_doc))
            .groupBy("doc_id", "doc_key", "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .groupBy("doc_id", "doc_key")
            .agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs")))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document without the line runs it repeats.

    Returns ``doc`` (the given columns, among them ``doc_id`` and ``text``),
    ``text`` (what is left), ``n_lines``, ``n_removed`` and ``runs``. Texts
    without a repeat are unchanged, null stays null, repeated rows are treated
    alike, and no rows give no rows.
    """
    runs = repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("run_id"), F.col("doc_key").alias("run_key"), "runs")
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                        tables.row_key().alias("key"))
    lines = F.split("doc.text", "\n")
    found = (keyed.join(runs, F.col("id").eqNullSafe(F.col("run_id"))
                        & (F.col("key") == F.col("run_key")), "left")
             .select("doc", "runs", lines.alias("lines")))
    # What stays lies between the runs: before the first, ..., after the last.
    start = lambda k: F.coalesce(F.get("runs", k - 1)["last_line"] + 1, F.lit(0))
    stop = lambda k: F.coalesce(F.get("runs", k)["first_line"], F.size("lines"))
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")),
                                 lambda k: F.slice("lines", start(k) + 1, stop(k) - start(k))))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    return found.select(
        "doc", F.when(F.col("runs").isNull(), F.col("doc.text"))
        .otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"), "runs")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated runs removed, in their own columns
    (``n_chars`` follows the text). Documents of which no word is left go."""
    cut = remove_repeats(docs)
    names = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    changed = [F.when(F.col("n_removed") > 0, names[c]).otherwise(F.col("doc")[c]).alias(c)
               if c in names else F.col("doc")[c].alias(c) for c in docs.columns]
    return (cut.where((F.col("n_removed") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
            .select(*changed))
