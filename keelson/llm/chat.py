"""Formatting of conversations for chat training.

The turns of a conversation are collected, sorted, and adjacent turns of one
role are merged into one block::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Texts may hold such control strings themselves: a backslash is put after every
``<`` that a ``|`` or backslash follows, and taken out when reading back. The
assistant's texts, and nothing else, are marked for the training loss.

Everything is built from Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _literal(token: str) -> str:
    return token.replace("|", "\\|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    ``segments`` is a list of (``text``, ``loss``) that in a row make up
    ``formatted``; ``loss`` marks the assistant's texts. Turns are ordered by
    ``turn``, those without one last; ties by role and text. Null roles and
    texts are empty. Repeated rows are turns of their own; rows without a
    ``conv_id`` form one conversation; other columns are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    role.alias("role"), text.alias("text"))
    collected = (turns.select("conv_id", turn.alias("t")).groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list("t")).alias("turns")))
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                       lambda i: ~F.get("turns", i)["role"].eqNullSafe(F.get("turns", i - 1)["role"]))
    started = collected.withColumn("starts", changes)
    blocks = F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start))
    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    said = lambda t: F.struct(escape(t["text"]).alias("text"),
                              (t["role"] == "assistant").alias("loss"))

    def block_segments(block: Column) -> Column:
        role = F.replace(escape(F.get(block, 0)["role"]), F.lit("\n"), F.lit(LINE))
        texts = F.transform(block, lambda t, i: F.when(i == 0, F.array(said(t)))
                            .otherwise(F.array(plain(F.lit(SEP)), said(t))))
        return F.concat(F.array(plain(F.concat(F.lit(START), role, F.lit("\n")))),
                        F.flatten(texts), F.array(plain(F.lit(END + "\n"))))

    return (started.withColumn("blocks", blocks)
            .withColumn("segments", F.flatten(F.transform("blocks", block_segments)))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns, as a list of (``role``, ``text``), of a formatted string."""
    parts = F.split(formatted, _literal(START))
    blocks = F.slice(parts, F.lit(2), F.size(parts) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2,
                           F.length(block) - F.length(role) - 2 - F.lit(len(END)))
        name = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        return F.transform(F.split(body, _literal(SEP)), lambda text: F.struct(
            name.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back into counts and checksums:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``, to compare two versions of a chat corpus."""
    out = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
