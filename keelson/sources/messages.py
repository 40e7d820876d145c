"""The message frame: one row per encoded value of a message file.

A feed is held as a table of ``(source_file, seq, raw)`` rows, where a
file's content is its rows' ``raw`` concatenated in ``seq`` order (the
``files`` module produces the same frame from real MessagePack files).

Decoding reads each file from the start. A file's messages are the values
before its first row that is not exactly one complete, valid value; that row
and every later row of the file yield nothing. The cut is found with a
partial aggregate (first bad ``seq`` per file), which is tiny, and applied
with a size-checked broadcast join, so the large side is never shuffled.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.functions import msgpack as mp
from keelson.operators.indexing import running_total
from keelson.session import join_checked, keep, spread

FRAME_COLUMNS = ("source_file", "seq", "raw")


def load_frame(spark: SparkSession, path: str) -> DataFrame:
    """Read a message table (Parquet) holding ``source_file, seq, raw``.

    Decoding is Python work, so a table that arrives in fewer partitions
    than there are cores is spread round-robin first."""
    return spread(spark.read.parquet(path).select(*FRAME_COLUMNS))


def restrict_to_files(frame: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose ``source_file`` is a ``path`` of ``files``.

    Extra columns of ``files`` (such as ``mtime`` or ``file_idx``) are carried
    onto the rows. The file list is broadcast when a count shows it small. The
    range of its paths is a filter of literals, so the scan skips row groups of
    a table laid out by file.
    """
    first, last = files.agg(F.min("path"), F.max("path")).first()
    frame = frame.where(F.col("source_file").between(F.lit(first), F.lit(last)))
    files = files.withColumnRenamed("path", "source_file")
    return join_checked(frame, files, "source_file", "inner")


def bad_rows(frame: DataFrame) -> DataFrame:
    """Per file, the first row that is not exactly one complete valid value:
    ``source_file, bad_seq, bad_status``. Computed once per frame object."""
    known = getattr(frame, "_keelson_bad", None)
    if known is not None:
        return known
    # A frame read from real files has its undecodable rows marked already.
    suspects = frame.where(~F.col("valid")) if "valid" in frame.columns else frame
    status = fm.bad_values(suspects).withColumnRenamed("status", "st")
    frame._keelson_bad = keep(status
                .groupBy("source_file")
                .agg(F.min_by(F.struct("seq", "st"), F.col("seq")).alias("b"))
                .select("source_file", F.col("b.seq").alias("bad_seq"),
                        F.col("b.st").alias("bad_status")))
    return frame._keelson_bad


def valid_prefix(frame: DataFrame) -> DataFrame:
    """Rows of each file before its first undecodable row. A frame read from
    real files was already cut by the reader (column ``valid``)."""
    if "valid" in frame.columns:
        return frame.where(F.col("valid")).drop("valid")
    cut = bad_rows(frame)
    joined = join_checked(frame, cut, "source_file", "left")
    return (joined.where(F.col("bad_seq").isNull() | (F.col("seq") < F.col("bad_seq")))
            .drop("bad_seq", "bad_status"))


def decoded(frame: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """The messages of a frame with their decoded struct ``m``.

    Only rows of each file's valid prefix are kept; ``fields`` names the keys
    whose values are needed (None for all)."""
    return fm.decode_frame(valid_prefix(frame), fields)


def messages(spark: SparkSession, table_path: str,
             fields: Iterable[str] | None = None) -> DataFrame:
    """Decoded messages of every file of a message table."""
    return decoded(load_frame(spark, table_path), fields)


# ----------------------------------------------------------------- readers

def read_strict(frame: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode every row; the job fails, naming the file and seq, when a row is
    not exactly one complete valid value."""
    out = fm.decode_frame(frame, fields)
    bad = F.col("m.status") != mp.OK
    check = F.when(bad, F.raise_error(F.concat(
        F.lit("undecodable MessagePack value ("), F.col("m.status"), F.lit(") in file "),
        F.col("source_file"), F.lit(" at seq "), F.col("seq").cast("string"))))
    # As a filter it runs whichever columns are read later.
    return out.where(check.isNull())


def read_tolerant(frame: DataFrame) -> DataFrame:
    """Decode every file, keeping the values before a failure and one error
    row per failed file at the failing row's seq.

    Columns: ``source_file, seq, offset, value_type, is_error, error``;
    ``offset`` is the byte offset within the file's content, a running total
    of row lengths within each file that never holds a file in one task.
    """
    cut = bad_rows(frame)
    joined = join_checked(frame, cut, "source_file", "left")
    kept = joined.where(F.col("bad_seq").isNull() | (F.col("seq") <= F.col("bad_seq")))
    # The payload is left behind before rows are put in order.
    narrow = fm.decode_frame(kept, fields=[]).select(
        "source_file", "seq", "bad_seq", "bad_status", "m.value_type", F.length("raw").alias("_len"))
    is_error = F.coalesce(F.col("seq") == F.col("bad_seq"), F.lit(False))
    return running_total(narrow, "source_file", ["seq"], "_len", "offset").select(
        "source_file", "seq", "offset",
        F.when(~is_error, F.col("value_type")).alias("value_type"),
        is_error.alias("is_error"),
        F.when(is_error, F.concat(F.col("bad_status"), F.lit(" MessagePack value at byte "),
                                  F.col("offset").cast("string"))).alias("error"))


def error_report(frame: DataFrame) -> DataFrame:
    """One row per file whose content does not decode to the end:
    ``source_file, failed_seq, offset, n_decoded, kind``.

    ``kind`` is ``invalid`` when the failing row starts with, or holds, bytes
    that begin no value, and ``truncated`` when the content ends inside a
    value. Offsets and counts come from aggregates over the rows before the
    failure, so no file is held in one task."""
    cut = bad_rows(frame)
    before = (join_checked(frame, cut, "source_file", "inner")
              .where(F.col("seq") < F.col("bad_seq"))
              .groupBy("source_file")
              .agg(F.count("*").alias("n_decoded"),
                   F.sum(F.length("raw").cast("long")).alias("offset")))
    return (cut.join(before, "source_file", "left")
            .select("source_file", F.col("bad_seq").alias("failed_seq"),
                    F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
                    F.coalesce("n_decoded", F.lit(0)).cast("long").alias("n_decoded"),
                    F.when(F.col("bad_status") == mp.TRUNCATED, F.lit("truncated"))
                    .otherwise(F.lit("invalid")).alias("kind")))


def quarantine(frame: DataFrame) -> DataFrame:
    """The undecoded remainder of failed files: every row from the first bad
    row on, kept apart for inspection."""
    cut = bad_rows(frame)
    return (join_checked(frame, cut, "source_file", "inner")
            .where(F.col("seq") >= F.col("bad_seq"))
            .select("source_file", "seq", "raw", "bad_seq", "bad_status"))
