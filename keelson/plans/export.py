"""Jobs that write messages back out as MessagePack files.

Messages are written with their original bytes, so nested maps, binary
values, 64-bit integers and NaN survive unchanged. Files are numbered by the
rank of their input file (or by position for rolling output), so reading the
written files in index order gives the messages in input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import fields as of
from keelson.operators.grouping import grouped_positions
from keelson.operators.indexing import dense_index, rank_paths
from keelson.plans import feed
from keelson.plans.draught import report_failures
from keelson.session import join_checked, join_shuffled, new_work_dir, write_once
from keelson.sinks.msgpack_files import write_message_files, write_rolling
from keelson.sources import messages as sm
from keelson.sources.files import read_message_files

EXPORT_CAP = 2000  # records per rolling export file


def ranked_messages(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """Decoded messages with ``part``, the rank of their file among all
    listed paths by code point."""
    parts = rank_paths(feed.listing(spark, data_dir).select("path"), name="part")
    return sm.decoded(sm.restrict_to_files(feed.frame(spark, data_dir), parts), fields)


def read_back(manifest: DataFrame, written: DataFrame) -> DataFrame:
    """Read written files back and match each value to the row it came from.

    ``written`` holds the rows that were written (``part, source_file, seq``);
    the k-th value of part p's file is the k-th written row of part p in
    ``(source_file, seq)`` order. Returns ``source_file, seq, out_raw`` plus
    ``name``, the file it was read from."""
    back = sm.valid_prefix(read_message_files(manifest.select("path")))
    files = manifest.select(F.col("path").alias("source_file"), "part", "name")
    got = join_checked(back.select("source_file", F.col("seq").alias("k"), "raw"),
                       files, "source_file").drop("source_file")
    expected = grouped_positions(written.select("part", "source_file", "seq"), "part",
                                 [F.col("source_file"), F.col("seq")], "k")
    return (join_shuffled(got, expected, ["part", "k"])
            .select("source_file", "seq", F.col("raw").alias("out_raw"), "name"))


def write_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draught-keyed maps written as one file per non-empty input partition
    (one per input file), named ``ais-<part>.msgpack``; returns the manifest."""
    out_dir = out_dir or new_work_dir(spark, "write-messages")
    kept = ranked_messages(spark, data_dir, fields=[]).where(of.with_draught())
    manifest = write_message_files(kept, out_dir, "ais-%s.msgpack", "part", ["seq"])
    return manifest.select(F.col("part").cast("int"), "name", "n_records")


def draught_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named files to their draught-keyed messages (with or without mmsi, no
    date added), written back as MessagePack, bytes unchanged. Returns every
    exported message with the bytes read back from the output."""
    out_dir = out_dir or new_work_dir(spark, "draught-export")
    kept = write_once(ranked_messages(spark, data_dir, fields=[]).where(of.with_draught())
                      .select("part", "source_file", "seq", "raw"))
    manifest = write_message_files(kept, out_dir, "draught-%s.msgpack", "part",
                                   ["source_file", "seq"])
    report_failures(feed.frame(spark, data_dir), f"{out_dir}/_quarantine", "export")
    return read_back(manifest, kept).select("source_file", "seq", "out_raw")


def draught_export_rolling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draught-keyed maps in input order as numbered files of at most 2,000
    records; one row per file with its first message."""
    out_dir = out_dir or new_work_dir(spark, "draught-rolling")
    kept = feed.messages(spark, data_dir, fields=[]).where(of.with_draught())
    ordered = dense_index(kept.select("source_file", "seq", "raw"), feed.input_order(), "pos")
    write_rolling(ordered, out_dir, "draught-%s.msgpack", "pos", EXPORT_CAP)
    file_no = F.floor(F.col("pos") / EXPORT_CAP).cast("int")
    first = F.min_by(F.struct("source_file", "seq"), F.col("pos"))
    return (ordered.groupBy(file_no.alias("file_no"))
            .agg(F.count(F.lit(1)).alias("n_records"), first.alias("f"))
            .select("file_no", "n_records", F.col("f.source_file").alias("first_source_file"),
                    F.col("f.seq").alias("first_seq")))


def copy_files(spark: SparkSession, data_dir: str, out_dir: str,
               pattern: str = "testout.%s.msgpack") -> tuple:
    """Copy every listed file's messages to ``pattern % rank``; returns the
    manifest and the rows written."""
    parts = rank_paths(feed.listing(spark, data_dir).select("path"), name="part")
    msgs = write_once(sm.valid_prefix(sm.restrict_to_files(feed.frame(spark, data_dir), parts))
                      .select("part", "source_file", "seq", "raw"))
    manifest = write_message_files(msgs, out_dir, pattern, "part", ["seq"])
    return manifest, msgs


def copy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read message files and write them back under a new name pattern,
    losslessly; each message with its bytes as read back from the copy."""
    out_dir = out_dir or new_work_dir(spark, "copy")
    manifest, written = copy_files(spark, data_dir, out_dir)
    return read_back(manifest, written).select("source_file", "seq", "out_raw")


def roundtrip_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every file, read the copy back and compare per input file: the
    messages in, the messages out, and whether their bytes are equal."""
    out_dir = out_dir or new_work_dir(spark, "roundtrip")
    manifest, written = copy_files(spark, data_dir, out_dir)
    back = read_back(manifest, written)
    pairs = (written.select("source_file", "seq", "raw")
             .join(back, ["source_file", "seq"], "full_outer"))
    per_file = pairs.groupBy(F.col("source_file").alias("path")).agg(
        F.count("raw").alias("n_in"), F.count("out_raw").alias("n_out"),
        F.bool_and(F.coalesce(F.col("raw") == F.col("out_raw"), F.lit(False))).alias("same"))
    return (feed.listing(spark, data_dir).select("path").join(per_file, "path", "left")
            .select("path", F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
                    F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
                    F.coalesce("same", F.lit(True)).alias("bytes_equal")))


def copy_message_files(paths: DataFrame, out_dir: str,
                       pattern: str = "testout.%s.msgpack") -> DataFrame:
    """Copy real MessagePack files (column ``path``) to ``pattern % rank``,
    rank being the path's position by code point; each copy holds the
    file's decodable messages, bytes unchanged. Returns the manifest."""
    ranked = rank_paths(paths.select("path").distinct(), name="part")
    frame = sm.valid_prefix(read_message_files(ranked.select("path")))
    parts = ranked.withColumnRenamed("path", "source_file")
    rows = join_checked(frame, parts, "source_file")
    return write_message_files(rows, out_dir, pattern, "part", ["seq"])
