"""Jobs that read, list, count and index message files.

Every function takes a Spark session and the folder holding the feed's
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators import fields as of
from keelson.operators.indexing import dense_index, rank_paths
from keelson.operators.ordering import newest, top_n
from keelson.plans import cursor as cur
from keelson.plans import feed
from keelson.session import join_checked, keep
from keelson.sources import messages as sm

CHUNK_SIZE = 1000  # messages per read chunk


def clean_files(listing: DataFrame, frame: DataFrame) -> DataFrame:
    """Listed files in which every row holds exactly one complete valid value."""
    bad = sm.bad_rows(frame).select(F.col("source_file").alias("path"))
    return join_checked(listing, bad, "path", "left_anti")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decode of the completely decodable files, one row per message
    in file order with its type and keys. The strict reader fails the job,
    naming the file, on any undecodable value."""
    frame = feed.frame(spark, data_dir)
    files = rank_paths(clean_files(feed.listing(spark, data_dir), frame).select("path"))
    rows = sm.read_strict(sm.restrict_to_files(frame, files), fields=[])
    return rows.select("source_file", "seq", "file_idx",
                       F.col("m.value_type").alias("value_type"), F.col("m.keys").alias("keys"))


def read_messages_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file decoded up to its first failure, plus one error row per
    failed file."""
    return sm.read_tolerant(feed.frame(spark, data_dir)).select(
        "source_file", "seq", "offset", "value_type", "is_error", "error")


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file with its mtime and its rank in path order."""
    return rank_paths(feed.listing(spark, data_dir)).select("path", "mtime", "file_idx")


def read_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an explicit file list in the list's own order: here the listing
    ordered by mtime, newest first (ties by path)."""
    named = dense_index(feed.listing(spark, data_dir).select("path", "mtime"),
                        [F.col("mtime").desc(), F.col("path").asc()], "file_idx")
    return read_list(feed.frame(spark, data_dir), named.select("path", "file_idx"))


def read_list(frame: DataFrame, named: DataFrame) -> DataFrame:
    """Messages of the files in ``named`` (``path, file_idx``), with ``pos``,
    the position in input order: list position, then seq."""
    rows = sm.decoded(sm.restrict_to_files(frame, named), fields=[])
    out = dense_index(rows.select("file_idx", "source_file", "seq"),
                      [F.col("file_idx"), F.col("seq")], "pos")
    return out.select(F.col("file_idx").cast("int"), "source_file", "seq", "pos")


def read_messages_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file read in chunks of 1,000 messages: one row per chunk with its
    count and first and last seq."""
    msgs = feed.messages(spark, data_dir, fields=[])
    chunk = F.floor(F.col("seq") / CHUNK_SIZE).cast("int")
    return (msgs.groupBy("source_file", chunk.alias("chunk"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages the whole file set holds, and how many are maps."""
    msgs = feed.messages(spark, data_dir, fields=[])
    return msgs.agg(F.count(F.lit(1)).alias("n_messages"),
                    F.count(F.when(of.is_map(), 1)).alias("n_maps"))


def file_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: messages, maps, and whether it decodes completely."""
    frame = feed.frame(spark, data_dir)
    counts = (sm.decoded(frame, fields=[])
              .groupBy(F.col("source_file").alias("path"))
              .agg(F.count(F.lit(1)).alias("n_messages"),
                   F.count(F.when(of.is_map(), 1)).alias("n_maps")))
    bad = sm.bad_rows(frame).select(F.col("source_file").alias("path"), F.lit(True).alias("_bad"))
    listing = feed.listing(spark, data_dir).select("path")
    return (listing.join(counts, "path", "left").join(bad, "path", "left")
            .select("path", F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
                    F.coalesce("n_maps", F.lit(0)).cast("long").alias("n_maps"),
                    F.col("_bad").isNull().alias("complete")))


def decode_error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine report: where each failing file stops decoding. The failed
    files' undecoded remainder is written apart (``out_dir/remainder``) for
    inspection; the report itself is returned."""
    from keelson.session import new_work_dir
    frame = feed.frame(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    sm.quarantine(frame).write.mode("overwrite").parquet(f"{out_dir}/remainder")
    return sm.error_report(frame)


def take_first(spark: SparkSession, data_dir: str, n: int = 20, first_files: int = 4) -> DataFrame:
    """Preview: the first ``n`` messages in input order. Only the first few files
    are decoded, and more of them as long as they hold too few messages."""
    frame = feed.frame(spark, data_dir)
    names = keep(frame.select(F.col("source_file").alias("path")).distinct())
    while True:
        files = top_n(names, [F.col("path")], first_files)
        head = keep(top_n(sm.decoded(sm.restrict_to_files(frame, files), fields=[]).select(
            "source_file", "seq", F.col("m.value_type").alias("value_type")), feed.input_order(), n))
        if head._keelson_rows >= n or first_files >= names._keelson_rows:
            break
        first_files *= 8
    w = Window.orderBy("source_file", "seq")
    return head.select((F.row_number().over(w) - 1).cast("int").alias("pos"),
                       "source_file", "seq", "value_type")


def zip_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its dense 0-based index in input order."""
    msgs = feed.messages(spark, data_dir, fields=[]).select("source_file", "seq")
    return dense_index(msgs, feed.input_order(), "idx")


def collect_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's partition as one list-valued row: the seqs it holds."""
    parts = rank_paths(feed.listing(spark, data_dir).select("path"), name="part")
    msgs = sm.decoded(sm.restrict_to_files(feed.frame(spark, data_dir), parts), fields=[])
    return (msgs.groupBy("part", "source_file")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.sort_array(F.collect_list("seq")).alias("seqs")))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and non-empty partition counts after listing, reading and draught
    filtering (one partition per file)."""
    listing = feed.listing(spark, data_dir)
    msgs = feed.messages(spark, data_dir, fields=[])
    per_file = msgs.groupBy("source_file").agg(
        F.count(F.when(of.with_draught(), 1)).alias("n_draught"))
    listed = listing.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("listed").alias("stage"), F.col("n").alias("n_files"),
        F.col("n").alias("n_partitions"))
    later = per_file.agg(F.count(F.lit(1)).alias("nr"),
                         F.count(F.when(F.col("n_draught") > 0, 1)).alias("nf"))
    stages = later.select(F.inline(F.array(
        F.struct(F.lit("read").alias("stage"), F.col("nr").alias("n_files"),
                 F.col("nr").alias("n_partitions")),
        F.struct(F.lit("filtered").alias("stage"), F.col("nf").alias("n_files"),
                 F.col("nf").alias("n_partitions")))))
    return listed.unionByName(stages)


def format_path(spark: SparkSession, data_dir: str, out: str = "out",
                pattern: str = "ais-%s.msgpack") -> DataFrame:
    """Output file names from a directory, a pattern and each file's rank."""
    ranked = rank_paths(feed.listing(spark, data_dir).select("path"), name="idx")
    return ranked.select("path", "idx",
                         F.concat_ws("/", F.lit(out), F.format_string(pattern, F.col("idx")))
                         .alias("out_path"))


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently modified listed file (ties to the smallest path)."""
    return newest(feed.listing(spark, data_dir)).select("path", "mtime")


# ------------------------------------------------------------ cursor jobs

def current_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cursor: the last saved row of the history wins."""
    return cur.current_cursor(feed.cursor_history(spark, data_dir))


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files at or after the cursor and before the newest file."""
    return cur.select_new_files(feed.listing(spark, data_dir),
                                feed.cursor_history(spark, data_dir)).select("path", "mtime")


def select_new_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original rule: cursor < mtime < newest."""
    return cur.select_new_files(feed.listing(spark, data_dir), feed.cursor_history(spark, data_dir),
                                strict_lower=True).select("path", "mtime")


def select_new_files_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file from the cursor on, with the next cursor."""
    return cur.drain(feed.listing(spark, data_dir), feed.cursor_history(spark, data_dir))


def advance_cursor(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append the newest file to a cursor history started from the feed's
    history; returns the history after the commit."""
    from keelson.session import new_work_dir
    store = cur.CursorStore(spark, state_dir or new_work_dir(spark, "cursor"))
    store.initialize(feed.cursor_history(spark, data_dir))
    return cur.advance(store, feed.listing(spark, data_dir))

