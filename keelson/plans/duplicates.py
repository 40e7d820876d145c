"""Duplicate deliveries in a feed.

Receivers repeat messages (the same bytes again a few positions later in
the same file) and hubs sometimes deliver a whole file twice under another
name. Both are found with equi-joins and partial aggregates, never by
pairing all rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans import feed
from keelson.sources import messages as sm

REPEAT_WINDOW = 3  # a repeat follows its original within this many positions


def repeated_receptions(spark: SparkSession, data_dir: str, window: int = REPEAT_WINDOW) -> DataFrame:
    """Messages whose bytes equal a message 1 to ``window`` positions
    earlier in the same file: ``source_file, seq, original_seq`` (the
    nearest earlier copy). Each row is joined to its ``window`` predecessors
    by exact position, so the work stays linear whatever the repetition. The
    join moves SHA-256 digests instead of messages."""
    msgs = sm.valid_prefix(feed.frame(spark, data_dir)).select(
        "source_file", "seq", F.unhex(F.sha2("raw", 256)).alias("digest"))
    earlier = msgs.withColumnRenamed("seq", "original_seq")
    pairs = (msgs.select("*", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("back"))
             .withColumn("original_seq", F.col("seq") - F.col("back"))
             .join(earlier, ["source_file", "original_seq", "digest"]))
    return (pairs.groupBy("source_file", "seq")
            .agg(F.max("original_seq").alias("original_seq")))


def file_digests(frame: DataFrame) -> DataFrame:
    """Per file of a frame: row count, byte count and an order-sensitive
    digest (two 64-bit hash sums over (seq, raw)), all partial aggregates, so
    no file is gathered in one place."""
    h1 = F.xxhash64(F.col("seq"), F.col("raw"))
    h2 = F.hash(F.col("raw"), F.col("seq")).cast("long")
    return frame.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.length("raw").cast("long")).alias("n_bytes"),
        F.sum(h1.cast("decimal(38,0)")).alias("d1"), F.sum(h2).alias("d2"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content was delivered more than once under different
    names: one row per copy beyond the first (by path order), with the path
    it repeats: ``path, original_path, n_rows``. Empty files are ignored."""
    digests = file_digests(feed.frame(spark, data_dir))
    key = ["n_rows", "n_bytes", "d1", "d2"]
    firsts = digests.groupBy(*key).agg(F.min("source_file").alias("original_path"))
    return (digests.join(firsts, key)
            .where(F.col("source_file") != F.col("original_path"))
            .select(F.col("source_file").alias("path"), "original_path", "n_rows"))
