"""Locations of a feed's tables inside a data folder.

A data folder holds Parquet tables: ``ais_messages`` (the message files as
``source_file, seq, raw`` rows), ``feed_files`` (their listing),
``draught_cursor`` (the draught job's cursor history), ``weather_grid`` and
``grid_defs`` (gridded weather) and ``hex_records`` (bare string records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources import messages as sm


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message frame of every file."""
    return sm.load_frame(spark, f"{data_dir.rstrip('/')}/ais_messages.parquet")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory listing: ``path, mtime, length``."""
    return table(spark, data_dir, "feed_files").select("path", "mtime", "length")


def cursor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "draught_cursor").select("run_no", "path", "mtime")


def hex_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "hex_records").select("rec_id", "part", "value")


def messages(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """Decoded messages (valid prefix of every file) with struct ``m``."""
    return sm.decoded(frame(spark, data_dir), fields)


def input_order():
    """Input order of messages: source file by code point, then seq."""
    return [F.col("source_file"), F.col("seq")]
