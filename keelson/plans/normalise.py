"""Rewriting a feed's messages: uniform ones, and ones that carry what is known of
their vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators.indexing import rank_paths
from keelson.plans import feed
from keelson.plans.fleet import vessel_register
from keelson.session import join_checked, new_work_dir, write_once
from keelson.sinks.msgpack_files import write_message_files


def utc_text(t):
    """An instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, whatever the
    session's time zone."""
    micros = F.unix_micros(t)
    seconds = F.floor(micros / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    of_day = F.pmod(seconds, F.lit(86400))
    return F.format_string("%sT%02d:%02d:%02d.%06d+00:00", day, F.floor(of_day / 3600),
                           F.floor(of_day % 3600 / 60), of_day % 60,
                           F.pmod(micros, F.lit(1_000_000)))


def normalised(msgs: DataFrame) -> DataFrame:
    """Messages with ``out_raw``: readable timestamps in UTC, vessel identifiers
    of up to nine digits as integers, and the file they came from as ``source``.
    Every other entry, and a value that cannot be read, keeps its bytes."""
    t = fm.text_instant(fm.cell("timestamp"))
    mmsi = fm.cell("mmsi")
    digits = (mmsi["type"] == "string") & mmsi["text"].rlike(r"^[0-9]{1,9}\z")
    return msgs.withColumn("out_raw", fm.set_fields(F.col("raw"), {
        "timestamp": F.when(t.isNotNull(), utc_text(t)),
        "mmsi": F.when(digits, mmsi["text"].try_cast("long")),
        "source": F.col("source_file"),
    }))


def write_back(rows: DataFrame, out_dir: str, pattern: str, order: str = "seq") -> DataFrame:
    """Write ``out_raw`` as one numbered MessagePack file per ``source_file``, with
    messages in ``order``, numbered as the input files are sorted; returns the rows."""
    rows = write_once(rows.select("source_file", order, "out_raw"))
    parts = rank_paths(rows.select("source_file").distinct(), "source_file", "part")
    write_message_files(join_checked(rows, parts, "source_file"), out_dir, pattern,
                        "part", [order], raw="out_raw")
    return rows


def normalise_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every message file uniformly, as numbered MessagePack files in the
    order of the input files; returns ``source_file, seq, out_raw``."""
    out_dir = out_dir or new_work_dir(spark, "normalised")
    msgs = feed.messages(spark, data_dir, fields=["timestamp", "mmsi"])
    return write_back(normalised(msgs), out_dir, "ais-%s.msgpack")


# The keys that position reports get, in this order.
PARTICULARS = ["shipname", "callsign", "imo", "ship_type", "length_m", "destination"]


def annotated(msgs: DataFrame, particulars: DataFrame) -> DataFrame:
    """Messages with ``out_raw``: each column of ``particulars`` but ``mmsi`` set as
    a key of the vessel's messages, to nil where nothing is known. Every other
    entry keeps its bytes.

    The particulars, one row per vessel, are broadcast up to a checked size.
    Messages without a vessel identifier match none and are spread over the tasks.
    """
    names = [name for name in particulars.columns if name != "mmsi"]
    known = particulars.select(F.col("mmsi").alias("_vessel"),
                               F.struct(*names).alias("_known")).where("_vessel IS NOT NULL")
    apart = F.xxhash64("source_file", "seq")
    rows = msgs.withColumn("_vessel", of.vessel_id_number()).withColumn(
        "_apart", F.when(F.col("_vessel").isNull(), apart).otherwise(0))
    rows = join_checked(rows, known.withColumn("_apart", F.lit(0).cast("long")),
                        ["_vessel", "_apart"], "left")
    values = {name: F.col("_known")[name] for name in names}
    unknown = {name: value.isNull() for name, value in values.items()}
    return (rows.withColumn("out_raw", fm.set_fields(F.col("raw"), values, unknown))
            .drop("_vessel", "_apart", "_known"))


def annotate_positions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each vessel's particulars into its position reports, for readers such
    as live maps that see one message at a time; returns ``source_file, seq, out_raw``.

    The particulars come from the whole feed, so ones reported later reach earlier
    positions too.
    """
    out_dir = out_dir or new_work_dir(spark, "annotated")
    msgs = feed.messages(spark, data_dir, fields=["mmsi"])
    known = vessel_register(spark, data_dir).select("mmsi", *PARTICULARS)
    return write_back(annotated(msgs.where(of.with_mmsi() & of.positioned()), known),
                      out_dir, "positions-%s.msgpack")
