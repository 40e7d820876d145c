"""Late messages: reports whose own timestamp lies before the time window
of the file that delivered them.

Message files are named ``<hub>-<window start>-<n>.msgpack`` (window start
as ISO text with an offset). A receiver that buffers reports delivers some
of them in a later file; they matter because an mtime cursor never revisits
the earlier window. Everything here is a row-wise expression, so the job
scales with the data and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.plans import feed

_WINDOW = r"-([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)-[^/]*$"


def window_start(path):
    """The window start an ISO timestamp in a file name gives, as an instant
    (null when the name holds none)."""
    text = F.regexp_extract(path, _WINDOW, 1)
    return F.when(text != "", fm.parse_instant(text))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages timestamped before their file's window start:
    ``source_file, seq, window_start, t, late_seconds``."""
    msgs = feed.messages(spark, data_dir, fields=["timestamp"]).where(fm.has_key("timestamp"))
    rows = msgs.select("source_file", "seq", window_start(F.col("source_file")).alias("window_start"),
                       fm.text_instant(fm.cell("timestamp")).alias("t"))
    late = (F.unix_micros("window_start") - F.unix_micros("t")).cast("double") / 1e6
    return rows.where(F.col("t") < F.col("window_start")).select(
        "source_file", "seq", "window_start", "t", late.alias("late_seconds"))


def hub_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver hub (the folder of a file), its consecutive file windows
    and the time from each window start to the next, to spot windows that
    were never delivered: ``hub, window_start, next_window_start,
    gap_seconds`` (the window texts as in the names; the last window of a
    hub has no next). Files are first reduced to distinct (hub, window)
    pairs, so a busy hub adds no rows; the per-hub ordering then runs over
    one row per window."""
    from pyspark.sql import Window
    listing = feed.listing(spark, data_dir)
    text = F.regexp_extract("path", _WINDOW, 1)
    windows = (listing.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("hub"),
                              text.alias("window_start"))
               .where(F.col("window_start") != "")
               .groupBy("hub", "window_start").agg(F.lit(1).alias("_one"))
               .withColumn("_t", fm.parse_instant(F.col("window_start"))))
    nxt = Window.partitionBy("hub").orderBy("_t", "window_start")
    out = (windows.withColumn("next_window_start", F.lead("window_start").over(nxt))
           .withColumn("_tn", F.lead("_t").over(nxt)))
    gap = (F.unix_micros("_tn") - F.unix_micros("_t")).cast("double") / 1e6
    return out.select("hub", "window_start", "next_window_start", gap.alias("gap_seconds"))
