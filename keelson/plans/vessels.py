"""Per-vessel jobs: grouping, folding, tracks and keyed sorts.

The vessel key is ``mmsi``: as text (integers in decimal, text as is) for
grouping, or as a number (integers, or text made only of ASCII digits) for
sorting. Messages without a usable key form one null group, sorted last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators.indexing import dense_index
from keelson.operators.ordering import nulls_last
from keelson.plans import feed
from keelson.session import new_work_dir
from keelson.sinks.msgpack_files import write_rolling

FILE_CAP = 2000  # records per sorted output file


def _sorted_members(df: DataFrame, key: str, count_name: str, list_name: str,
                    members: list) -> DataFrame:
    """One row per key with its members in input order.

    ``members`` starts with ``source_file`` and ``seq``. The list is built in
    two steps: each (key, file) pair sorts its own members (in parallel,
    after a partial aggregation), then each key orders its files by name and
    concatenates their lists. The heavy sorting of a hot key is thus spread
    over its files; only the final concatenation meets in one task, as the
    one-row-per-key result requires."""
    rest = members[1:]
    per_file = df.groupBy(key, "source_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in rest]))).alias("_part"))
    per_key = per_file.groupBy(key).agg(
        F.sum("_n").alias(count_name),
        F.array_sort(F.collect_list(F.struct("source_file", "_part"))).alias("_parts"))
    flat = F.flatten(F.transform("_parts", lambda p: F.transform(
        p["_part"], lambda m: F.struct(p["source_file"].alias("source_file"),
                                       *[m[c].alias(c) for c in rest]))))
    return per_key.select(key, count_name, flat.alias(list_name))


def group_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole messages (as source_file, seq) collected per vessel identifier;
    messages without one, non-maps included, form a single null group."""
    msgs = feed.messages(spark, data_dir, fields=["mmsi"]).select(
        of.vessel_id_text().alias("mmsi"), "source_file", "seq")
    return _sorted_members(msgs, "mmsi", "n_messages", "members", ["source_file", "seq"])


def group_draught_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, its draught reports in input order."""
    msgs = feed.messages(spark, data_dir, fields=["mmsi", "draught"]).where(of.vessel_draught())
    rows = msgs.select(of.vessel_id_text().alias("mmsi"), "source_file", "seq",
                       fm.as_float(fm.cell("draught")).alias("draught"))
    grouped = _sorted_members(rows, "mmsi", "n_reports", "_r", ["source_file", "seq", "draught"])
    return grouped.select("mmsi", "n_reports", F.transform("_r", lambda r: r["draught"]).alias("draughts"))


def vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, its positioned messages with coordinates in input order."""
    msgs = (feed.messages(spark, data_dir, fields=["mmsi", "lat", "lon"])
            .where(of.with_mmsi() & of.positioned()))
    rows = msgs.select(of.vessel_id_text().alias("mmsi"), "source_file", "seq",
                       fm.as_number(fm.cell("lat")).alias("lat"),
                       fm.as_number(fm.cell("lon")).alias("lon"))
    return _sorted_members(rows, "mmsi", "n_points", "points", ["source_file", "seq", "lat", "lon"])


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, its message count and first and last message in input
    order. These are built-in aggregates, combined in each partition first;
    ``operators.udfs.fold_by_key`` takes folds that no expression can state."""
    here = F.struct("source_file", "seq")
    return (feed.messages(spark, data_dir, fields=["mmsi"])
            .groupBy(of.vessel_id_text().alias("mmsi"))
            .agg(F.count("*").alias("n_messages"), F.min(here).alias("a"), F.max(here).alias("b"))
            .select("mmsi", "n_messages", F.col("a.source_file").alias("first_file"),
                    F.col("a.seq").alias("first_seq"), F.col("b.source_file").alias("last_file"),
                    F.col("b.seq").alias("last_seq")))


def group_by_vessel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group whole messages by vessel and return the first group (smallest
    key by code point, the null group last), one row per member with its
    position in input order."""
    msgs = feed.messages(spark, data_dir, fields=["mmsi"]).select(
        of.vessel_id_text().alias("mmsi"), "source_file", "seq")
    first = msgs.agg(F.min("mmsi").alias("k")).first()["k"]
    group = msgs.where(F.col("mmsi").isNull() if first is None else F.col("mmsi") == F.lit(first))
    out = dense_index(group, feed.input_order(), "pos")
    return out.select("mmsi", "pos", "source_file", "seq")


def messages_by_vessel_number(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    """All messages with their numeric vessel key and sorted position."""
    msgs = feed.messages(spark, data_dir, fields=["mmsi"])
    cols = ["source_file", "seq", of.vessel_id_number().alias("mmsi")]
    if keep_raw:
        cols.append("raw")
    return dense_index(msgs.select(*cols),
                       [nulls_last("mmsi"), F.col("source_file"), F.col("seq")], "pos")


def sort_messages_by_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable global sort of all messages by vessel identifier, nulls last."""
    return messages_by_vessel_number(spark, data_dir).select("pos", "source_file", "seq", "mmsi")


def sort_positions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned messages in order of the instant in their timestamp
    (nulls last, ties in input order), across files."""
    msgs = feed.messages(spark, data_dir, fields=["timestamp"]).where(of.positioned())
    rows = msgs.select("source_file", "seq", fm.text_instant(fm.cell("timestamp")).alias("t"))
    out = dense_index(rows, [nulls_last("t"), F.col("source_file"), F.col("seq")], "pos")
    return out.select("pos", "source_file", "seq", "t")


def sort_messages_to_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort all messages by vessel identifier into numbered MessagePack files
    of at most 2,000 messages (bytes unchanged); one row per file with its
    count and first and last key."""
    out_dir = out_dir or new_work_dir(spark, "by-mmsi")
    ordered = messages_by_vessel_number(spark, data_dir, keep_raw=True)
    write_rolling(ordered, out_dir, "ais-%s.msgpack", "pos", FILE_CAP)
    file_no = F.floor(F.col("pos") / FILE_CAP).cast("int")
    return (ordered.groupBy(file_no.alias("file_no"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min_by("mmsi", "pos").alias("first_mmsi"),
                 F.max_by("mmsi", "pos").alias("last_mmsi")))


def vessel_draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loading and unloading events: per vessel, the draught reports whose
    draught differs from the vessel's previous report in time order (ties in
    input order). Reports are maps holding ``mmsi`` and ``draught`` with a
    readable timestamp instant; the first report of a vessel is not a
    change. Columns: mmsi, t, source_file, seq, previous_draught, draught."""
    from keelson.operators.ordering import with_previous
    msgs = feed.messages(spark, data_dir, fields=["mmsi", "draught", "timestamp"]).where(
        of.vessel_draught())
    reports = (msgs.select(of.vessel_id_text().alias("mmsi"),
                           fm.text_instant(fm.cell("timestamp")).alias("t"),
                           "source_file", "seq", fm.as_float(fm.cell("draught")).alias("draught"))
               .where(F.col("mmsi").isNotNull() & F.col("t").isNotNull()))
    paired = with_previous(reports, "mmsi", [F.col("t"), F.col("source_file"), F.col("seq")],
                           ["draught", "seq"])
    changed = paired.where(F.col("prev_seq").isNotNull()
                           & ~F.col("draught").eqNullSafe(F.col("prev_draught")))
    return changed.select("mmsi", "t", "source_file", "seq",
                          F.col("prev_draught").alias("previous_draught"), "draught")


# Port calls: a vessel is stationary below this speed over ground (knots), and
# a stationary spell counts as a call when it lasts at least this long.
CALL_MAX_KNOTS = 0.5
CALL_MIN_SECONDS = 1800
SPEED_NOT_AVAILABLE = 102.3  # AIS sentinel for "speed not available"


def port_calls(spark: SparkSession, data_dir: str, max_knots: float = CALL_MAX_KNOTS,
               min_seconds: int = CALL_MIN_SECONDS) -> DataFrame:
    """Stationary spells per vessel from its position reports: maximal runs
    of consecutive reports (time order, ties in input order) with a speed
    below ``max_knots``, lasting at least ``min_seconds``. One row per call:
    mmsi, call_no (1-based per vessel, counting all stationary runs), start,
    end, n_reports and the mean position.

    Reports need a vessel id, a readable timestamp instant, a position inside
    the valid range and an available numeric speed. Spells are found with a
    skew-free lag (previous report's state) and a skew-free running count,
    so a vessel with a tenth of all reports is still spread over tasks."""
    from keelson.operators.indexing import running_total
    from keelson.operators.ordering import with_previous
    msgs = feed.messages(spark, data_dir, fields=["mmsi", "lat", "lon", "timestamp", "speed"])
    lat, lon = fm.as_number(fm.cell("lat")), fm.as_number(fm.cell("lon"))
    speed = fm.as_number(fm.cell("speed"))
    reports = (msgs.where(of.with_mmsi() & of.positioned())
               .select(of.vessel_id_text().alias("mmsi"),
                       fm.text_instant(fm.cell("timestamp")).alias("t"),
                       "source_file", "seq", lat.alias("lat"), lon.alias("lon"),
                       speed.alias("speed"))
               .where(F.col("mmsi").isNotNull() & F.col("t").isNotNull()
                      & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
                      & F.col("speed").isNotNull() & (F.col("speed") < SPEED_NOT_AVAILABLE))
               .withColumn("stationary", F.col("speed") < max_knots))
    order = [F.col("t"), F.col("source_file"), F.col("seq")]
    paired = with_previous(reports, "mmsi", order, ["stationary"])
    starts = paired.withColumn(
        "_opens", (F.col("stationary") & ~F.coalesce(F.col("prev_stationary"), F.lit(False)))
        .cast("int"))
    numbered = running_total(starts, "mmsi", order, "_opens", "_before")
    spells = (numbered.where(F.col("stationary"))
              .withColumn("call_no", F.col("_before") + F.col("_opens"))
              .groupBy("mmsi", "call_no")
              .agg(F.min("t").alias("start"), F.max("t").alias("end"),
                   F.count(F.lit(1)).alias("n_reports"),
                   F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))
    duration = F.unix_micros("end") - F.unix_micros("start")
    return spells.where(duration >= F.lit(min_seconds * 1_000_000)).select(
        "mmsi", F.col("call_no").cast("int"), "start", "end", "n_reports", "lat", "lon")
