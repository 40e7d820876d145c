"""Jobs that filter messages and read, set and type their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.plans import feed

_KEYS = ["mmsi", "draught", "lat", "lon", "timestamp"]


def filter_has_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that carry a vessel identifier key, whatever its value."""
    msgs = feed.messages(spark, data_dir, fields=[])
    return msgs.where(of.with_mmsi()).select("source_file", "seq")


def filter_has_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that carry a draught key, a nil draught included."""
    msgs = feed.messages(spark, data_dir, fields=["draught"])
    return msgs.where(of.with_draught()).select(
        "source_file", "seq", (fm.cell("draught")["type"] == "nil").alias("draught_is_nil"))


def filter_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that carry latitude, longitude and timestamp keys."""
    msgs = feed.messages(spark, data_dir, fields=[])
    return msgs.where(of.positioned()).select("source_file", "seq")


def add_message_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel message's date, from the text of its timestamp."""
    msgs = feed.messages(spark, data_dir, fields=["timestamp"])
    return msgs.where(of.with_mmsi()).select("source_file", "seq", of.message_date().alias("date"))


def project_draught_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draught-bearing vessel messages on the 24 typed draught columns; date
    comes only from an existing ``date`` key."""
    msgs = feed.messages(spark, data_dir, fields=of.DRAUGHT_KEYS)
    return of.project_draught(msgs, date_from_timestamp=False)


def date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message with a timestamp key, the text before the first T."""
    msgs = feed.messages(spark, data_dir, fields=["timestamp"])
    return msgs.where(fm.has_key("timestamp")).select(
        "source_file", "seq", of.message_date().alias("prefix"))


def has_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence flags of the five keys the jobs filter on."""
    return of.key_flags(feed.messages(spark, data_dir, fields=[]), _KEYS)


def get_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields read so that an absent key and a nil value both give null."""
    msgs = feed.messages(spark, data_dir, fields=["mmsi", "shipname", "lat"])
    name = fm.cell("shipname")
    return msgs.select("source_file", "seq", of.vessel_id_text().alias("mmsi"),
                       F.when(name["type"] == "string", name["text"]).alias("shipname"),
                       fm.as_number(fm.cell("lat")).alias("lat"))


def set_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``date`` in each vessel message; report the resulting key order."""
    return of.with_date_keys(feed.messages(spark, data_dir, fields=["timestamp"]))


# ------------------------------------------------------- user functions

def knots_to_mps(speed):
    """Speed over ground in knots to metres per second (a pandas Series)."""
    return speed * (1852.0 / 3600.0)


def is_moving(speed):
    """True when a speed in knots shows movement; 102.3 means not available.
    Null without a speed."""
    return ((speed > 0.5) & (speed < 102.25)).astype(object).where(speed.notna(), None)


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-record function and a predicate, both user Python run on Arrow
    batches, applied to every message's ``speed``: the speed in m/s and
    whether the vessel is moving (null when there is no numeric speed)."""
    from keelson.operators.udfs import map_records as apply
    msgs = feed.messages(spark, data_dir, fields=["speed"])
    speed = fm.as_number(fm.cell("speed"))
    return msgs.select("source_file", "seq",
                       apply(knots_to_mps, "double", speed).alias("speed_mps"),
                       apply(is_moving, "boolean", speed).alias("moving"))


def keys_of(row: dict):
    """One output record per key of a map message, with the value's type;
    none for other values. Runs on the original bytes."""
    from keelson.functions import msgpack as mp
    status, value = mp.decode_one(row["raw"])
    if status != mp.OK or not isinstance(value, dict):
        return []
    return [{"key": str(k), "value_type": mp.type_name(v)} for k, v in value.items()]


def flat_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message turned into zero or more records by a user function:
    one record per key of a map (``source_file, seq, key, value_type``)."""
    from keelson.operators.udfs import flat_map_records as expand
    msgs = feed.messages(spark, data_dir, fields=[]).select("source_file", "seq", "raw")
    return expand(msgs, keys_of, "source_file string, seq bigint, key string, value_type string",
                  keep=["source_file", "seq"])


# Descriptions of AIS message types, by type number.
AIS_MESSAGE_TYPES = {
    1: "position report, class A", 2: "position report, class A", 3: "position report, class A",
    4: "base station report", 5: "static and voyage data", 8: "binary broadcast",
    18: "position report, class B", 21: "aid to navigation report", 24: "class B static data",
    27: "long range position report",
}


def type_lookup():
    """The per-partition resource: a lookup of message type descriptions."""
    return dict(AIS_MESSAGE_TYPES)


def describe_types(batches, lookup, key):
    """Map each record's ``key`` value through the partition's lookup."""
    import pandas as pd
    for pdf in batches:
        codes = pdf[key]
        names = [None if c is None or c != c else lookup.get(int(c)) for c in codes]
        yield pd.DataFrame({"source_file": pdf["source_file"], "seq": pdf["seq"],
                            key: codes, "description": names})


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function run over each partition's record iterator with an
    extra argument (the key to read) and one resource per partition (the
    type lookup): every message's type and its description."""
    from keelson.operators.udfs import map_partitions as per_partition
    msgs = feed.messages(spark, data_dir, fields=["type"]).select(
        "source_file", "seq", fm.as_int32(fm.cell("type")).alias("type"))
    return per_partition(msgs, describe_types,
                         "source_file string, seq bigint, type int, description string",
                         "type", resource=type_lookup)
