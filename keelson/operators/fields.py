"""Filters and projections over decoded messages (column ``m``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import messages as fm

# The draught table: column name and type, in table order.
DRAUGHT_COLUMNS = [
    ("draught", "float"), ("timestamp", "string"), ("date", "string"), ("type", "int"),
    ("mmsi", "string"), ("ship_type", "int"), ("length", "float"), ("spare", "string"),
    ("spare2", "string"), ("class", "string"), ("scaled", "string"),
    ("course_qual", "string"), ("speed_qual", "string"), ("device", "string"),
    ("heading_qual", "string"), ("haz_cargo", "string"), ("nmea", "string"),
    ("eu_id", "string"), ("dac", "string"), ("loaded", "string"),
    ("tagblock_timestamp", "string"), ("beam", "string"), ("fid", "string"),
    ("repeat", "string"),
]
DRAUGHT_KEYS = [name for name, _ in DRAUGHT_COLUMNS]
DRAUGHT_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in DRAUGHT_COLUMNS)


# ---------------------------------------------------------------- filters

def is_map():
    return F.col("m.value_type") == "map"


def with_mmsi():
    """Messages that are maps holding key ``mmsi``, whatever its value."""
    return fm.has_key("mmsi")


def with_draught():
    """Messages that are maps holding key ``draught``, a nil draught included."""
    return fm.has_key("draught")


def positioned():
    """Maps holding ``lat``, ``lon`` and ``timestamp``, with no range or type check."""
    return fm.has_key("lat") & fm.has_key("lon") & fm.has_key("timestamp")


def vessel_draught():
    """Maps holding both ``mmsi`` and ``draught``."""
    return with_mmsi() & with_draught()


# ------------------------------------------------------------ projections

def typed(name: str, dtype: str):
    """Key ``name`` converted to a draught-table column type."""
    c = fm.cell(name)
    if dtype == "float":
        return fm.as_float(c)
    if dtype == "int":
        return fm.as_int32(c)
    return fm.as_text(c)


def message_date():
    """The date a message gets from its timestamp text (before the first T)."""
    return fm.text_date(fm.cell("timestamp"))


def draught_columns(date_from_timestamp: bool = True) -> list:
    """The 24 typed draught columns. ``date`` is set from the timestamp text
    (replacing any ``date`` key) unless ``date_from_timestamp`` is False, in
    which case it is read from an existing ``date`` key like the others."""
    cols = []
    for name, dtype in DRAUGHT_COLUMNS:
        if name == "date" and date_from_timestamp:
            cols.append(message_date().alias("date"))
        else:
            cols.append(typed(name, dtype).alias(name))
    return cols


def project_draught(msgs: DataFrame, keep=("source_file", "seq"),
                    date_from_timestamp: bool = True) -> DataFrame:
    """Project draught-bearing vessel messages onto the draught table."""
    return (msgs.where(vessel_draught())
            .select(*keep, *draught_columns(date_from_timestamp)))


def with_date_keys(msgs: DataFrame) -> DataFrame:
    """For vessel messages, set key ``date`` from the timestamp text and list
    the resulting keys: stored order, ``date`` appended when new, kept in
    place when present."""
    keys = F.col("m.keys")
    new_keys = F.when(F.array_contains(keys, "date"), keys).otherwise(
        F.array_append(keys, F.lit("date")))
    return (msgs.where(with_mmsi())
            .select("source_file", "seq", new_keys.alias("keys"), message_date().alias("date")))


def key_flags(msgs: DataFrame, names=("mmsi", "draught", "lat", "lon", "timestamp")) -> DataFrame:
    """One boolean column ``has_<key>`` per key."""
    return msgs.select("source_file", "seq", *[fm.has_key(k).alias(f"has_{k}") for k in names])


def vessel_id_text():
    """Grouping key: ``mmsi`` integer in decimal or text as is; else null."""
    return fm.id_text(fm.cell("mmsi"))


def vessel_id_number():
    """Sort key: ``mmsi`` integer, or text of ASCII digits as that integer."""
    return fm.id_number(fm.cell("mmsi"))
