"""What the feed tells about ships and their movements.

A position counts when it comes from a position report with a numeric vessel
identifier, a readable time and coordinates on the globe. The same position
received twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators.ordering import with_previous
from keelson.plans import feed

POSITION_TYPES = (1, 2, 3, 18, 27)
STATIC_TYPES = (5, 24)
EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 8


POSITION_KEYS = ["type", "mmsi", "timestamp", "lat", "lon"]


def on_the_globe() -> Column:
    """Whether a message is a position report with coordinates on the globe."""
    return (fm.cell("type")["int"].isin(*POSITION_TYPES)
            & fm.as_number(fm.cell("lat")).between(-90, 90)
            & fm.as_number(fm.cell("lon")).between(-180, 180))


def located(msgs: DataFrame) -> DataFrame:
    """``mmsi, t, lat, lon, source_file, seq`` of the messages that count as
    positions."""
    return (msgs.where(on_the_globe())
            .select(of.vessel_id_number().alias("mmsi"),
                    fm.text_instant(fm.cell("timestamp")).alias("t"),
                    fm.as_number(fm.cell("lat")).alias("lat"),
                    fm.as_number(fm.cell("lon")).alias("lon"), "source_file", "seq")
            .where("mmsi IS NOT NULL AND t IS NOT NULL"))


def latest(located: DataFrame) -> DataFrame:
    """Each vessel's newest position; at equal times the last in input order."""
    newest = F.max(F.struct("t", "source_file", "seq", "lat", "lon")).alias("p")
    return located.groupBy("mmsi").agg(newest).select(
        "mmsi", "p.t", "p.lat", "p.lon", "p.source_file", "p.seq")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mmsi, t, lat, lon`` of every distinct position."""
    return (located(feed.messages(spark, data_dir, fields=POSITION_KEYS))
            .select("mmsi", "t", "lat", "lon").distinct())


def utc_day(t: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(t)) / 86400).cast("int"))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance on a sphere, by the haversine formula; null if a value is."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def vessel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel and UTC day: positions, kilometres sailed and the longest time
    between two reports in seconds.

    A leg between two consecutive positions belongs to the day of the later
    one. A day without legs has distance 0 and no gap. The previous position is
    found without holding a vessel in one task.
    """
    legs = with_previous(positions(spark, data_dir), "mmsi", ["t", "lat", "lon"], ["t", "lat", "lon"])
    gap = (F.unix_micros("t") - F.unix_micros("prev_t")) / 1e6
    return (legs.withColumn("km", great_circle_km("prev_lat", "prev_lon", "lat", "lon"))
            .groupBy("mmsi", utc_day("t").alias("day"))
            .agg(F.count("*").alias("n_positions"),
                 F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
                 F.max(gap).alias("max_gap_s")))


def vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vessel with static reports: the latest usable value of each
    particular, since a report often holds only some of them.

    Later is by time, then by input order; reports without a readable time come
    first. Text ends at its first ``@`` (the padding character) and loses outer
    spaces. Empty text and numbers that mean "unknown" are not usable.
    """
    msgs = feed.messages(spark, data_dir, fields=[
        "type", "mmsi", "timestamp", "imo", "shipname", "callsign", "ship_type", "to_bow",
        "to_stern", "destination"])

    def number(name: str) -> Column:
        value = fm.cell(name)["int"]
        return F.when(value.between(1, 2**31 - 1), value.cast("int"))

    def text(name: str) -> Column:
        value = F.trim(F.substring_index(F.when(fm.cell(name)["type"] == "string", fm.cell(name)["text"]), "@", 1))
        return F.when(value != "", value)

    length = F.try_add(fm.cell("to_bow")["int"], fm.cell("to_stern")["int"])
    particulars = {
        "imo": number("imo"), "shipname": text("shipname"), "callsign": text("callsign"),
        "ship_type": number("ship_type"), "length_m": F.when(length > 0, length),
        "destination": text("destination"),
    }
    reports = (msgs.where(fm.cell("type")["int"].isin(*STATIC_TYPES))
               .select(of.vessel_id_number().alias("mmsi"),
                       F.struct(fm.text_instant(fm.cell("timestamp")).alias("t"),
                                "source_file", "seq").alias("at"),
                       *[value.alias(name) for name, value in particulars.items()])
               .where("mmsi IS NOT NULL"))
    return reports.groupBy("mmsi").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name)
        for name in particulars])


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels and positions per UTC day, grid cell and ship type.

    Positions are first counted per vessel, so each vessel is one row of its
    cell and a busy one weighs no more than others in what follows. Vessels of
    unknown type form one group with a null type.
    """
    cell = lambda name: (F.floor(F.col(name) * CELLS_PER_DEGREE) / CELLS_PER_DEGREE).alias(f"cell_{name}")
    visits = (positions(spark, data_dir)
              .groupBy(utc_day("t").alias("day"), cell("lat"), cell("lon"), "mmsi")
              .agg(F.count("*").alias("n")))
    types = vessel_register(spark, data_dir).select("mmsi", "ship_type")
    return (visits.join(types, "mmsi", "left")
            .groupBy("day", "cell_lat", "cell_lon", "ship_type")
            .agg(F.count("*").alias("n_vessels"), F.sum("n").alias("n_positions")))
