"""The conditions ships sail under: draught and weather at every position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators import weather as ow
from keelson.operators.ordering import with_previous
from keelson.plans import feed
from keelson.plans.fleet import POSITION_KEYS, located, utc_day
from keelson.plans.weather import OUTPUT, weather_tables
from keelson.session import pin


def usable_draught() -> Column:
    """A message's draught as a 32-bit float; null where it is 0 ("unknown"),
    negative or not a finite number."""
    draught = fm.as_float(fm.cell("draught"))
    return F.when((draught > 0) & (draught < float("inf")), draught)  # NaN is above infinity


def with_last_report(rows: DataFrame, value: str) -> DataFrame:
    """Add ``report``, the vessel's last row with a ``value`` up to each row's
    time: a struct of ``t, source_file, seq`` and the value.

    ``rows`` holds ``mmsi, t, source_file, seq`` and the value; a row with one is
    itself a report. Of reports at one time the last in input order counts. A row
    without vessel or time gets none.

    Reports are looked up within the vessel's day first, then among the last
    reports of its earlier days, so a task holds one day of a busy vessel and
    never all of its messages.
    """
    report = F.when(F.col(value).isNotNull() & F.col("mmsi").isNotNull() & F.col("t").isNotNull(),
                    F.struct("t", "source_file", "seq", value))
    rows = rows.withColumn("day", utc_day("t"))
    earlier = Window.partitionBy("mmsi").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.where("mmsi IS NOT NULL AND day IS NOT NULL")
            .groupBy("mmsi", "day").agg(F.max(report).alias("last"))
            .select("mmsi", "day", F.max("last").over(earlier).alias("carried")))
    # Rows that no report can match are spread instead of meeting under null.
    apart = F.when(F.col("mmsi").isNull() | F.col("t").isNull(), F.xxhash64("source_file", "seq"))
    so_far = (Window.partitionBy("mmsi", "day", apart).orderBy("t")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("today", F.max(report).over(so_far))
            .join(days, ["mmsi", "day"], "left")
            .withColumn("report", F.coalesce("today", "carried"))
            .drop("day", "today", "carried"))


def voyage_conditions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel position with the draught in force, the age of that report
    in seconds and the weather there: the input of fuel and emission estimates.

    Draughts of 0 mean "unknown" and are passed over. Positions stay without a
    draught or weather value where there is none.
    """
    msgs = feed.messages(spark, data_dir, fields=["mmsi", "lat", "lon", "timestamp", "draught"])
    rows = pin(msgs.where(of.with_mmsi()).select(
        "source_file", "seq", of.vessel_id_number().alias("mmsi"),
        fm.text_instant(fm.cell("timestamp")).alias("t"),
        fm.as_number(fm.cell("lat")).alias("lat"), fm.as_number(fm.cell("lon")).alias("lon"),
        usable_draught().alias("draught"), of.positioned().alias("positioned"))
        .where("positioned OR draught IS NOT NULL"))
    sailed = with_last_report(rows, "draught").where("positioned").drop("draught")
    grid, defs = weather_tables(spark, data_dir)
    enriched = ow.interpolate(sailed, grid, defs, [p for p, _ in ow.PARAMETERS],
                              names=dict(ow.PARAMETERS))
    age = (F.unix_micros("t") - F.unix_micros("report.t")) / 1e6
    return enriched.select("source_file", "seq", "mmsi", F.col("report.draught").alias("draught"),
                           age.alias("draught_age_s"), *OUTPUT[2:])


HOUR = 3_600_000_000  # microseconds
LONGEST_GAP = 6 * HOUR  # the time step of the weather grid


def at_full_hours(located: DataFrame) -> DataFrame:
    """``mmsi, hour, gap_s, lat, lon``: where each vessel was at every full UTC hour
    between two positions that lie at most six hours apart.

    ``located`` holds ``mmsi, t, lat, lon, source_file, seq``. Of positions at one
    time the last in input order counts. Places are interpolated linearly in time,
    the shorter way round the globe; a position on the hour is taken as it is.
    """
    last = F.max(F.struct("source_file", "seq", "lat", "lon")).alias("p")
    fixes = (located.groupBy("mmsi", "t").agg(last)
             .select("mmsi", F.unix_micros("t").alias("t"), "p.lat", "p.lon"))
    legs = with_previous(fixes, "mmsi", ["t"], ["t", "lat", "lon"])
    # Hours are counted from 1970, those before it downwards.
    hours = legs.select("*", F.expr(f"(t - pmod(t, {HOUR})) div {HOUR}").alias("to"), F.expr(f"""
        CASE WHEN t - prev_t <= {LONGEST_GAP} THEN (prev_t - pmod(prev_t, {HOUR})) div {HOUR} + 1
             ELSE (t + pmod(-t, {HOUR})) div {HOUR} END""").alias("from"))
    rows = (hours.where("from <= to").withColumn("h", F.explode(F.sequence("from", "to")))
            .withColumn("h", F.col("h") * HOUR))
    exact = F.col("h") == F.col("t")
    share = (F.col("h") - F.col("prev_t")) / (F.col("t") - F.col("prev_t"))
    way = F.col("lon") - F.col("prev_lon")
    way = F.when(way > 180, way - 360).when(way < -180, way + 360).otherwise(way)
    lon = F.when(exact, F.col("lon")).otherwise(F.col("prev_lon") + way * share)
    return rows.select(
        "mmsi", F.timestamp_micros("h").alias("hour"),
        F.when(exact, 0.0).otherwise((F.col("t") - F.col("prev_t")) / 1e6).alias("gap_s"),
        F.when(exact, F.col("lat")).otherwise(
            F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * share).alias("lat"),
        F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("lon"))


def hourly_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every vessel was at each full hour, and the weather there: evenly
    spaced input for emission inventories, which unevenly spaced reports distort."""
    msgs = feed.messages(spark, data_dir, fields=POSITION_KEYS)
    grid, defs = weather_tables(spark, data_dir)
    return ow.interpolate(at_full_hours(located(msgs)), grid, defs, [p for p, _ in ow.PARAMETERS],
                          t="hour", names=dict(ow.PARAMETERS))
