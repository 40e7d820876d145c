"""Ports and anchorages, found where ships lie moored or at anchor, and what is
loaded there.

The globe is cut into cells a sixteenth of a degree wide, numbered by ``y`` from
the south and ``x`` from the west. There are at most 17 million, whatever the
size of the feed. Cells in which ships lie are joined into areas where they touch,
corners included, but not across the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators.ordering import with_previous
from keelson.plans import feed
from keelson.plans.fleet import POSITION_KEYS, on_the_globe
from keelson.plans.voyages import usable_draught, with_last_report
from keelson.session import new_work_dir, write_once

CELLS_PER_DEGREE = 16
ROW = 1 << 13  # more than the 5,761 cells of a row
AT_ANCHOR, MOORED = 1, 5


def cell_number(lat: Column, lon: Column) -> Column:
    """A cell's number, which grows with latitude, then with longitude."""
    y = F.floor(lat * CELLS_PER_DEGREE) + 90 * CELLS_PER_DEGREE
    x = F.floor(lon * CELLS_PER_DEGREE) + 180 * CELLS_PER_DEGREE
    return y * ROW + x


def south_west(cell: str) -> list:
    """The corner of a cell as ``area_lat, area_lon``."""
    y, x = F.floor(F.col(cell) / ROW), F.col(cell) % ROW
    return [(y / CELLS_PER_DEGREE - 90).alias("area_lat"), (x / CELLS_PER_DEGREE - 180).alias("area_lon")]


def stays_and_draughts(msgs: DataFrame) -> DataFrame:
    """The rows that tell of ports: ``source_file, seq, mmsi, t``, the position and
    its ``cell`` if the vessel lies moored or at anchor, and a usable ``draught``."""
    lat, lon = fm.as_number(fm.cell("lat")), fm.as_number(fm.cell("lon"))
    lies = on_the_globe() & fm.cell("status")["int"].isin(AT_ANCHOR, MOORED)
    return (msgs.select("source_file", "seq", of.vessel_id_number().alias("mmsi"),
                        fm.text_instant(fm.cell("timestamp")).alias("t"),
                        F.when(lies, lat).alias("lat"), F.when(lies, lon).alias("lon"),
                        F.when(lies, cell_number(lat, lon)).alias("cell"),
                        usable_draught().alias("draught"))
            .where("mmsi IS NOT NULL AND t IS NOT NULL AND (cell IS NOT NULL OR draught IS NOT NULL)"))


def join_cells(cells: DataFrame) -> DataFrame:
    """``cell, area`` for each distinct ``cell``, where ``area`` is the smallest cell
    that can be reached from it through touching cells.

    Unbroken runs of cells within a row are joined first. Then each run takes the
    smallest area among its neighbours and itself, passes it to the run that its
    area was named for, and takes the area of its new area, so long coasts shorten
    by half and more a round. It ends when a round changes nothing.
    """
    row = Window.partitionBy(F.floor(F.col("cell") / ROW)).orderBy("cell")
    runs = cells.select("cell", (F.col("cell") - F.row_number().over(row)).alias("gap"))
    same = Window.partitionBy(F.floor(F.col("cell") / ROW), "gap")
    runs = write_once(runs.select("cell", F.min("cell").over(same).alias("run")), "runs")
    above = F.explode(F.array(*[F.col("cell") + ROW + step for step in (-1, 0, 1)]))
    links = (runs.select(F.col("run").alias("a"), above.alias("cell"))
             .join(runs.withColumnRenamed("run", "b"), "cell").select("a", "b").distinct())
    links = write_once(links.union(links.select("b", "a")), "links")
    areas = runs.select("run", F.col("run").alias("area")).distinct()
    while True:
        mine = areas.select(F.col("run").alias("a"), F.col("area").alias("mine"))
        near = areas.select(F.col("run").alias("b"), F.col("area").alias("near"))
        lower = links.join(mine, "a").join(near, "b").where("near < mine")
        offers = write_once(lower.select(F.col("a").alias("run"), "near")
                            .union(lower.select("mine", "near"))
                            .groupBy("run").agg(F.min("near").alias("near")), "offers")
        if offers.isEmpty():
            return runs.join(areas, "run").select("cell", "area")
        moved = (areas.join(offers, "run", "left")
                 .select("run", F.least("area", "near").alias("area")))
        onward = moved.select(F.col("run").alias("area"), F.col("area").alias("next"))
        areas = write_once(moved.join(onward, "area")
                           .select("run", F.col("next").alias("area")), "areas")


def port_cells(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the table to look places up in: ``cell, area`` for every cell in which
    a ship lay; returns it."""
    cells = join_cells(rows.where("cell IS NOT NULL").select("cell").distinct())
    cells.write.parquet(out_dir)
    return rows.sparkSession.read.schema(cells.schema).parquet(out_dir)


def port_areas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ports and anchorages: areas of touching cells in which ships lie moored or at
    anchor, named by their first cell, with their cells, vessels and positions.

    A position received twice counts once. Positions are counted per vessel and cell
    first, so neither a busy port nor a busy vessel is gathered in one task.
    """
    rows = write_once(stays_and_draughts(feed.messages(spark, data_dir, fields=[*POSITION_KEYS, "status"]))
                      .select("mmsi", "t", "lat", "lon", "cell").distinct(), "stays")
    cells = port_cells(rows, out_dir or new_work_dir(spark, "port-cells"))
    visits = (rows.groupBy("cell", "mmsi").agg(F.count("*").alias("n")).join(cells, "cell")
              .groupBy("area", "mmsi").agg(F.sum("n").alias("n"))
              .groupBy("area").agg(F.count("*").alias("n_vessels"), F.sum("n").alias("n_positions")))
    sizes = cells.groupBy("area").agg(F.count("*").alias("n_cells"))
    return sizes.join(visits, "area").select(*south_west("area"), "n_cells", "n_vessels", "n_positions")


def draught_changes(reports: DataFrame) -> DataFrame:
    """``mmsi, t, prev_t, deeper``: consecutive draught reports of a vessel that
    differ, with the metres by which it lies deeper. Of reports at one time the last
    in input order counts."""
    last = F.max(F.struct("source_file", "seq", "draught"))["draught"].cast("double").alias("draught")
    reports = reports.where("draught IS NOT NULL").groupBy("mmsi", "t").agg(last)
    return (with_previous(reports, "mmsi", ["t"], ["t", "draught"])
            .select("mmsi", "t", "prev_t", (F.col("draught") - F.col("prev_draught")).alias("deeper"))
            .where("deeper <> 0"))


def port_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where ships load and unload: per port area the vessels whose draught changed
    there, and the number and metres of changes either way.

    A change belongs to the area where the vessel last lay between its two reports.
    Changes without such a stop form one group without an area.
    """
    msgs = feed.messages(spark, data_dir, fields=[*POSITION_KEYS, "status", "draught"])
    rows = write_once(stays_and_draughts(msgs), "stays")
    cells = port_cells(rows, new_work_dir(spark, "port-cells"))
    changes = draught_changes(rows)
    stops = rows.where("cell IS NOT NULL").select("mmsi", "t", "source_file", "seq", "cell")
    looked_up = with_last_report(stops.unionByName(changes, allowMissingColumns=True), "cell")
    # The stop must lie after the earlier of the two reports.
    placed = (looked_up.where("deeper IS NOT NULL")
              .select("mmsi", "deeper", F.when(F.col("report.t") > F.col("prev_t"),
                                               F.col("report.cell")).alias("cell")))
    metres = lambda wanted: F.sum(F.when(wanted, F.abs("deeper")).otherwise(0.0))
    deeper, shallower = F.col("deeper") > 0, F.col("deeper") < 0
    per_cell = placed.groupBy("cell", "mmsi").agg(
        F.count_if(deeper).alias("n_deeper"), F.count_if(shallower).alias("n_shallower"),
        metres(deeper).alias("deeper_m"), metres(shallower).alias("shallower_m"))
    sums = ["n_deeper", "n_shallower", "deeper_m", "shallower_m"]
    return (per_cell.join(cells, "cell", "left")
            .groupBy("area", "mmsi").agg(*[F.sum(c).alias(c) for c in sums])
            .groupBy("area").agg(F.count("*").alias("n_vessels"), *[F.sum(c).alias(c) for c in sums])
            .select(*south_west("area"), "n_vessels", *sums))
