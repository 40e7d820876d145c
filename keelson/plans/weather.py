"""Weather enrichment of position reports.

Positioned messages (maps holding ``lat``, ``lon`` and ``timestamp``) get
the seven weather parameters interpolated at their place and time (see
``operators.weather``); rows are never dropped for missing weather. The
timestamp text is read as an instant (``YYYY-MM-DD``, ``T`` or a space,
``HH:MM:SS``, optional fraction, optional ``Z`` or offset; none means UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.operators import weather as ow
from keelson.operators.indexing import rank_paths
from keelson.plans import cursor as cur
from keelson.plans import feed
from keelson.plans.batches import BatchLog
from keelson.plans.draught import DraughtStore, finish_batch, next_batch, report_failures
from keelson.session import new_work_dir, path_exists, write_once
from keelson.sinks.msgpack_files import write_message_files
from keelson.sources import messages as sm

OUTPUT = ["source_file", "seq"] + [name for _, name in ow.PARAMETERS]


def weather_tables(spark: SparkSession, data_dir: str) -> tuple:
    return (feed.table(spark, data_dir, "weather_grid"), feed.table(spark, data_dir, "grid_defs"))


def positions(msgs: DataFrame) -> DataFrame:
    """Positioned maps with numeric ``lat``/``lon`` (else null) and instant ``t``."""
    return msgs.where(of.positioned()).select(
        "*", fm.as_number(fm.cell("lat")).alias("lat"), fm.as_number(fm.cell("lon")).alias("lon"),
        fm.text_instant(fm.cell("timestamp")).alias("t"))


def enrich(msgs: DataFrame, grid: DataFrame, defs: DataFrame, parameters=None,
           prepared: list | None = None) -> DataFrame:
    """Positioned messages with one column per parameter (``prepared`` reuses
    cell tables from ``operators.weather.prepare``)."""
    parameters = parameters or [p for p, _ in ow.PARAMETERS]
    names = dict(ow.PARAMETERS)
    return ow.interpolate(positions(msgs), grid, defs, parameters, names=names, prepared=prepared)


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positioned message with the seven interpolated weather values."""
    grid, defs = weather_tables(spark, data_dir)
    msgs = feed.messages(spark, data_dir, fields=["lat", "lon", "timestamp"])
    return enrich(msgs, grid, defs).select(*OUTPUT)


def interpolate_parameter(spark: SparkSession, data_dir: str,
                          parameter: str = "P Pressure") -> DataFrame:
    """One parameter interpolated at each positioned message; one row out per
    row in, column ``value``."""
    grid, defs = weather_tables(spark, data_dir)
    msgs = feed.messages(spark, data_dir, fields=["lat", "lon", "timestamp"])
    out = ow.interpolate(positions(msgs), grid, defs, [parameter], names={parameter: "value"})
    return out.select("source_file", "seq", "value")


def write_enriched(enriched: DataFrame, out_dir: str, pattern: str = "ais-%s.msgpack") -> DataFrame:
    """Write enriched messages as MessagePack, one file per input file (by the
    file's rank), each map with the seven keys added, nil where a value is
    undefined."""
    values = {parameter: F.col(name) for parameter, name in ow.PARAMETERS}
    spliced = enriched.withColumn("out_raw", fm.set_fields(
        F.col("raw"), values, {key: value.isNull() | F.isnan(value) for key, value in values.items()}))
    return write_message_files(spliced, out_dir, pattern, "part", ["seq"], raw="out_raw")


def _job(spark: SparkSession, data_dir: str, files: DataFrame, out_dir: str) -> DataFrame:
    grid, defs = weather_tables(spark, data_dir)
    parts = rank_paths(files.select("path"), name="part")
    batch = sm.restrict_to_files(feed.frame(spark, data_dir), parts)
    msgs = sm.decoded(batch, fields=["lat", "lon", "timestamp"])
    enriched = write_once(enrich(msgs, grid, defs).select(*OUTPUT, "part", "raw"))
    write_enriched(enriched, out_dir)
    report_failures(batch, f"{out_dir}/_quarantine", "weather")
    return enriched.select(*OUTPUT)


def weather_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All message files to weather-enriched position reports written as
    MessagePack (``ais-%s.msgpack``), every original field kept."""
    out_dir = out_dir or new_work_dir(spark, "weather")
    return _job(spark, data_dir, feed.listing(spark, data_dir), out_dir)


def weather_job_incremental(spark: SparkSession, data_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """Weather enrichment of the files not yet processed (the draught job's
    cursor rule). Each batch has a folder of its own under ``out``; it counts as
    done, and the job's cursor advances, only after the write."""
    store = DraughtStore(state_dir or new_work_dir(spark, "weather-incremental"))
    cursors = cur.CursorStore(spark, store.cursor)
    if not path_exists(spark, store.cursor):
        cursors.initialize(feed.cursor_history(spark, data_dir))
    listing = feed.listing(spark, data_dir)
    batch = next_batch(spark, listing, store)
    if batch is None:
        return enrich_weather(spark, data_dir).limit(0)
    out = _job(spark, data_dir, BatchLog(spark, store.batches).files(batch),
               f"{store.root}/out/batch={batch.name}")
    finish_batch(spark, store, batch)
    return out
