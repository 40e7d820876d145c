"""A lasting archive of position reports, one table partition per UTC day.

Receivers overlap and files are delivered late or twice, so the same report
reaches the feed many times. The archive holds each distinct report once, with
its first reception and how often it was received, whatever order files arrive
in and however runs divide them.

A run reads the files that no earlier run has archived and merges their reports
into the days they belong to. Those days are written anew under the run's own
folder; all other days stay as they are. Which run holds a day's current rows
is part of the job's record (``plans.batches``), so a failed run changes
nothing and its retry writes the same rows again. Partitions that a later run
has replaced remain on disk; ``current_days`` names those in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators import fields as of
from keelson.plans import cursor as cur
from keelson.plans import feed
from keelson.plans.batches import BatchLog
from keelson.plans.draught import run_date_today
from keelson.plans.fleet import utc_day
from keelson.session import join_checked, new_work_dir
from keelson.sources import messages as sm

KEYS = ["mmsi", "lat", "lon", "timestamp", "speed", "course"]
VALUES = "day date, t timestamp, mmsi bigint, lat double, lon double, speed double, course double"
COLUMNS = f"source_file string, seq bigint, n_receptions bigint, {VALUES}"
STORED = f"digest string, {COLUMNS}"
UNDATED = "undated"  # partition of reports without a usable timestamp


@dataclass
class ArchiveStore:
    """Where an archive keeps its reports, its record and its days."""
    root: str

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def days(self) -> str:
        return f"{self.root}/days"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"


def receptions(msgs: DataFrame) -> DataFrame:
    """Every position report in ``msgs``, typed, with a ``digest`` of its bytes."""
    found = msgs.where(of.positioned() & of.with_mmsi()).select(
        F.sha2("raw", 256).alias("digest"), "source_file", "seq",
        F.lit(1).cast("long").alias("n_receptions"), fm.text_instant(fm.cell("timestamp")).alias("t"),
        of.vessel_id_number().alias("mmsi"),
        *[fm.as_number(fm.cell(name)).alias(name) for name in ("lat", "lon", "speed", "course")])
    return found.withColumn("day", utc_day("t"))


def merged(reports: DataFrame) -> DataFrame:
    """One row per distinct report: its first reception (by file, then position)
    and the number of all. Equal reports have equal values, so the order in
    which they are merged doesn't matter."""
    first = F.min_by(F.struct("source_file", "seq", *[c.split()[0] for c in VALUES.split(", ")]),
                     F.struct("source_file", "seq"))
    return (reports.groupBy("digest").agg(first.alias("r"), F.sum("n_receptions").alias("n_receptions"))
            .select("digest", "r.*", "n_receptions"))


def partition() -> Column:
    """The name of the partition that a row of ``day`` belongs to."""
    return F.coalesce(F.col("day").cast("string"), F.lit(UNDATED))


def current_days(spark: SparkSession, store: ArchiveStore) -> dict[str, str]:
    """For each day in the archive, the batch that holds its rows."""
    log = BatchLog(spark, store.batches)
    if log.finished().isEmpty():
        return {}
    written = spark.read.schema("utc_day string, number long, batch string").parquet(store.days)
    newest = (join_checked(written, log.finished(), "batch", "left_semi")
              .groupBy("utc_day").agg(F.max_by("batch", "number").alias("batch")))
    return {row["utc_day"]: row["batch"] for row in newest.collect()}  # a row per calendar day


def read_days(spark: SparkSession, store: ArchiveStore, days: dict[str, str]) -> DataFrame:
    """The stored rows of ``days``; no other day's partition is opened."""
    if not days:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(
        *[f"{store.reports}/batch={batch}/utc_day={day}" for day, batch in sorted(days.items())])


def archive(spark: SparkSession, store: ArchiveStore) -> DataFrame:
    """The archive as the last finished run left it."""
    return read_days(spark, store, current_days(spark, store)).select(
        *[c.split()[0] for c in COLUMNS.split(", ")])


def run(spark: SparkSession, frame: DataFrame, listing: DataFrame, store: ArchiveStore,
        fail_after_write: bool = False) -> dict:
    """Archive the files of ``listing`` (``path, mtime``) that are not in it
    yet. Returns the ``batch`` (None if there was nothing to do) and the ``days``
    rewritten. ``fail_after_write`` stops before the commit, the way a lost
    driver would."""
    log = BatchLog(spark, store.batches)
    batch = log.unfinished()
    if batch is None:
        files = log.unprocessed(listing)
        newest = cur.newest_row(files)
        if newest is None:
            return {"batch": None, "days": []}
        batch = log.begin(files, run_date_today(), newest, newest[1])
    arrived = f"{store.root}/arrived/batch={batch.name}"
    msgs = sm.decoded(sm.restrict_to_files(frame, log.files(batch).select("path")), KEYS)
    merged(receptions(msgs)).write.mode("overwrite").parquet(arrived)
    new = spark.read.schema(STORED).parquet(arrived)
    touched = new.select(partition().alias("utc_day")).distinct()
    days = sorted(row["utc_day"] for row in touched.collect())  # a row per calendar day
    held = {day: name for day, name in current_days(spark, store).items() if day in set(days)}
    (merged(new.unionByName(read_days(spark, store, held))).withColumn("utc_day", partition())
     .repartition("utc_day", F.pmod(F.xxhash64("digest"), F.lit(16)))  # a busy day is more than one file
     .write.mode("overwrite").partitionBy("utc_day").parquet(f"{store.reports}/batch={batch.name}"))
    touched.withColumn("number", F.lit(batch.number).cast("long")).repartition(1).write.mode(
        "overwrite").parquet(f"{store.days}/batch={batch.name}")
    if fail_after_write:
        raise RuntimeError(f"run stopped after writing batch {batch.name}")
    log.finish(batch)
    return {"batch": batch.name, "days": days}


def position_archive_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the archive under ``root`` (by default a new one) up to date with
    the feed and return it."""
    store = ArchiveStore(root or new_work_dir(spark, "position-archive"))
    run(spark, feed.frame(spark, data_dir), feed.listing(spark, data_dir), store)
    return archive(spark, store)
