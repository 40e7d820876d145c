"""The draught job: new message files become a typed table of vessel draught
reports, written under the run date, audited, and then the cursor advances.

Order of a run, which makes it safe to retry:

1. resume the batch that a failed run left behind, or else choose the files
   from the cursor on that no finished batch holds, and record them
   (``batches``);
2. decode the batch's files (valid prefix of each), keep maps holding
   ``mmsi`` and ``draught`` and project them onto the 24 typed columns;
3. write them under ``run_date=<day>/batch=<name>``, overwriting only that
   batch's partition (or, with ``replace_day``, the whole day);
4. write the batch's audit rows (newest file, first vessel and first draught
   message) to an audit table kept apart from the cursor;
5. append the newest file to the cursor history and mark the batch as done.

``draught_reports`` reads the table: each file's rows in the last finished batch
that holds it. ``repair`` adds what the table lacks of its folder. An empty
batch writes nothing and leaves existing output untouched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import fields as of
from keelson.plans import cursor as cur
from keelson.plans import feed
from keelson.plans.batches import Batch, BatchLog
from keelson.session import join_checked, new_work_dir, path_exists, write_once
from keelson.sources import messages as sm

AUDIT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("mtime", T.DoubleType()),
])


def run_date_today() -> str:
    """Today's local date as text, taken once per run."""
    return str(dt.date.today())


def draught_rows(frame: DataFrame) -> DataFrame:
    """``source_file, seq`` and the 24 draught columns for every decoded map
    holding keys ``mmsi`` and ``draught``; ``date`` is the timestamp text
    before its first T."""
    return of.project_draught(sm.decoded(frame, fields=of.DRAUGHT_KEYS), date_from_timestamp=True)


def write_dated(rows: DataFrame, out_dir: str, run_date: str, batch: str,
                replace_day: bool = False) -> None:
    """Write a batch under ``run_date=<day>/batch=<id>``. Only that batch's
    partition is replaced (dynamic partition overwrite), so a retried batch
    is present once; ``replace_day`` replaces the day's whole directory."""
    out = rows.withColumn("batch", F.lit(batch))
    if replace_day:
        (out.write.mode("overwrite").partitionBy("batch")
         .parquet(f"{out_dir}/run_date={run_date}"))
        return
    (out.withColumn("run_date", F.lit(run_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "batch").parquet(out_dir))


def read_day(spark: SparkSession, out_dir: str, run_date: str) -> DataFrame:
    """The rows written under one run date (all its batches)."""
    return spark.read.option("basePath", f"{out_dir}/run_date={run_date}").parquet(
        f"{out_dir}/run_date={run_date}")


def vessel_rows(msgs: DataFrame, *values) -> DataFrame:
    """``source_file, seq`` of every decoded map holding ``mmsi``, whether it holds
    ``draught`` too (``has_draught``), and ``values``."""
    return msgs.where(of.with_mmsi()).select(
        "source_file", "seq", of.with_draught().alias("has_draught"), *values)


def audit_rows(vessels: DataFrame, files: DataFrame, newest_path, newest_mtime,
               batch: str) -> DataFrame:
    """Three audit rows for a batch's vessel messages (``vessel_rows``): the newest
    file, and the first message (input order: file by code point, then seq) that
    is a map holding ``mmsi``, and the first holding ``mmsi`` and ``draught``.
    Missing messages give null-filled rows. Both firsts are partial
    aggregates."""
    pos = F.struct("source_file", "seq")
    firsts = vessels.agg(F.min(pos).alias("v"), F.min(F.when(F.col("has_draught"), pos)).alias("d"))
    spark = vessels.sparkSession
    head = spark.createDataFrame(
        [(batch, "newest_file", newest_path, None, newest_mtime)], AUDIT_SCHEMA)
    items = firsts.select(F.inline(F.array(
        F.struct(F.lit("first_vessel_message").alias("item"), F.col("v.source_file").alias("source_file"),
                 F.col("v.seq").alias("seq")),
        F.struct(F.lit("first_draught_message").alias("item"), F.col("d.source_file").alias("source_file"),
                 F.col("d.seq").alias("seq")))))
    mtimes = files.select(F.col("path").alias("source_file"), "mtime")
    rest = (items.join(mtimes, "source_file", "left")
            .select(F.lit(batch).alias("batch"), "item", "source_file", "seq", "mtime"))
    return head.unionByName(rest)


@dataclass
class DraughtStore:
    """Where a draught job keeps its table, audit, cursor and batch log."""
    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/draught"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def cursor(self) -> str:
        return f"{self.root}/cursor"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def next_batch(spark: SparkSession, listing: DataFrame, store: DraughtStore,
               run_date: str | None = None, strict_lower: bool = False,
               include_newest: bool = False, rebuild: bool = False,
               repair: bool = False) -> Batch | None:
    """The batch a run has to process, recorded before any work, or None if
    there are no new files. One that a failed run left behind comes first."""
    log = BatchLog(spark, store.batches)
    left = log.unfinished()
    if left is not None:
        return left
    newest = cur.newest_row(listing)
    if newest is None:
        return None
    lo, hi = cur.bounds(listing, cur.CursorStore(spark, store.cursor).history())
    if rebuild:
        files = listing
    else:
        files = (log.outdated(listing) if repair else log.unprocessed(
            cur.select_between(listing, lo, hi, strict_lower, include_newest), lo))
        if files.isEmpty():
            return None
    after = hi + cur.DRAIN_STEP if include_newest or rebuild else hi
    return log.begin(files, run_date or run_date_today(), newest, after, rebuild)


def finish_batch(spark: SparkSession, store: DraughtStore, batch: Batch) -> None:
    """Advance the cursor, unless it is further on already, and mark the batch
    as done. A stop between the two only repeats the batch."""
    cursors = cur.CursorStore(spark, store.cursor)
    if batch.cursor > cursors.current().first()["mtime"]:
        cursors.append(batch.newest_path, batch.cursor)
    BatchLog(spark, store.batches).finish(batch)


def run(spark: SparkSession, frame: DataFrame, listing: DataFrame, store: DraughtStore,
        run_date: str | None = None, strict_lower: bool = False,
        include_newest: bool = False, replace_day: bool = False, rebuild: bool = False,
        repair: bool = False, fail_after_write: bool = False) -> dict:
    """One incremental run over ``listing`` (``path, mtime``); returns what
    it did: ``batch``, ``files``, ``rows``, ``run_date``.

    ``rebuild`` reads every listed file again; its rows take the place of all
    earlier ones when it is done. ``repair`` reads the files that the table lacks
    or that changed since they were read. ``fail_after_write`` raises after the write
    and before the commit, the way a lost driver would; a rerun then redoes the
    same batch."""
    batch = next_batch(spark, listing, store, run_date, strict_lower, include_newest, rebuild,
                       repair)
    if batch is None:
        return {"batch": None, "files": 0, "rows": 0, "run_date": run_date or run_date_today()}
    files = BatchLog(spark, store.batches).files(batch)
    batch_frame = sm.restrict_to_files(frame, files.select("path"))
    # One decode feeds both the table and the audit. Its typed columns are kept, as
    # decoded messages take many times the room of their files.
    report = F.when(of.with_draught(), F.struct(*of.draught_columns())).alias("report")
    vessels = write_once(vessel_rows(sm.decoded(batch_frame, fields=of.DRAUGHT_KEYS), report), "vessels")
    write_dated(vessels.where("has_draught").select("source_file", "seq", "report.*"), store.table,
                batch.run_date, batch.name, replace_day)
    n_rows = _count_written(spark, f"{store.table}/run_date={batch.run_date}/batch={batch.name}")
    audit_rows(vessels, listing, batch.newest_path, batch.newest_mtime, batch.name).drop(
        "batch").repartition(1).write.mode("overwrite").parquet(f"{store.audit}/batch={batch.name}")
    report_failures(batch_frame, store.quarantine, batch.name)
    if fail_after_write:
        raise RuntimeError(f"run stopped after writing batch {batch.name}")
    finish_batch(spark, store, batch)
    return {"batch": batch.name, "files": files.count(), "rows": n_rows, "run_date": batch.run_date}


def draught_reports(spark: SparkSession, store: DraughtStore) -> DataFrame:
    """The store's draught table: ``source_file, seq``, the 24 columns,
    ``run_date`` and ``batch``. Each file's rows come from the last finished batch
    that holds it."""
    return _rows_held(spark, store, BatchLog(spark, store.batches).holders())


def _rows_held(spark: SparkSession, store: DraughtStore, holders: DataFrame) -> DataFrame:
    """The written rows of each file of ``holders`` (``path, batch``) in its batch."""
    schema = f"source_file string, seq bigint, {of.DRAUGHT_SCHEMA}, run_date string, batch string"
    if not path_exists(spark, store.table):
        return spark.createDataFrame([], schema)
    return join_checked(spark.read.schema(schema).parquet(store.table),
                        holders.select(F.col("path").alias("source_file"), "batch"),
                        ["source_file", "batch"], "left_semi")


def repair(spark: SparkSession, frame: DataFrame, listing: DataFrame, store: DraughtStore,
           run_date: str | None = None) -> DataFrame:
    """Bring a running job's table in line with its folder, the newest files
    included; returns the table with ``change``: ``added`` for rows that it lacked
    before, else ``kept``.

    Only files that the table lacks or that changed since they were read are read.
    They form a batch of their own, whose rows take the place of these files' earlier
    ones, so complete files stay untouched and a failed repair can be repeated. Of
    files that two batches hold, only the later rows count.
    """
    log = BatchLog(spark, store.batches)
    before = write_once(log.holders().select("path", F.col("batch").alias("held")), "holders")
    if log.unfinished() is not None:
        run(spark, frame, listing, store)
    run(spark, frame, listing, store, run_date, repair=True)
    now = join_checked(log.holders(), before, "path", "left")
    same, renewed = now.where("batch <=> held"), now.where("NOT batch <=> held")
    known = _rows_held(spark, store, renewed.select("path", F.col("held").alias("batch"))).select(
        "source_file", "seq", F.lit("kept").alias("change")).distinct()
    return _rows_held(spark, store, same).withColumn("change", F.lit("kept")).unionByName(
        _rows_held(spark, store, renewed).join(known, ["source_file", "seq"], "left")
        .withColumn("change", F.coalesce("change", F.lit("added"))))


def report_failures(frame: DataFrame, out_dir: str, batch: str) -> None:
    """Record the files of a batch that stop decoding (where and how), without
    failing the run; ``sources.messages.quarantine`` gives their undecoded
    remainder when it is needed."""
    if sm.bad_rows(frame)._keelson_rows:
        # One task would keep the buffers of every partition that coalesce gives it.
        report = sm.error_report(frame)
        report.withColumn("batch", F.lit(batch)).repartition(1).write.mode("overwrite").parquet(
            f"{out_dir}/report/batch={batch}")


def _count_written(spark: SparkSession, path: str) -> int:
    """Rows in a written partition; 0 when the batch wrote none."""
    if not path_exists(spark, path):
        return 0
    return spark.read.parquet(path).count()


def new_store(spark: SparkSession, data_dir: str, name: str = "draught-job") -> DraughtStore:
    """A fresh job folder whose cursor history starts from the feed's."""
    store = DraughtStore(new_work_dir(spark, name))
    cur.CursorStore(spark, store.cursor).initialize(feed.cursor_history(spark, data_dir))
    return store


# ------------------------------------------------------------------- jobs

def draught_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """An incremental run; returns the 24 draught columns written for the run
    date."""
    store = new_store(spark, data_dir)
    done = run(spark, feed.frame(spark, data_dir), feed.listing(spark, data_dir), store, run_date)
    if not done["rows"]:
        return spark.createDataFrame([], of.DRAUGHT_SCHEMA)
    return read_day(spark, store.table, done["run_date"]).select(*of.DRAUGHT_KEYS)


def busiest_file(frame: DataFrame) -> str | None:
    """The file with the most rows (ties to the smallest path)."""
    top = (frame.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("source_file")).first())
    return None if top is None else top["source_file"]


def draught_job_named_file(spark: SparkSession, data_dir: str, path: str | None = None,
                           run_date: str | None = None) -> DataFrame:
    """Draught extraction of one named file, whatever its mtime; the cursor is
    neither read nor changed. Without ``path``, the busiest file is used."""
    frame = feed.frame(spark, data_dir)
    path = path or busiest_file(frame)
    run_date = run_date or run_date_today()
    store = DraughtStore(new_work_dir(spark, "draught-named"))
    named = feed.listing(spark, data_dir).where(F.col("path") == F.lit(path)).select("path")
    rows = draught_rows(sm.restrict_to_files(frame, named))
    write_dated(rows, store.table, run_date, "named")
    if not path_exists(spark, f"{store.table}/run_date={run_date}"):
        return spark.createDataFrame([], of.DRAUGHT_SCHEMA)  # no draught report in the file
    return read_day(spark, store.table, run_date).select(*of.DRAUGHT_KEYS)


def draught_backfill(spark: SparkSession, data_dir: str, run_date: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Rebuild the whole draught table from every listed file, the newest
    included, ignoring the cursor, which is then set just past the newest
    mtime. ``root`` names the folder of a running job whose table is to be
    rebuilt; by default a new one is made."""
    store = DraughtStore(root or new_work_dir(spark, "draught-backfill"))
    frame, listing = feed.frame(spark, data_dir), feed.listing(spark, data_dir)
    if BatchLog(spark, store.batches).unfinished() is not None:
        run(spark, frame, listing, store)
    run(spark, frame, listing, store, run_date, rebuild=True)
    return draught_reports(spark, store).select("source_file", "seq", "mmsi", "draught", "date")


def write_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the next incremental batch: newest file, first vessel
    message and first draught message, each with its file's mtime."""
    listing = feed.listing(spark, data_dir)
    history = feed.cursor_history(spark, data_dir)
    files = cur.select_new_files(listing, history)
    top = cur.newest_row(listing)
    frame = sm.restrict_to_files(feed.frame(spark, data_dir), files.select("path"))
    path, mtime = top if top else (None, None)
    rows = audit_rows(vessel_rows(sm.decoded(frame, fields=[])), listing, path, mtime, "next")
    out = new_work_dir(spark, "audit")
    rows.repartition(1).write.mode("append").parquet(out)
    return spark.read.schema(AUDIT_SCHEMA).parquet(out).select("item", "source_file", "seq", "mtime")


def draught_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draught reports of every file, without writing anything:
    ``source_file, seq`` and the 24 draught columns."""
    return draught_rows(feed.frame(spark, data_dir))
