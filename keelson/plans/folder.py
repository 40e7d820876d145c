"""Scheduled runs over a folder of real message files.

A run chooses new files from the folder's listing, before it opens any, and
reads each of them once. The messages that an output needs are kept as one
table (``landed``), with the values all outputs read; from it come

* the typed draught table, under the run date,
* the draught-keyed messages as MessagePack files, bytes unchanged,
* the position reports with weather values added, as MessagePack files,
* a report of files that stop decoding, with where and how.

All outputs of a run belong to one batch of the job's record
(``plans.batches``) and count once it is done. A retried run, also on another
day, replaces what the failed one wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.functions import msgpack as mp
from keelson.operators import fields as of
from keelson.operators import weather as ow
from keelson.operators.indexing import rank_paths
from keelson.plans import draught as dj
from keelson.plans import weather as pw
from keelson.plans.batches import BatchLog
from keelson.session import join_checked
from keelson.sinks.msgpack_files import write_message_files
from keelson.sources.files import list_folder, read_message_files

OUTPUTS = {"in_draught": of.vessel_draught, "in_export": of.with_draught, "in_weather": of.positioned}


@dataclass
class FolderStore(dj.DraughtStore):
    """Where the job keeps its outputs, besides those of a draught job."""

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def exported(self) -> str:
        return f"{self.root}/exported"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"


def land(files: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Read the files (``path`` below ``folder``) once, and keep the messages
    that go to an output and the undecodable ends of files."""
    folder = folder.rstrip("/")
    # Ranks name the output files, so a repeated run gives them the same names.
    parts = rank_paths(files.select("path"), name="part").withColumnRenamed("path", "source_file")
    frame = read_message_files(files.select(F.concat(F.lit(f"{folder}/"), "path").alias("path")))
    msgs = fm.decode_frame(frame, {*of.DRAUGHT_KEYS, "lat", "lon", "timestamp"})
    flags = [(F.col("valid") & wanted()).alias(name) for name, wanted in OUTPUTS.items()]
    rows = msgs.select(
        F.substring("source_file", len(folder) + 2, 1 << 30).alias("source_file"), "seq", "offset",
        "valid", "raw", *flags, F.when(~F.col("valid"), F.col("m.status")).alias("problem"),
        *of.draught_columns(), fm.as_number(fm.cell("lat")).alias("lat"),
        fm.as_number(fm.cell("lon")).alias("lon"), fm.text_instant(fm.cell("timestamp")).alias("t"))
    kept = rows.where(F.col("in_draught") | F.col("in_export") | F.col("in_weather") | ~F.col("valid"))
    join_checked(kept, parts, "source_file").write.mode("overwrite").parquet(out_dir)
    return files.sparkSession.read.parquet(out_dir)


def broken_ends(landed: DataFrame) -> DataFrame:
    """Files that stop decoding: ``source_file, failed_seq, offset, n_bytes``
    left undecoded, and ``kind``."""
    first = F.min_by(F.struct("seq", "offset", "problem"), "seq")
    return (landed.where(~F.col("valid")).groupBy("source_file")
            .agg(first.alias("f"), F.sum(F.length("raw").cast("long")).alias("n_bytes"))
            .select("source_file", F.col("f.seq").alias("failed_seq"), "f.offset", "n_bytes",
                    F.when(F.col("f.problem") == mp.TRUNCATED, "truncated").otherwise("invalid")
                    .alias("kind")))


def process(files: DataFrame, folder: str, store: FolderStore, name: str, run_date: str,
            grid: DataFrame, defs: DataFrame) -> dict:
    """Write all outputs of one batch of files; returns the manifests of the
    MessagePack files written, by output."""
    landed = land(files, folder, f"{store.landed}/batch={name}")
    dj.write_dated(landed.where("in_draught").select("source_file", "seq", *of.DRAUGHT_KEYS),
                   store.table, run_date, name)
    exported = write_message_files(landed.where("in_export"), f"{store.exported}/batch={name}",
                                   "draught-%s.msgpack", "part", ["seq"])
    points = landed.where("in_weather").select("part", "source_file", "seq", "raw", "lat", "lon", "t")
    values = ow.interpolate(points, ow.around(grid, defs, points), defs,
                            [parameter for parameter, _ in ow.PARAMETERS], names=dict(ow.PARAMETERS))
    enriched = pw.write_enriched(values, f"{store.enriched}/batch={name}")
    broken_ends(landed).repartition(1).write.mode("overwrite").parquet(
        f"{store.quarantine}/report/batch={name}")
    return {"exported": exported, "enriched": enriched}


def run(spark: SparkSession, folder: str, store: FolderStore, grid: DataFrame, defs: DataFrame,
        run_date: str | None = None, fail_after_write: bool = False) -> dict:
    """One scheduled run over the files of ``folder`` from the store's cursor on,
    the newest held back. Returns ``batch`` (None if there is nothing new),
    ``run_date`` and the manifests. ``fail_after_write`` stops before the
    commit, the way a lost driver would."""
    batch = dj.next_batch(spark, list_folder(spark, folder), store, run_date)
    if batch is None:
        return {"batch": None}
    written = process(BatchLog(spark, store.batches).files(batch), folder, store, batch.name,
                      batch.run_date, grid, defs)
    if fail_after_write:
        raise RuntimeError(f"run stopped after writing batch {batch.name}")
    dj.finish_batch(spark, store, batch)
    return {"batch": batch.name, "run_date": batch.run_date, **written}


def run_named(spark: SparkSession, folder: str, paths: list[str], store: FolderStore, grid: DataFrame,
              defs: DataFrame, run_date: str | None = None) -> dict:
    """The same outputs for named files below ``folder``, whatever their time.
    ``store`` should be one of its own: cursor and record are left alone."""
    files = spark.createDataFrame([(path,) for path in paths], "path string")
    date = run_date or dj.run_date_today()
    return {"batch": "named", "run_date": date,
            **process(files, folder, store, "named", date, grid, defs)}


def processed(spark: SparkSession, store: FolderStore) -> DataFrame:
    """Every message that finished runs have put out, and where it went:
    ``source_file, pos`` (its position in the file), ``in_draught, in_export,
    in_weather``."""
    schema = ("source_file string, seq bigint, valid boolean, in_draught boolean, in_export boolean, "
              "in_weather boolean, batch string")
    finished = BatchLog(spark, store.batches).finished()
    if finished.isEmpty():
        rows = spark.createDataFrame([], schema)
    else:
        rows = join_checked(spark.read.schema(schema).parquet(store.landed), finished, "batch", "left_semi")
    return rows.where("valid").select("source_file", F.col("seq").alias("pos"), *OUTPUTS)
