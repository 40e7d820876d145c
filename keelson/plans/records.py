"""Jobs over bare string records: distribution, sorting and sorted files.

Records are compared by Unicode code point (Spark's string order); equal
values keep their input order (``rec_id``), which makes every sort stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.operators.indexing import dense_index
from keelson.operators.grouping import grouped_positions
from keelson.operators.ordering import sort_with_positions
from keelson.plans import feed
from keelson.session import join_checked, join_shuffled, new_work_dir
from keelson.sinks.msgpack_files import write_rolling
from keelson.sources import messages as sm
from keelson.sources.files import read_message_files

FILE_CAP = 2000  # records per output file
N_PARTS = 4  # partitions of a distributed sequence


def distribute(df: DataFrame, order: list, n_parts: int = N_PARTS, name: str = "part") -> DataFrame:
    """Spread an ordered sequence over ``n_parts`` contiguous, nearly equal
    partitions: with ``size = ceil(n / n_parts)``, the record at position i
    goes to partition ``i div size``, so partitions keep the order."""
    idx = dense_index(df, order, "_i")
    size = max(1, -(-idx.count() // n_parts))
    return idx.withColumn(name, F.floor(F.col("_i") / size).cast("int")).drop("_i")


def from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records in rec_id order spread over four contiguous partitions."""
    recs = feed.hex_records(spark, data_dir).select("rec_id", "value")
    return distribute(recs, [F.col("rec_id")]).select("rec_id", "value", "part")


def sort_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending, stable, duplicate-keeping sort of all records."""
    recs = feed.hex_records(spark, data_dir).select("rec_id", "value")
    out = sort_with_positions(recs, [F.col("value"), F.col("rec_id")], "pos")
    return out.select("pos", "rec_id", "value")


def sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input partition (``part``) sorted on its own: records keep their
    partition, and ``pos_in_part`` is the position inside it. Computed from a
    global (part, value, rec_id) order, so a large partition is sorted by
    many tasks rather than one."""
    recs = feed.hex_records(spark, data_dir)
    out = grouped_positions(recs, "part", [F.col("value"), F.col("rec_id")], "pos_in_part")
    return out.select("part", "pos_in_part", "rec_id", "value")


def write_messages_rolling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records in rec_id order written as numbered MessagePack files of at
    most 2,000 records; one manifest row per file."""
    out_dir = out_dir or new_work_dir(spark, "rolling")
    recs = feed.hex_records(spark, data_dir).select("rec_id", "value")
    ordered = (dense_index(recs, [F.col("rec_id")], "pos")
               .withColumn("raw", fm.encode_text(F.col("value"))))
    write_rolling(ordered, out_dir, "records-%s.msgpack", "pos", FILE_CAP)
    file_no = F.floor(F.col("pos") / FILE_CAP).cast("int")
    return (ordered.groupBy(file_no.alias("file_no"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("rec_id").alias("first_rec_id"),
                 F.max("rec_id").alias("last_rec_id")))


def merge_sort_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort the records into numbered files of at most 2,000 records, then
    read the files back as one sorted sequence.

    The files hold bare strings; reading them in file order gives the sorted
    values, and a record's position is ``file_no * 2000 + seq``. ``rec_id``
    is matched back by position from the sort itself."""
    out_dir = out_dir or new_work_dir(spark, "merge-sort")
    recs = feed.hex_records(spark, data_dir).select("rec_id", "value")
    ordered = (sort_with_positions(recs, [F.col("value"), F.col("rec_id")], "pos")
               .withColumn("raw", fm.encode_text(F.col("value"))))
    manifest = write_rolling(ordered, out_dir, "sorted-%s.msgpack", "pos", FILE_CAP)
    back = sm.valid_prefix(read_message_files(manifest.select("path")))
    files = manifest.select(F.col("path").alias("source_file"), F.col("part").alias("file_no"))
    read = (join_checked(back, files, "source_file")
            .select((F.col("file_no") * FILE_CAP + F.col("seq")).alias("pos"),
                    fm.decode_text(F.col("raw")).alias("value"),
                    F.col("file_no").cast("int").alias("file_no")))
    return (join_shuffled(read, ordered.select("pos", "rec_id"), "pos")
            .select("pos", "rec_id", "value", "file_no"))
