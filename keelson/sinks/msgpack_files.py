"""Writing MessagePack files from DataFrames.

Rows are shuffled so that each output file is written by one task, sorted
within the task, and streamed to a temporary name that is renamed when the
file is complete. A retried task rewrites the same file with the same bytes,
so a retry never duplicates output. The write runs once, eagerly, and the
returned manifest is a pinned table, so later actions never rewrite files.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import pin, ship_package
from keelson.sources.files import filesystem

MANIFEST_SCHEMA = "part bigint, name string, path string, n_records bigint"


def file_name(pattern: str, index) -> str:
    """A pattern with ``%s`` (or ``%d``) replaced by the index in decimal."""
    return pattern % (index,)


def _file_writer(out_dir: str, pattern: str):
    def write(batches):
        filesys, base = filesystem(out_dir)
        filesys.create_dir(base, recursive=True)
        rows = {"part": [], "name": [], "path": [], "n_records": []}
        state = {"part": None, "stream": None, "tmp": None, "n": 0}

        def close():
            if state["stream"] is None:
                return
            state["stream"].close()
            name = file_name(pattern, state["part"])
            final = f"{base}/{name}"
            filesys.move(state["tmp"], final)
            rows["part"].append(state["part"])
            rows["name"].append(name)
            rows["path"].append(f"{out_dir}/{name}")
            rows["n_records"].append(state["n"])
            state["stream"] = None

        for batch in batches:
            parts = batch.column("part").to_pylist()
            raws = batch.column("raw").to_pylist()
            for part, raw in zip(parts, raws):
                if part != state["part"] or state["stream"] is None:
                    close()
                    state["part"] = part
                    state["n"] = 0
                    state["tmp"] = f"{base}/.{file_name(pattern, part)}.{uuid.uuid4().hex}.tmp"
                    state["stream"] = filesys.open_output_stream(state["tmp"])
                state["stream"].write(raw)
                state["n"] += 1
        close()
        if rows["part"]:
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("part", pa.int64()), ("name", pa.string()),
                ("path", pa.string()), ("n_records", pa.int64())]))
    return write


def write_message_files(df: DataFrame, out_dir: str, pattern: str, part: str,
                        order: list, raw: str = "raw") -> DataFrame:
    """Write one MessagePack file per distinct ``part`` value, holding its
    rows' ``raw`` bytes in ``order``; only non-empty parts get a file, named
    ``pattern % part``. Returns the manifest ``part, name, path, n_records``.
    """
    ship_package(df.sparkSession)
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism)
    staged = (df.select(F.col(part).cast("long").alias("part"), F.col(raw).alias("raw"),
                        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
              .repartition(n, "part")
              .sortWithinPartitions("part", *[f"_o{i}" for i in range(len(order))])
              .select("part", "raw"))
    return pin(staged.mapInArrow(_file_writer(out_dir, pattern), MANIFEST_SCHEMA))


def write_rolling(df: DataFrame, out_dir: str, pattern: str, pos: str, cap: int,
                  raw: str = "raw") -> DataFrame:
    """Write rows ordered by the dense position ``pos`` as numbered files of
    at most ``cap`` records: file ``pos div cap``. Every file but the last
    holds exactly ``cap`` records; empty input writes nothing."""
    numbered = df.withColumn("_file_no", F.floor(F.col(pos) / F.lit(cap)))
    return write_message_files(numbered, out_dir, pattern, "_file_no", [pos], raw)
