"""Reading and listing real MessagePack files.

A MessagePack file has no header or index, so it cannot be split: each file
is opened and cut into values by one task. The listing of paths is spread
over the cluster first, so files are read in parallel. The result is the
message frame ``source_file, seq, offset, raw``; when a file stops decoding,
its undecoded remainder becomes its last row, which the frame's decoding
rules turn into an error (``messages.valid_prefix`` or ``read_tolerant``). A
remainder of many bytes comes in several rows, so a broken file of any size
needs no more memory than a good one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.session import ship_package

FRAME_SCHEMA = "source_file string, seq bigint, offset bigint, raw binary, valid boolean"
_BATCH_ROWS = 4096
_BATCH_BYTES = 32 << 20


def filesystem(path: str):
    """A pyarrow file system and the path inside it (local paths as they are)."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


CHUNK_BYTES = 8 << 20  # read size; memory per file is one chunk plus one value


def split_stream(stream, chunk: int = CHUNK_BYTES, piece: int = CHUNK_BYTES):
    """Cut a stream of concatenated values into ``(seq, offset, raw, valid)``.

    The stream is read in chunks, so a file of any size needs memory for
    about one chunk and one value. When a value does not decode, the last
    items (``valid`` false) hold the undecoded remainder of the file, from
    that offset on, in pieces of at most ``piece`` bytes."""
    buf, base, pos, seq, eof = b"", 0, 0, 0, False

    def refill():
        nonlocal buf, base, pos, eof
        more = stream.read(chunk)
        if not more:
            eof = True
            return False
        buf = buf[pos:] + more
        base += pos
        pos = 0
        return True

    while True:
        if pos >= len(buf) and not refill():
            return
        try:
            end = mp.value_span(buf, pos)
        except mp.DecodeError as exc:
            if exc.kind == mp.TRUNCATED and not eof and refill():
                continue
            offset, rest = base + pos, buf[pos:]
            while rest:
                if len(rest) < piece:
                    rest += stream.read(piece - len(rest))
                yield seq, offset, rest[:piece], False
                seq, offset, rest = seq + 1, offset + len(rest[:piece]), rest[piece:] or stream.read(piece)
            return
        yield seq, base + pos, buf[pos:end], True
        seq += 1
        pos = end


def _split_file(path: str):
    filesys, inner = filesystem(path)
    with filesys.open_input_stream(inner) as f:
        yield from split_stream(f)


def _read_paths(batches):
    cols = {"source_file": [], "seq": [], "offset": [], "raw": [], "valid": []}
    size = 0

    def flush():
        out = pa.RecordBatch.from_pydict(cols, schema=pa.schema([
            ("source_file", pa.string()), ("seq", pa.int64()),
            ("offset", pa.int64()), ("raw", pa.binary()), ("valid", pa.bool_())]))
        for v in cols.values():
            v.clear()
        return out

    for batch in batches:
        for path in batch.column("path").to_pylist():
            for seq, offset, raw, valid in _split_file(path):
                cols["source_file"].append(path)
                cols["seq"].append(seq)
                cols["offset"].append(offset)
                cols["raw"].append(raw)
                cols["valid"].append(valid)
                size += len(raw)
                if len(cols["seq"]) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield flush()
                    size = 0
    if cols["seq"]:
        yield flush()


def read_message_files(paths: DataFrame) -> DataFrame:
    """The message frame of the files named in column ``path``, with
    ``offset`` and ``valid`` (false only on a file's undecodable remainder).

    Paths are spread round-robin so that each task opens a share of them."""
    ship_package(paths.sparkSession)
    spark = paths.sparkSession
    spread = paths.select("path").repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(_read_paths, FRAME_SCHEMA)


def list_directory(spark: SparkSession, directory: str, recursive: bool = True) -> DataFrame:
    """Files under ``directory`` with their size and modification time in
    float seconds: ``path, mtime, length``. Only the listing is read, never
    the content (names with colons are fine this way)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    listing = reader.load(directory).select(
        "path", (F.col("modificationTime").cast("double")).alias("mtime"), "length")
    return listing


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """All files below ``directory``: ``path`` relative to it, ``mtime`` in
    seconds to the microsecond and ``length``. No file is opened. Folders are
    listed by tasks, once there are enough of them to share out."""
    ship_package(spark)
    filesys, base = filesystem(directory)
    base = base.rstrip("/")
    found, folders = [], [base]
    while folders and len(folders) < spark.sparkContext.defaultParallelism:
        inside = [entry for folder in folders for entry in _entries(filesys, folder, False)]
        found += [_listed(entry, base) for entry in inside if entry.is_file]
        folders = [entry.path for entry in inside if not entry.is_file]

    def listed(batches):
        filesys, _ = filesystem(directory)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                rows = [_listed(entry, base) for entry in _entries(filesys, folder, True)
                        if entry.is_file]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows) if rows else ([], [], []), (pa.string(), pa.float64(), pa.int64()))],
                    ["path", "mtime", "length"])

    schema = "path string, mtime double, length bigint"
    top = spark.createDataFrame(found, schema)
    if not folders:
        return top
    rest = spark.createDataFrame([(folder,) for folder in folders], "folder string")
    return top.unionByName(rest.repartition(len(folders)).mapInArrow(listed, schema))


def _entries(filesys, folder: str, recursive: bool) -> list:
    from pyarrow import fs
    return filesys.get_file_info(fs.FileSelector(folder, recursive=recursive))


def _listed(entry, base: str) -> tuple:
    return entry.path[len(base) + 1:], round(entry.mtime_ns / 1000) / 1e6, entry.size
