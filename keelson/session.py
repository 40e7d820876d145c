"""Session helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest cached size a side may have to be broadcast; beyond it joins shuffle.
BROADCAST_MAX_BYTES = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job state.

    It is read from ``spark.checkpoint.dir``. In local mode, where nothing is
    configured, a fresh folder is made and set, so that tests can run; on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="keelson-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its cached
    rows take at most ``BROADCAST_MAX_BYTES``; otherwise a shuffle join.

    ``small`` should be cheap to evaluate (an aggregate or a listing); it is
    kept (``keep``) so that its measured size is that of the rows joined.
    """
    small = keep(small)
    size = small._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size <= BROADCAST_MAX_BYTES:
        return big.join(F.broadcast(small), on, how)
    return join_shuffled(big, small, on, how)


def join_shuffled(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two large sides by a shuffle. Spark takes the content of message files
    to be as small as the list of their paths, and would otherwise collect it in
    the driver to broadcast it."""
    return left.join(right.hint("merge"), on, how)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer
    partitions (a small input in one Parquet row group), so that Python
    decoding runs in parallel. Large inputs already have enough partitions
    and are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _own(df: DataFrame) -> DataFrame:
    """``df`` with a plan of its own. Spark serves any equal plan from a cached
    one, and knows a Parquet folder by its path only; without this, a query
    would get rows cached before new files arrived."""
    return df.where(F.lit(uuid.uuid4().hex).isNotNull())


def keep(df: DataFrame) -> DataFrame:
    """Cache a small, deterministic result (an aggregate or a listing) and
    count it. A lost copy is recomputed from its lineage with the same rows."""
    if getattr(df, "_keelson_rows", None) is not None:
        return df
    df = _own(df).persist(StorageLevel.MEMORY_AND_DISK)
    df._keelson_rows = df.count()
    return df


def write_once(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write rows that several steps read to the shared folder, once, and read
    them back. Each step then reads only the columns it needs, nothing stays in
    the executors' memory after a job, and a lost executor costs no more than
    its running tasks."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    if getattr(df, "_keelson_rows", None) is not None:
        return df
    shared_dir(df.sparkSession)
    pinned = df.checkpoint(eager=True)
    pinned._keelson_rows = pinned.count()
    return pinned


_SHIPPED: set = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers in local mode.

    The package is zipped into the shared folder once per application and
    added with ``addPyFile``. On a cluster, ship it with ``--py-files`` (or
    install it on the nodes) instead; nothing is written then.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_dir(spark).removeprefix('file:')}/pyfiles-{uuid.uuid4().hex[:8]}"
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "keelson.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
