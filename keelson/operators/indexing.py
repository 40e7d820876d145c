"""Dense positions in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, each partition is sorted,
per-partition counts (one row per partition) give each partition's starting
offset, and a row's index is that offset plus its position in the partition.
Range partitioning samples its input, so two separate evaluations could cut
the partitions differently. The rows are therefore written once, each with its
partition and its place there, and both the counts and the positions come from
what was written. Nothing stays cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import keep, write_once

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_index(df: DataFrame, order: list, name: str = "idx",
                partitions: int | None = None, stored=write_once) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (include unique tie-breakers) so that the
    index is fully determined by the data. ``stored`` holds the rows between the
    two steps.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = stored(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off"))


def rank_paths(files: DataFrame, path_col: str = "path", name: str = "file_idx") -> DataFrame:
    """Add the 0-based rank of each path by Unicode code point (Spark compares
    strings by their UTF-8 bytes, which orders code points the same way), so
    ``-10.msgpack`` ranks before ``-2.msgpack``. Paths must be unique."""
    # A listing is small enough to be cached.
    return dense_index(files, [path_col], name, stored=keep).withColumn(name, F.col(name).cast("int"))


def running_total(df: DataFrame, group: str, order: list, value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same
    ``group`` in ``order`` (0 for a group's first row), like a window sum
    partitioned by group, but without holding a group in one task.

    Rows are range-partitioned on (group, order); each partition computes its
    exclusive running sum in Arrow (``mapInArrow``, so rows stay in order and
    are not shuffled again) and is written once; per-partition totals (one row per
    partition) give the offsets of a global running sum; subtracting the
    global sum at each group's first row (a partial aggregate) leaves the
    sum within the group. ``order`` must be a total order within a group.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    from keelson.session import join_checked, ship_package
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    cols = [F.col(group), *[F.col(c) if isinstance(c, str) else c for c in order]]
    ranged = (df.withColumn("_rt_w", F.col(value).cast("long"))
              .repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_rt_pid", F.spark_partition_id()))
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField("_rt_local", T.LongType())])

    def exclusive_sums(batches):
        carried = 0
        for batch in batches:
            w = pc.fill_null(batch.column("_rt_w"), 0)
            inclusive = pc.cumulative_sum(w)
            local = pc.add(pc.subtract(inclusive, w), carried)
            if len(w):
                carried += int(inclusive[-1].as_py())
            yield pa.RecordBatch.from_arrays(batch.columns + [local.cast(pa.int64())],
                                             names=batch.schema.names + ["_rt_local"])

    local = write_once(ranged.mapInArrow(exclusive_sums, schema))
    totals = local.groupBy("_rt_pid").agg(F.coalesce(F.sum("_rt_w"), F.lit(0)).alias("_rt_t"))
    before = Window.orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rt_pid", F.coalesce(F.sum("_rt_t").over(before), F.lit(0)).alias("_rt_off"))
    glob = (local.join(F.broadcast(offsets), "_rt_pid")
            .withColumn("_rt_g", F.col("_rt_off") + F.col("_rt_local")))
    starts = glob.groupBy(group).agg(F.min("_rt_g").alias("_rt_start"))
    out = join_checked(glob, starts, [group], "inner")
    return (out.withColumn(name, (F.col("_rt_g") - F.col("_rt_start")).cast("long"))
            .drop("_rt_w", "_rt_pid", "_rt_local", "_rt_off", "_rt_g", "_rt_start"))
