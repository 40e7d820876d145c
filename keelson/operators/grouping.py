"""Grouping and aggregation of messages.

Aggregates use Spark's partial (map-side) aggregation, so a hot key such as a
shuttle ferry sending a tenth of all messages is reduced in every task before
the shuffle. Where a result must hold a whole group in one row (a list of
members), the list is built with ``collect_list`` and ordered with a native
``array_sort``; ``grouped_positions`` gives the same information as flat rows
with no group held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.indexing import dense_index
from keelson.session import join_checked


def grouped_positions(df: DataFrame, key: str, order: list, name: str = "pos_in_group") -> DataFrame:
    """Flat form of a grouping: every row with its 0-based position inside its
    key's group. A dense index over (key, order) minus the group's first index
    (a partial aggregate), so no group is gathered in one task."""
    idx = (dense_index(df, [F.col(key).asc_nulls_last(), *order], "_gidx")
           .withColumn("_kn", F.col(key).isNull())
           .withColumn("_kv", F.coalesce(F.col(key).cast("string"), F.lit(""))))
    starts = idx.groupBy("_kn", "_kv").agg(F.min("_gidx").alias("_start"))
    joined = join_checked(idx, starts, ["_kn", "_kv"], "inner")
    return (joined.withColumn(name, F.col("_gidx") - F.col("_start"))
            .drop("_gidx", "_start", "_kn", "_kv"))
