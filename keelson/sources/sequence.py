"""Distributing a small in-memory sequence over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_sequence(spark: SparkSession, values: list, n_parts: int = 4,
                  value_type: T.DataType = T.StringType()) -> DataFrame:
    """Rows ``pos, value, part`` for a local list: with ``size = ceil(n /
    n_parts)`` the value at position i goes to partition ``i div size``, and
    the DataFrame is laid out so that Spark partition ``part`` holds exactly
    those rows, in order. Meant for small driver-side lists (configuration,
    test inputs); large data should use ``plans.records.distribute``."""
    size = max(1, -(-len(values) // n_parts))
    schema = T.StructType([T.StructField("pos", T.LongType()),
                           T.StructField("value", value_type),
                           T.StructField("part", T.IntegerType())])
    rows = [(i, v, i // size) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schema)
    return df.repartitionByRange(n_parts, F.col("part")).sortWithinPartitions("pos")
