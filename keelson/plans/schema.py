"""What a schemaless feed really holds."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.plans import feed
from keelson.session import ship_package
from keelson.sources import messages as sm

_COUNTS = pa.schema([("msg_type", pa.int64()), ("key", pa.string()), ("value_type", pa.string()),
                     ("n", pa.int64())])


def _count_keys(batches):
    """Counts per batch; a row without a key counts the maps of its type."""
    for batch in batches:
        found = Counter()
        for raw in batch.column("raw").to_pylist():
            value = mp.decode_one(raw)[1]
            if type(value) is not dict:
                continue
            kind = value.get("type")
            kind = kind if type(kind) is int and -2**63 <= kind < 2**63 else None
            found[kind, None, None] += 1
            found.update((kind, key, mp.type_name(held)) for key, held in value.items()
                         if type(key) is str)
        rows = [(*group, n) for group, n in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(_COUNTS)],
            schema=_COUNTS)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text key per message type with the types of its values: how many
    maps hold it so, and how many maps of that type there are. Tasks count their
    own batches, so only counts are shuffled."""
    ship_package(spark)
    counts = (sm.valid_prefix(feed.frame(spark, data_dir)).select("raw")
              .mapInArrow(_count_keys, "msg_type long, key string, value_type string, n long")
              .groupBy("msg_type", "key", "value_type").agg(F.sum("n").alias("n_messages")))
    totals = counts.where("key IS NULL").select(F.col("msg_type").alias("of_type"),
                                                F.col("n_messages").alias("n_of_type"))
    return (counts.where("key IS NOT NULL")
            .join(totals, F.col("msg_type").eqNullSafe(F.col("of_type")))
            .select("msg_type", "key",
                    F.when(F.col("value_type") == "ext", "extension")
                    .otherwise(F.col("value_type")).alias("value_type"),
                    "n_messages", "n_of_type"))
