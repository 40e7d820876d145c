"""User functions over records: per record, one to many, per partition, and
keyed folds with separate partial and combine steps.

These are the slow path (Python), kept to logic that cannot be a Spark
expression. They all run through Arrow batches (``pandas_udf``,
``mapInPandas``, ``applyInPandas``), never row-at-a-time UDFs.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import ship_package


def map_records(fn: Callable, return_type, *cols) -> Column:
    """A per-record function applied to whole Arrow batches: ``fn`` gets one
    pandas Series per column and returns a Series (use it in ``select`` for a
    map and in ``where`` for a predicate)."""
    ship_package()
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map_records(df: DataFrame, fn: Callable, schema: str | T.StructType,
                     keep: list | None = None) -> DataFrame:
    """One record to zero or more: ``fn(row_dict)`` returns an iterable of
    dicts matching ``schema``; ``keep`` columns are repeated on each output
    row. Runs per partition on Arrow batches."""
    ship_package(df.sparkSession)
    keep = keep or []
    names = _names(schema)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                for item in fn(row):
                    rec = {k: row[k] for k in keep}
                    rec.update(item)
                    out.append(rec)
            yield pd.DataFrame(out, columns=names)
    return df.mapInPandas(expand, schema)


def map_partitions(df: DataFrame, fn: Callable, schema: str | T.StructType, *args,
                   resource: Callable | None = None) -> DataFrame:
    """Run ``fn(batches, *args)`` over each partition's iterator of pandas
    batches. ``resource()``, if given, is opened once per partition and
    passed as ``fn(batches, resource, *args)`` (for example a lookup index)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if resource is None:
            yield from fn(batches, *args)
        else:
            yield from fn(batches, resource(), *args)
    return df.mapInPandas(run, schema)


def fold_by_key(df: DataFrame, key: str, zero: Callable[[], dict], seq_op: Callable,
                comb_op: Callable, state_schema: str) -> DataFrame:
    """Keyed fold with separate partial and combine steps.

    ``seq_op(state, row)`` folds one row into a state (a dict), starting from
    ``zero()``; it runs per partition (the partial step), so each task emits
    one state per key it saw. ``comb_op(a, b)`` merges two states; it runs
    after a shuffle on the key (the combine step). A hot key therefore
    reaches the combine step as at most one state per partition. The result
    must not depend on partitioning, so both operations should be
    associative and commutative. Output: ``key`` plus the state columns.
    """
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    out_schema = f"`{key}` {key_type}, {state_schema}"
    names = [key] + _names(state_schema)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                k = None if _missing(k) else k
                states[k] = seq_op(states.get(k) or zero(), row)
        if states:
            yield pd.DataFrame([{key: k, **s} for k, s in states.items()], columns=names)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = None if _missing(row[key]) else row[key]
                s = {n: row[n] for n in names[1:]}
                states[k] = s if k not in states else comb_op(states[k], s)
        if states:
            yield pd.DataFrame([{key: k, **s} for k, s in states.items()], columns=names)

    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism)
    partials = df.mapInPandas(partial, out_schema)
    # The combine step: all partial states of a key meet in one task after a
    # shuffle on the key; each task then merges its keys' states.
    return partials.repartition(n, key).mapInPandas(combine, out_schema)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def _names(schema) -> list:
    if isinstance(schema, T.StructType):
        return schema.fieldNames()
    return T._parse_datatype_string(schema).fieldNames()
