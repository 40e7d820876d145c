"""Sorting, merging, top-k and dense indexing.

Global sorts use Spark's range exchange and parallel sort; positions in the
sorted output come from ``dense_index``, never from a single-partition
window. Ties are broken by the input order, which makes every sort stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.indexing import dense_index


def sort_with_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Stable global sort: every row with its 0-based position in ``order``,
    which must end with the input-order columns."""
    return dense_index(df, order, name)


def merge_sorted(left: DataFrame, right: DataFrame, key: list, left_order: list,
                 right_order: list, name: str = "pos") -> DataFrame:
    """Merge two sorted inputs into one sorted output. Among equal keys every
    left row comes first, and each side keeps its own order; nothing is lost
    or repeated.

    ``key`` holds sort expressions over the shared key columns;
    ``left_order``/``right_order`` are each side's own tie-breakers, which
    are brought into the same columns ``_t0, _t1, ...``."""
    def tag(df, side, order):
        return df.select("*", F.lit(side).alias("side"),
                         *[F.col(c).alias(f"_t{i}") for i, c in enumerate(order)])
    both = tag(left, "left", left_order).unionByName(tag(right, "right", right_order))
    ties = [F.col(f"_t{i}") for i in range(len(left_order))]
    out = dense_index(both, [*key, F.col("side"), *ties], name)
    return out.drop(*[f"_t{i}" for i in range(len(left_order))])


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a top-k
    (TakeOrderedAndProject), not a full sort."""
    return df.orderBy(*order).limit(n)


def newest(listing: DataFrame) -> DataFrame:
    """The file with the largest mtime; ties to the smallest path."""
    return top_n(listing, [F.col("mtime").desc(), F.col("path").asc()], 1)


def nulls_last(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def with_previous(df: DataFrame, key: str, order: list, cols: list, prefix: str = "prev_") -> DataFrame:
    """Each row with the ``cols`` of the row before it in ``order`` within the
    same ``key`` (null for a key's first row), like ``lag`` over a window
    partitioned by key, but without holding a key's rows in one task: rows
    get a dense global index over (key, order), and each row is joined to
    the row at the index before it (an equi-join on the index, which spreads
    evenly whatever the key skew)."""
    idx = dense_index(df, [F.col(key).asc_nulls_last(), *order], "_pos")
    before = idx.select((F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_prev_key"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    joined = idx.join(before, "_pos", "left")
    same = F.col(key).eqNullSafe(F.col("_prev_key"))
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    return out.drop("_prev_key")
