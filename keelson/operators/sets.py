"""Set operations on message frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat(*parts: tuple) -> DataFrame:
    """Concatenate ``(label, frame)`` pairs, keeping every duplicate; each
    row carries its ``side`` label. Columns are matched by name and missing
    ones filled with nulls."""
    out = None
    for label, df in parts:
        tagged = df.select(F.lit(label).alias("side"), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
