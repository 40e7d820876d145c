"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), where
    ``component`` is the smallest node reachable.

    Each round a node takes the smallest label among its neighbours' and its
    own, then the label of that label, so long chains shorten by half and more.
    It ends when a round changes nothing.
    """
    both = tables.materialise(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"))
    labels = tables.materialise(labels, "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("component").alias("old"),
                         F.least("component", "near").alias("component")))
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = tables.materialise(
            lower.join(jump, "component", "left")
            .select("node", "old", F.coalesce("next", "component").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
