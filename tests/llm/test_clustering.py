"""Clusters of vectors against a plain loop in whole numbers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import clustering, jobs


def plain_clusters(vectors, k=16, rounds=3):
    """``vectors``: list of (vec_id, components)."""
    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(own) for column in zip(*own)] if own else c
                     for own, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == own) for own in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, d, c in found)


def rows(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<double>")


def test_clusters_of_the_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = sorted(tuple(row) for row in jobs.cluster_embeddings(spark, small_dir).collect())
    assert found == plain_clusters([tuple(row) for row in table.collect()])


def test_odd_vectors_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-2, 3, 64).astype(float).tolist()) for i in range(40)]
    vectors += vectors[:7]                                   # repeated rows
    vectors += [(50 + i, vectors[0][1]) for i in range(20)]  # equal vectors
    vectors += [(100, None), (101, []), (102, [1.0] * 63), (103, [None] + [1.0] * 63),
                (104, [float("nan")] + [1.0] * 63), (105, [float("inf")] * 64), (106, [0.0] * 64),
                (107, [3e8] * 64), (108, [-1e7] * 64)]
    found = sorted(tuple(row) for row in clustering.cluster(rows(spark, vectors)).collect())
    assert found == plain_clusters(vectors)


def test_distances_beyond_a_long_are_null(spark):
    vectors = [(i, [float(i)] * 64) for i in range(4)] + [(9, [1e30] * 64), (10, [3e30] * 64)]
    found = clustering.cluster(rows(spark, vectors), k=1).collect()
    assert len(found) == 6 and {row["distance"] for row in found} == {None}
    assert {row["inertia"] for row in found} == {None}


def test_few_and_no_vectors_and_clashing_columns(spark):
    table = rows(spark, [(1, [1.0] * 64), (2, [2.0] * 64)])
    found = sorted(tuple(row) for row in clustering.cluster(table).collect())
    assert [row[1:3] for row in found] and {row[2] for row in found} == {0}
    more = table.select("*", F.lit("x").alias("known"), F.lit("y").alias("cluster"))
    assert sorted(tuple(row) for row in clustering.cluster(more).collect()) == found
    assert clustering.cluster(table.limit(0)).collect() == []


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_pivots_save_distances_and_lose_nothing(spread):
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (12, 64))
    points = centres[rng.integers(0, 12, 500)] + np.round(rng.normal(0, spread, (500, 64))).astype(int)
    pivots = centres[:8]
    choice, best, computed = clustering.nearest(points, clustering.to_pivots(points, pivots), centres, pivots)
    every = ((points[:, None] - centres) ** 2).sum(-1)
    assert (choice == every.argmin(1)).all() and (best == every.min(1)).all()
    assert computed < every.size / 2
