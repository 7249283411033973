"""Clusters against distances computed anew in Python's own integers."""

import hashlib
import math

import numpy as np
import pytest

from newslens.llm.moving_centroids import cluster_vectors


def plain(rows, n_clusters, rounds):
    x = [(i, [math.floor(1024 * c) for c in v]) for i, v in rows if v and len(v) == 64 and all(c is not None and math.isfinite(c) for c in v)]
    starts = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in x if i is not None)
    centroids = [v for _, v in starts[:n_clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in x:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    far = [(i, *nearest(v)) for i, v in x]
    total = sum(d for _, d, _ in far)
    return sorted((i, k, d, sum(e for _, e, j in far if j == k), total, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in far)


@pytest.mark.parametrize("n, n_clusters, rounds", [(150, 8, 10), (5, 8, 10), (150, 3, 1)])
def test_equals_plain_integers(spark, n, n_clusters, rounds):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=64) * 0.1 + i % 4).tolist()) for i in range(n)]
    rows += [(900, None), (901, [1.0] * 63), (902, [math.nan] * 64), (903, [None] * 64), (904, [math.inf] * 64), (905, rows[0][1]), (906, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as norm").repartition(5)
    assert sorted(map(tuple, cluster_vectors(df, n_clusters, rounds).collect())) == plain(rows, n_clusters, rounds)


def test_empty_table_and_huge_components(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")).collect()
