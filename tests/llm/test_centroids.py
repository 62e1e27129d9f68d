"""Clusters against plain Python arithmetic, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ballotlens.llm.centroids import PivotSpace, clustered, possible, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def expected(rows, size, clusters, rounds=3):
    usable = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows if usable(v)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centroids = [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = lambda k: sum(d for _, c, d in found if k in (None, c))
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, inertia(k), inertia(None), digest(k)) for i, k, d in found)


@pytest.mark.parametrize("n, size, clusters", [(400, 6, 16), (60, 3, 16), (5, 4, 16), (200, 1, 3)])
def test_clusters_equal_plain_arithmetic(spark, n, size, clusters):
    draw = np.random.default_rng(n)
    rows = [(k, draw.normal(size=size).tolist(), "x", 1) for k in range(n)]
    rows += [(n + k, rows[0][1], "x", 1) for k in range(n // 3)] + [rows[1]] * 3
    rows += [(10_001, None, None, None), (10_002, [], "x", 1), (10_003, [1.0] * (size + 1), "x", 1), (10_004, [None] * size, "x", 1),
             (10_005, [math.nan] * size, "x", 1), (10_006, [math.inf] * size, "x", 1), (10_007, [0.0] * size, "x", 1), (10_008, [-900.25] * size, "x", 1)]
    found = clustered(spark.createDataFrame(rows, SCHEMA), size=size, clusters=clusters)
    assert sorted(map(tuple, found.collect())) == expected(rows, size, clusters)


def test_empty_table(spark):
    found = clustered(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and found.count() == 0


def test_bounds_never_exclude_the_nearest_centroid():
    draw = np.random.default_rng(3)
    for scale in (3, 1000, 2**24):
        points = draw.integers(-scale, scale, (300, 12))
        centroids, pivots = points[:20], points[[0, 1, 1, 2, 3, 4]]
        space = PivotSpace(pivots)
        may = possible(space.apexes(squared_distances(points, pivots)), space.apexes(squared_distances(centroids, pivots)))
        exact = squared_distances(points, centroids)
        assert may[exact == exact.min(axis=1, keepdims=True)].all()
        assert may.mean() < 0.95
