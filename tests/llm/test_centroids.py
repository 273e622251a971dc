"""Clusters against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from skyvault.llm.centroids import Bounds, cluster_vectors, distances, squared

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def plain(rows, clusters, rounds):
    """(id, cluster, squared distance, centroid) for each usable vector, by comparing all pairs."""
    kept = [(i, [max(-2**27, min(2**27, math.floor(64 * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept]


@pytest.mark.parametrize("clusters, rounds", [(16, 3), (3, 1), (500, 2)])
def test_clusters_match_all_pairs(spark, clusters, rounds):
    draw = random.Random(5)
    middles = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(6)]

    def vector():
        return [float(np.float32(m + draw.gauss(0, 0.3))) for m in draw.choice(middles)]

    rows = [(i, vector()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)] + [(3, rows[3][1]), (None, vector()), (None, vector())]
    rows += [(300, None), (301, []), (302, vector()[:63]), (303, vector() + [0.5]), (304, [None] + vector()[1:]),
             (305, [math.nan] + vector()[1:]), (306, [-math.inf] + vector()[1:]), (307, [0.0] * 64), (308, [1e30, -1e30] * 32)]
    found = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), "vec_id", "embedding", clusters, rounds)
    want = plain(rows, clusters, rounds)
    got = found.collect()
    assert sorted([(r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got], key=str) == sorted(want, key=str)
    for r in got:
        assert r["inertia"] == sum(w[2] for w in want)
        assert r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"])


def test_no_usable_vector_gives_an_empty_table(spark):
    found = cluster_vectors(spark.createDataFrame([(1, None, "x", 1), (2, [1.0], "x", 1)], SCHEMA), "vec_id", "embedding")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"] and found.count() == 0


def test_bounds_never_exceed_distances_and_spare_comparisons():
    draw = np.random.default_rng(3)
    pivots = draw.integers(-50, 50, (16, 64))
    centroids = pivots + draw.integers(-5, 6, pivots.shape)
    points = pivots[draw.integers(0, 16, 2000)] + draw.integers(-12, 13, (2000, 64))
    bounds = Bounds(centroids, pivots)
    below = bounds.below(distances(points, pivots))
    exact = np.stack([squared(points, c) for c in centroids], axis=1)
    assert (below <= exact).all()
    assert (below <= exact.min(axis=1, keepdims=True)).mean() < 0.2
