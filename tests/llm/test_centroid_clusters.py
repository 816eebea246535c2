"""Clusters of made-up vectors against a plain numpy version."""

import hashlib
import math

import numpy as np

from haulwise.llm.centroid_clusters import SIZE, back_transformed, cluster_vectors, nearest, walsh_hadamard

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, seed):
    points = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]

    def assign():
        return {i: min((int(((p - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [points[i] for i, (_, m) in found.items() if m == n]
            if own:
                centroids[n] = np.array([math.floor(int(x) / len(own)) for x in np.sum(own, axis=0)])
    return {(i, n, d) for i, (d, n) in assign().items()}, [list(map(int, c)) for c in centroids]


def test_transform_keeps_distances_and_can_be_undone():
    rng = np.random.default_rng(1)
    x = rng.integers(-(1 << 24), 1 << 24, (50, SIZE))
    found = walsh_hadamard(x)
    assert (back_transformed(found) == x).all() and (found[:, 0] == x.sum(axis=1)).all()
    assert (((found[0] - found[1]) ** 2).sum() == SIZE * ((x[0] - x[1]) ** 2).sum())


def test_nearest_matches_full_comparison_with_ties():
    rng = np.random.default_rng(2)
    x, c = rng.integers(-3, 4, (500, SIZE)), rng.integers(-3, 4, (30, SIZE))
    c[7], c[20], x[:40] = c[3], c[3], c[3]
    number, distance = nearest(walsh_hadamard(x), walsh_hadamard(c))
    full = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    assert (number == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_clusters_match_plain_version(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(i % 5, 0.4, SIZE).tolist()) for i in range(400)]
    good += [(400 + i, [0.25] * SIZE) for i in range(100)] + [(900, [-65_000.0] * SIZE)]
    bad = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [None] * SIZE)]
    bad += [(1004 + i, [x] + [0.0] * (SIZE - 1)) for i, x in enumerate([math.nan, math.inf, -math.inf, 1e30])]
    rows = spark.createDataFrame([(*r, "clash") for r in good + bad], SCHEMA).repartition(4)
    labels, centroids = cluster_vectors(rows, k=12, rounds=3, seed=9)
    expected, places = plain_clusters(good, 12, 3, 9)
    assert set(map(tuple, labels.collect())) == expected and labels.count() == len(good)
    assert [r["centroid"] for r in sorted(centroids.collect())] == places


def test_few_vectors_and_none(spark):
    labels, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0] * SIZE, None), (1, [1.0] * SIZE, None)], SCHEMA))
    assert [tuple(r) for r in labels.collect()] == [(1, 0, 0)] * 2 and centroids.count() == 2
    labels, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert labels.count() == 0 and centroids.count() == 0
