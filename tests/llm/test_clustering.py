"""Clusters of small made-up vectors against a plain k-means in whole numbers."""

import hashlib
import math
import random

import numpy as np

from tillwright.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int, point int"


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        here = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), c in zip(kept, here) if c == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, n, d) for i, v in kept for d, n in [nearest(v)]]
    sums = [sum(d for _, n, d in found if n == c) for c in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, sums[n], sum(sums), digests[n]) for i, n, d in found)


def test_clusters_equal_plain_search_with_odd_vectors(spark):
    rng = random.Random(3)
    # Halves and quarters are exact and give many ties; repeated vectors share centroids.
    rows = [(i, [rng.randrange(-6, 7) / 4 for _ in range(4)]) for i in range(400)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0, None, 1.0, 1.0]), (504, [math.nan] * 4), (505, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(i, [0.5] * 4) for i in range(600, 700)]
    frame = spark.createDataFrame([(i, v, 9, 9) for i, v in rows], SCHEMA)
    got = clustering.cluster(frame, k=11, rounds=6, size=4)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 11, 6, 4)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.0, 2.0], 0, 0), (None, [0.0, 2.0], 0, 0)], SCHEMA)
    assert sorted(r.distance for r in clustering.cluster(one, size=2).collect()) == [0, 0]
    assert clustering.cluster(one.limit(0), size=2).count() == 0


def test_tree_finds_the_smallest_of_equally_near_centroids():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3, 4, (70, 3)) * 1000
    points = rng.integers(-4000, 4001, (3000, 3)) // 500 * 500
    squares = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    found, best = clustering.VantageTree(centroids).nearest(points)
    assert (found == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
