import hashlib

import numpy as np

from adfunnel.llm.vector_clusters import cluster_vectors, hilbert_keys, integer_vectors, possible_centroids

SCHEMA = "vec_id long, vector array<double>, id string, place int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def by_hand(ids, points, clusters, rounds):
    """Plain k-means on integers, comparing every vector with every centroid."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:clusters]].copy()
    for last in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        own = distances.argmin(1)
        if last == rounds:
            return sorted((i, int(c), int(d)) for i, c, d in zip(ids, own, distances.min(1)))
        for c in set(own):
            centroids[c] = points[own == c].sum(0) // (own == c).sum()


def test_equals_plain_clustering(spark):
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.normal(m, 0.1, (400, 6)) for m in (-1, 0, 2)])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 600, 0), -vectors[:5] * 1000])  # many copies, far ones
    ids = [*range(len(vectors) - 2), 7, 7]
    ints = integer_vectors(frame(spark, list(zip(ids, vectors.tolist()))), "vec_id", "vector", 6, 64)
    got, _ = cluster_vectors(ints, 6, clusters=9, rounds=3)
    assert sorted(map(tuple, got.collect())) == by_hand(ids, np.floor(vectors * 64).astype(int), 9, 3)


def test_unusable_vectors_take_no_part(spark):
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1.0], [-0.01, 0.99]]
    rows = integer_vectors(frame(spark, list(enumerate(odd))), "vec_id", "vector", 2, 64).collect()
    assert [tuple(r) for r in rows] == [(7, [-1, 63])]


def test_no_vectors_and_few(spark):
    none = integer_vectors(frame(spark, []), "vec_id", "vector", 2, 64)
    assert cluster_vectors(none, 2, 4, 2)[0].count() == 0
    one = integer_vectors(frame(spark, [(3, [1.0, 2.0])]), "vec_id", "vector", 2, 64)
    assert [tuple(r) for r in cluster_vectors(one, 2, 4, 2)[0].collect()] == [(3, 0, 0)]


def test_boxes_leave_only_centroids_that_can_win():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-100, 100, (12, 3))
    left = 0
    for _ in range(200):
        middle = draw.integers(-100, 100, 3)
        inside = middle + draw.integers(-5, 6, (50, 3))
        possible = possible_centroids(inside.min(0), inside.max(0), centroids)
        winners = ((inside[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert set(winners) <= set(possible)
        left += len(possible)
    assert left < 200 * 3


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = 8
    cells = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    keys = hilbert_keys(cells, np.zeros(3, int), np.full(3, side), bits=3)
    path = cells[np.argsort(np.array([int.from_bytes(k, "big") for k in keys]), kind="stable")]
    assert len(set(keys)) == side**3
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
