"""Exact k-means against plain Python, on made-up vectors."""

import hashlib
import math
import random

import pytest

from dermatrix.llm.clustering import cluster_vectors


def plain_k_means(rows, dims, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        cluster = [c for c, _ in assign()]
        for k in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, cluster) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: found for (i, _), found in zip(kept, assign())}, centroids


@pytest.mark.parametrize("dims", [4, 5])
def test_clusters_match_plain_python(spark, frame, dims):
    rng = random.Random(dims)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() / 4 for _ in range(dims)]) for i in range(400)]
    rows += [(400 + i, [0.5] * dims) for i in range(150)]  # many equal vectors
    rows += [(900, None), (901, []), (902, [0.1] * (dims + 1)), (903, [None] * dims), (904, [math.nan] * dims), (905, [math.inf] * dims)]
    vectors = frame([(i, v, -1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, ids string").repartition(4)
    found, table = cluster_vectors(spark, vectors, dims, clusters=6)
    expected, centroids = plain_k_means(rows, dims, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    for r in table.collect():
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_few_vectors_and_none(spark, frame):
    schema = "vec_id long, embedding array<float>"
    found, table = cluster_vectors(spark, frame([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [9.0, 9.0])], schema), 2)
    assert table.count() == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    found, table = cluster_vectors(spark, frame([], schema), 2)
    assert found.count() == table.count() == 0
    with pytest.raises(ValueError, match="must lie within"):
        cluster_vectors(spark, frame([(1, [1e9, 0.0])], schema), 2)
