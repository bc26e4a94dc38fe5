"""K-means by bounds against k-means by comparing everything with everything."""

from __future__ import annotations

import hashlib
import math
import random

from tollway.llm.clustering import clustered, integer_vectors


def _kmeans(vectors, clusters, rounds):
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid hash) rows by brute force."""
    lots = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), x) for i, x in vectors)
    centroids = [x for _, x in lots[:clusters]]
    squared = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    for turn in range(rounds + 1):
        found = [min((squared(x, c), j) for j, c in enumerate(centroids)) for _, x in vectors]
        if turn < rounds:
            for j in range(len(centroids)):
                own = [x for (_, x), (_, c) in zip(vectors, found) if c == j]
                if own:
                    centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    inertia = [sum(d for d, c in found if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (d, c) in zip(vectors, found))


def test_clusters_match_brute_force_with_ties_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-3, 4) / 4 + (i % 5) * (k % 2) for k in range(8)]) for i in range(400)]
    rows += [(500 + i, [0.25] * 8) for i in range(60)] + [(7, rows[7][1])]
    # Left out: nulls, other lengths and values that are not finite.
    odd = [(900, None), (901, [1.0]), (902, [None] + [0.0] * 7), (903, [math.nan] + [0.0] * 7), (904, [-math.inf] + [0.0] * 7), (905, [])]
    frame = spark.createDataFrame([(i, x, i, "x") for i, x in rows + odd], "vec_id bigint, embedding array<double>, cluster bigint, x string")
    vectors = integer_vectors(frame, components=8)
    whole = [(i, [math.floor(256 * v) for v in x]) for i, x in rows]
    assert sorted((r.vec_id, r.x) for r in vectors.collect()) == sorted(whole)
    for clusters, rounds in ((12, 5), (1, 2), (461, 1)):
        assert sorted(map(tuple, clustered(vectors, clusters, rounds).collect())) == _kmeans(whole, clusters, rounds)


def test_an_empty_table_has_no_clusters(spark):
    vectors = integer_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert clustered(vectors).collect() == []
