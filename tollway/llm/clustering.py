"""K-means clustering of integer vectors by the Shallot search.

Every vector remembers its nearest and second-nearest centroid with an upper
bound on the distance to the first and a lower bound on the distance to any
other. While the bounds prove that nothing can have changed, no distance is
computed. Otherwise the search starts from the closer of the two remembered
centroids and goes through the other centroids by their distance from it. A
centroid beyond the ball around the start whose radius is the distance to the
start plus the distance to the second best found cannot be among the two
nearest. The ball shrinks with every better centroid found.

Bounds are floating point numbers with a margin. What they leave open is
decided by squared distances in whole numbers, so the result equals that of
comparing every vector with every centroid.

Each round is one pass over the vectors, spread over all tasks. Only sums per
cluster and component leave the tasks, and only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import embeddings, stored

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
# Squared distances between vectors within these limits fit a 64-bit integer.
LARGEST = 1 << 27
_MARGIN = 1e-9
_STATE = "cluster int, second int, upper double, lower double, distance bigint"


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) as vec_id and ``x``, the floor of ``scale`` times each component.

    Vectors that are null, have another number of components, or hold a null or non-finite one are left out.
    """
    each = F.col("embedding").cast("array<double>")
    sound = F.forall(each, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == components) & sound)
    return kept.select("vec_id", F.transform(each, lambda x: F.floor(x * F.lit(float(scale))).cast("bigint")).alias("x"))


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)


def nearest_two(x: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each row of ``x`` with their squared distances, ties to the smaller number.

    ``first`` and ``second`` are two different centroids to start from for each row.
    """
    gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(float))
    near = np.argsort(gaps, axis=1, kind="stable")

    def squared(rows: np.ndarray, j: np.ndarray) -> np.ndarray:
        return ((x[rows] - centroids[j]) ** 2).sum(axis=1)

    rows = np.arange(len(x))
    d1, d2 = squared(rows, first), squared(rows, second)
    swap = (d2 < d1) | ((d2 == d1) & (second < first))
    best, other = np.where(swap, second, first), np.where(swap, first, second)
    least, next_least = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, reach = best.copy(), np.sqrt(least.astype(float))
    for rank in range(len(centroids)):
        ball = (reach[rows] + np.sqrt(next_least[rows].astype(float))) * (1 + _MARGIN) + _MARGIN
        rows = rows[gaps[start[rows], near[start[rows], rank]] <= ball]
        if not len(rows):
            break
        j = near[start[rows], rank]
        new = (j != best[rows]) & (j != other[rows])
        at, j = rows[new], j[new]
        d = squared(at, j)
        wins = (d < least[at]) | ((d == least[at]) & (j < best[at]))
        places = ~wins & ((d < next_least[at]) | ((d == next_least[at]) & (j < other[at])))
        won, placed = at[wins], at[places]
        other[won], next_least[won] = best[won], least[won]
        best[won], least[won] = j[wins], d[wins]
        other[placed], next_least[placed] = j[places], d[places]
    return best, other, least, next_least


def _assign(centroids: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign vectors to ``centroids``, which lie ``moved`` away from where the bounds last saw them (None: no bounds yet)."""
    k, components = centroids.shape
    gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(float))
    clearance = np.where(np.eye(k, dtype=bool), np.inf, gaps).min(axis=1) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), components)
            n = len(x)
            if np.abs(x).max(initial=0) > LARGEST:
                raise ValueError(f"vector components beyond {LARGEST} are not supported")
            if k == 1:
                distance = ((x - centroids[0]) ** 2).sum(axis=1)
                cluster, second, upper, lower = np.zeros(n, int), np.zeros(n, int), np.sqrt(distance), np.full(n, np.inf)
            else:
                if moved is None:
                    cluster, second = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
                    upper, lower = np.full(n, np.inf), np.zeros(n)
                else:
                    cluster, second = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cluster", "second"))
                    upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("upper", "lower"))
                    farthest = np.argsort(moved)[::-1]
                    upper += moved[cluster]
                    lower -= np.where(cluster == farthest[0], moved[farthest[1]], moved[farthest[0]])
                distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
                upper = np.minimum(upper, np.sqrt(distance))
                open_rows = np.flatnonzero(upper * (1 + _MARGIN) + _MARGIN >= np.maximum(lower, clearance[cluster]))
                if len(open_rows):
                    found = nearest_two(x[open_rows], centroids, cluster[open_rows], second[open_rows])
                    cluster[open_rows], second[open_rows], distance[open_rows] = found[:3]
                    upper[open_rows], lower[open_rows] = np.sqrt(found[2]), np.sqrt(found[3])
            state = [pa.array(v, t) for v, t in zip((cluster, second, upper, lower, distance), (pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), *state], ["vec_id", "x", "cluster", "second", "upper", "lower", "distance"])

    return assign


def _cluster_sums(components: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the vectors and the sum of each component of every cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            x, cluster = _matrix(batch.column("x"), components), batch.column("cluster").to_numpy()
            for c in np.unique(cluster).tolist():
                own = x[cluster == c]
                sums[c] = sums.get(c, 0) + own.sum(axis=0)
                counts[c] = counts.get(c, 0) + len(own)
        place = np.tile(np.arange(components, dtype=np.int32), len(sums))
        columns = [
            pa.array(np.repeat(np.array(list(sums), dtype=np.int32), components)),
            pa.array(place),
            pa.array(np.concatenate([*sums.values(), np.zeros(0, dtype=np.int64)]).astype(np.int64)),
            pa.array(np.repeat(np.array(list(counts.values()), dtype=np.int64), components)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total", "n"])

    return add


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([r.x for r in vectors.select("x", lot.alias("lot")).orderBy("lot", "x").limit(clusters).collect()], dtype=np.int64)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """K-means clusters of ``vectors`` (vec_id, x): one row per vector with vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Centroids start as the vectors whose id hashes lowest with ``seed``. Each
    round assigns every vector to the nearest centroid (ties: the smaller
    number) and moves every centroid that has vectors to the floor of their
    mean. ``distance`` is squared. With fewer vectors than ``clusters`` each
    starts one; rows that repeat an id or a vector all take part. An empty table gives
    an empty result. Components beyond 2^27 raise an error, since squared distances would overflow.
    """
    centroids = _first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id").select(
            "vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string"))]
        )
    components = centroids.shape[1]
    state, moved = vectors, None
    for turn in range(rounds + 1):
        state = stored(state.mapInArrow(_assign(centroids, moved), f"vec_id bigint, x array<bigint>, {_STATE}"), f"clusters-{turn}")
        if turn == rounds:
            break
        sums = state.select("x", "cluster").mapInArrow(_cluster_sums(components), "cluster int, place int, total bigint, n bigint")
        totals = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        before = centroids.copy()
        for r in totals.collect():
            centroids[r.cluster, r.place] = int(r.total) // r.n
        moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(float)) * (1 + _MARGIN)
    # One row per cluster.
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    each = [(c, own, sum(inertia.values()), names[c]) for c, own in inertia.items()]
    table = state.sparkSession.createDataFrame(each, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding among 40, after five rounds of k-means."""
    return clustered(integer_vectors(embeddings(spark, root)))
