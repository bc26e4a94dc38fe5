"""Nearest neighbours by largest inner product, with collision-counting hashing.

Vectors are lengthened by one component so that all have the same norm; the
largest inner product is then the smallest distance. Each of a few dozen random
projections keeps a block of vectors in one sorted array. A query looks at a
window around its own projection in every array and counts in how many windows
each vector falls. The windows widen, as if the vectors were hashed anew with
wider cells, until enough vectors collide with the query often enough; those are
verified with exact inner products.

Every task indexes the vectors it reads, block by block, and answers all
queries of a pass from them. Queries travel in passes of bounded size, and only
each block's best answers are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import embeddings

PROJECTIONS = 64
# A vector is verified when it falls into this share of the query's windows.
COLLISION_SHARE = 0.75
# Windows widen until this share of a block, and three times the wanted answers, is verified.
VERIFIED_SHARE = 0.25
# In standard deviations: half the first window, and what each widening adds on both sides. The last of the WIDTHS windows holds everything.
FIRST_HALF = 0.6
WIDENING = 0.15
WIDTHS = 20
QUERIES_AT_ONCE = 256
QUERIES_PER_PASS = 20_000


@dataclass
class Queries:
    """The queries of one pass, their ids, and what all tasks must agree on: the projections and the longest norm."""

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    longest: float


class SortedProjections:
    """Sorted arrays of the projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, directions: np.ndarray, longest: float) -> None:
        rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        projected = (vectors @ directions[:-1] + rest[:, None] * directions[-1]).T
        self.order = np.argsort(projected, axis=1)
        self.values = np.take_along_axis(projected, self.order, axis=1)
        self.spread = float(projected.std(axis=1).mean()) or 1.0

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """For each query, width and projection: where the window begins and ends in the sorted array."""
        halves = self.spread * (FIRST_HALF + WIDENING * np.arange(WIDTHS))
        halves[-1] = np.inf
        edges = np.empty((len(queries), WIDTHS, 2, len(self.values)), dtype=np.int32)
        for at, values in enumerate(self.values):
            middle = queries[:, at, None]
            edges[:, :, 0, at] = values.searchsorted(middle - halves)
            edges[:, :, 1, at] = values.searchsorted(middle + halves, side="right")
        return edges

    def colliding(self, windows: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` vectors, or all, that fall into enough of a query's ``windows``, widened step by step."""
        n = self.order.shape[1]
        if wanted >= n:
            return np.arange(n)
        needed = int(np.ceil(COLLISION_SHARE * len(self.order)))
        counts = np.zeros(n, dtype=np.int64)
        begins = ends = windows[0].mean(axis=0).astype(int).tolist()
        for wider_begins, wider_ends in windows.tolist():
            added = [ids[i:j] for ids, i, j in zip(self.order, wider_begins, begins)]
            added += [ids[i:j] for ids, i, j in zip(self.order, ends, wider_ends)]
            counts += np.bincount(np.concatenate(added), minlength=n)
            begins, ends = wider_begins, wider_ends
            found = np.flatnonzero(counts >= needed)
            if len(found) >= wanted:
                break
        return found


def _best(query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors``. Their scores are summed component by component, so equal vectors score the same."""
    rough = vectors @ query
    if len(ids) > k:
        # The product above may round equal vectors differently, so near ties with the last place stay in.
        close = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max())
        ids, vectors = ids[close], vectors[close]
    scores = (vectors * query).sum(axis=1)
    best = np.lexsort((ids, -scores))[:k]
    return np.full(len(best), query_id), ids[best], scores[best]


def _search(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        dimension = queries.vectors.shape[1]
        aimed = queries.vectors @ queries.directions[:-1]
        # Lengthened vectors have equal norms, so only the direction of a query matters; it is scaled to that norm.
        aimed *= (queries.longest / np.linalg.norm(queries.vectors, axis=1))[:, None]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("vec_id").to_numpy()
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            block = SortedProjections(vectors, queries.directions, queries.longest)
            wanted = int(3 * k + VERIFIED_SHARE * len(ids))
            rows = []
            for start in range(0, len(aimed), QUERIES_AT_ONCE):
                for at, windows in enumerate(block.windows(aimed[start : start + QUERIES_AT_ONCE]), start):
                    near = block.colliding(windows, wanted)
                    near = near[ids[near] != queries.ids[at]]
                    rows.append(_best(queries.ids[at], queries.vectors[at], ids[near], vectors[near], k))
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, is_query: str, k: int = 20, seed: int = 3) -> DataFrame:
    """The ``k`` nearest others found for each row of ``vectors`` (vec_id, embedding) that meets the SQL condition ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. With at most ``k`` others,
    all are returned. Vectors that are null, zero, hold a null or non-finite
    component, or have another length than most, take no part. Equal vectors
    all count. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    double = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), double.alias("vector")).where(finite)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    shapes = valid.groupBy(F.size("vector").alias("dimension")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest"), F.count_if(F.expr(is_query)).alias("queries"))
    shape = shapes.orderBy(F.desc("rows"), "dimension").first()
    schema = "query_id bigint, vec_id bigint, score double"
    found = spark.createDataFrame([], schema)
    if shape is not None:
        valid = valid.where(F.size("vector") == shape["dimension"])
        directions = np.random.default_rng(seed).normal(size=(shape["dimension"] + 1, PROJECTIONS))
        passes = -(-shape["queries"] // QUERIES_PER_PASS)
        for turn in range(passes):
            asked = valid.where(is_query).where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toPandas()
            if len(asked):
                queries = Queries(asked["vec_id"].to_numpy(), np.array(asked["vector"].tolist()), directions, shape["longest"])
                found = found.unionByName(valid.mapInArrow(_search(spark.sparkContext.broadcast(queries), k), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(embeddings(spark, root), "vec_id % 20 = 0")
