"""Near-duplicate documents: an exact Jaccard join of word shingle sets by grouped prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. Put every set in one common order, rare shingles
first: two sets that link must then share a shingle among the first quarter of
each. So only these prefixes are matched.

1. Documents with equal sets form one class, classes with equal size and prefix
   one group. Each group matches once for all its members.
2. Of the groups that share a prefix shingle, the one with the fewest rare
   shingles is the pivot, most likely the text the others were copied from. All
   members are verified against it, which ties most copies together with a
   number of comparisons that grows with the group, not with its square.
3. Groups that share a prefix shingle but are not yet connected are expanded to
   members, matched with each other and verified.

In both steps the places of a shared shingle in the two ordered sets bound what
the sets can have in common, if it is the first one they share. Pairs that meet
only at places too late for the threshold are left out. So are pairs that differ
too much in a short bitmap of each set, which never shows more differences than
there are. Whole sets are compared only for the pairs that remain.

The order of shingles decides how many pairs are compared, never which link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import sized_broadcast
from ..sources.tables import documents
from .components import link_groups
from .tables import ROW, numbered, stored
from .text_arrays import WordHasher, text_slices

# Shingles in more than this many sets count as frequent and are ordered by frequency, after all others.
RARE_SETS = 8
# The most frequent shingles, this many at most, are sent to every task (12 bytes each).
MAX_FREQUENT = 1_000_000
COMPONENT = "_component"


def _frequency_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of each shingle, as one number."""
    return shingles % np.uint64(buckets) << np.uint64(32) | shingles >> np.uint64(32)


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted keys and set counts of the most frequent shingles of all texts, and the number of buckets in the keys."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        held: list[np.ndarray] = []

        def dealt() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held)) if held else np.zeros(0, dtype=np.uint64)
            cuts = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            low = keys.astype(np.uint32)
            parts = [(b, low[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int32()), pa.array([x for _, x in parts], pa.binary())], ["bucket", "keys"]
            )

        for batch in batches:
            for part in text_slices(batch, "text"):
                held.append(_frequency_keys(np.concatenate(list(hasher.shingle_sets(part.column("text")))), buckets))
                if sum(map(len, held)) > 4_000_000:
                    yield dealt()
        yield dealt()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for bucket, keys in zip(batch.column("bucket").to_pylist(), batch.column("keys").to_pylist()):
                held.setdefault(bucket, []).append(np.frombuffer(keys, dtype=np.uint32))
        for bucket, parts in held.items():
            keys, sets = np.unique(np.concatenate(parts), return_counts=True)
            often = sets > RARE_SETS
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[often].astype(np.int64) | bucket << 32), pa.array(sets[often].astype(np.int64))], ["key", "sets"]
            )

    counted = (
        texts.select("text")
        .mapInArrow(deal, "bucket int, keys binary")
        .repartition(buckets, "bucket")
        .mapInArrow(count, "key bigint, sets bigint")
    )
    counted = stored(counted.withColumn("level", F.floor(F.log2("sets") * 8)), "frequent-shingles")
    # How many shingles there are per level of frequency tells from which level on all of them fit.
    room, least = MAX_FREQUENT, None
    for level, n in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= n
        if room < 0:
            break
        least = level
    table = counted.where(F.col("level") >= F.lit(least)).select("key", "sets").toPandas().sort_values("key")
    return table["key"].to_numpy(np.uint64), table["sets"].to_numpy(np.int32), buckets


def prefix_length(size: int) -> int:
    """How many first shingles of a set must meet those of any set that links with it."""
    return size - -(-3 * size // 4) + 1


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of a set, with about one bit per shingle: whether an odd number of shingles fall on it.

    Two bitmaps of equal length differ in at most as many bits as their sets
    differ in shingles. A bitmap twice as long becomes comparable by combining its halves with XOR.
    """
    length = max(64, 1 << (len(shingles) - 1).bit_length())
    hits = np.bincount((shingles % np.uint64(length)).astype(np.int64), minlength=length)
    return np.packbits((hits & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _profile(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, buckets = frequent.value
        hasher, seen = WordHasher(), set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for found in hasher.shingle_sets(part.column("text")):
                    n = len(found)
                    if not n:
                        rows.append((0, None, None, None, None, None))
                        continue
                    often = np.zeros(n, dtype=np.int32)
                    if len(keys):
                        wanted = _frequency_keys(found, buckets)
                        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        often = np.where(keys[at] == wanted, counts[at], 0)
                    ordered = found[np.argsort(often, kind="stable")] if often.any() else found
                    prefix = ordered[: prefix_length(n)].view(np.int64)
                    group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n) - (1 << 63)
                    rows.append((n, xxhash.xxh3_128_digest(found.tobytes()), group, int(100 * (often == 0).mean()), None if group in seen else prefix, parity_bits(found)))
                    seen.add(group)
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(ROW),
                        part.column("doc_id"),
                        pa.array(columns[0], pa.int64()),
                        pa.array(columns[1], pa.binary()),
                        pa.array(columns[2], pa.int64()),
                        pa.array(columns[3], pa.int32()),
                        pa.array(columns[4], pa.list_(pa.int64())),
                        pa.array(columns[5], pa.list_(pa.int64())),
                    ],
                    [ROW, "doc_id", "n", "digest", "group", "rare", "prefix", "bits"],
                )

    return profile


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = [s.view(np.int64) for s in hasher.shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column(ROW), pa.array(sets, pa.list_(pa.int64()))], ["class", "shingles"])


def _halved(bits: Column) -> Column:
    half = (F.size(bits) / 2).cast("int")
    return F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _alike(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose bitmaps do not rule out a link.

    Sets that link differ in at most a seventh of their summed sizes. Their
    sizes are so close that one bitmap is at most twice as long as the other.
    """
    both = sized_broadcast(pairs).join(profiles.select(F.col(ROW).alias("a"), F.col("n").alias("n"), F.col("bits").alias("x")), "a").join(
        profiles.select(F.col(ROW).alias("b"), F.col("n").alias("m"), F.col("bits").alias("y")), "b"
    )
    x = F.when(F.size("x") > F.size("y"), _halved(F.col("x"))).otherwise(F.col("x"))
    y = F.when(F.size("y") > F.size("x"), _halved(F.col("y"))).otherwise(F.col("y"))
    differing = F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    return both.where(7 * differing <= F.col("n") + F.col("m")).select("a", "b")


def _verified(texts: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose whole shingle sets link, from the text of the row that names each class."""
    pairs = stored(_alike(stored(pairs, "candidate-pairs"), profiles), "alike-pairs")
    # One number per row: broadcast while there are few, so that the texts need no shuffle.
    named = sized_broadcast(stored(pairs.select(F.col("a").alias(ROW)).union(pairs.select("b")).distinct(), "candidate-classes"))
    sets = stored(texts.join(named, ROW, "left_semi").select(ROW, "text").mapInArrow(_shingle_arrays, "class bigint, shingles array<bigint>"), "shingle-sets")
    both = sized_broadcast(pairs).join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y")).cast("bigint")
    linked = both.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("sizes"))
    return stored(linked.where(100 * F.col("common") >= 75 * (F.col("sizes") - F.col("common"))).select("a", "b"), "links")


def _can_link(n: Column, at: Column, m: Column, other_at: Column) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can link if the first shingle they share is at these places, from 0.

    They link when they have at least 3/7 of the summed sizes in common.
    """
    return 7 * F.least(n - at, m - other_at) >= 3 * (n + m)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, the row number ``_row_number`` and ``_component``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included. Where ids repeat, unconnected documents can have the same one;
    ``_component``, a row number, tells them apart. It is null without shingles. A text of one to four words has one shingle of all its words; a
    text without words, or null, has none and links with nothing. Rows that
    repeat an id or a text are separate documents. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = numbered(docs).select("doc_id", "text", ROW)
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts))
    profiles = stored(
        texts.select(ROW, "doc_id", "text").mapInArrow(
            _profile(frequent),
            f"{ROW} bigint, doc_id bigint, n bigint, digest binary, group bigint, rare int, prefix array<bigint>, bits array<bigint>",
        ),
        "shingle-profiles",
    )
    classes = stored(
        profiles.where("n > 0")
        .groupBy("digest")
        .agg(F.min(ROW).alias("class"), F.min("doc_id").alias("first_doc"), F.min("n").alias("n"), F.min("group").alias("group")),
        "shingle-classes",
    )

    postings = profiles.where(F.col("prefix").isNotNull()).select("group", "n", "rare", F.posexplode("prefix").alias("at", "shingle"))
    by_shingle = Window.partitionBy("shingle").orderBy("rare", "group")
    met = postings.select(
        "shingle",
        "group",
        "n",
        "at",
        F.first(F.struct("group", "n", "at")).over(by_shingle).alias("pivot"),
        F.lead("group").over(by_shingle).alias("next"),
    )
    shared = stored(
        met.where((F.col("pivot.group") != F.col("group")) | (F.col("next") != F.col("group"))).drop("next"), "shared-prefix-shingles"
    )

    # Members of a group with several classes meet the group's first class as their pivot.
    first_class = classes.groupBy("group").agg(F.min("class").alias("b"))
    to_pivot = (
        shared.where((F.col("pivot.group") != F.col("group")) & _can_link(F.col("n"), F.col("at"), F.col("pivot.n"), F.col("pivot.at")))
        .select("group", F.col("pivot.group").alias("pivot"))
        .distinct()
        .unionByName(classes.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("group", F.col("group").alias("pivot")))
    )
    pivot_pairs = (
        to_pivot.join(classes.select("group", F.col("class").alias("a")), "group")
        .join(first_class.withColumnRenamed("group", "pivot"), "pivot")
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
    )
    links = _verified(texts, profiles, pivot_pairs)
    tied = _components(links)

    members = shared.select("shingle", "group", "at").distinct().join(classes.select("group", "class", "n"), "group").join(tied, "class", "left")
    members = members.select("shingle", "at", "class", "n", F.coalesce("component", "class").alias("component"))
    # Of three or more classes in one group, two can link without linking with the first.
    crowded = classes.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 2")
    members = members.unionByName(
        classes.join(crowded, "group", "left_semi").join(tied, "class", "left").select(F.col("group").alias("shingle"), F.lit(0).alias("at"), "class", "n", F.coalesce("component", "class").alias("component"))
    )
    mixed = members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = stored(members.join(mixed.select("shingle"), "shingle", "left_semi"), "unconnected-members")
    # The smaller set of a pair that links meets the other within its first seventh.
    one, other = open_members.where(F.col("n") >= 7 * F.col("at")).alias("one"), open_members.alias("other")
    cross_pairs = (
        one.join(
            other,
            (F.col("one.shingle") == F.col("other.shingle"))
            & (F.struct("one.n", "one.class") < F.struct("other.n", "other.class"))
            & (F.col("one.component") != F.col("other.component"))
            & _can_link(F.col("one.n"), F.col("one.at"), F.col("other.n"), F.col("other.at")),
        )
        .select(F.col("one.class").alias("a"), F.col("other.class").alias("b"))
        .distinct()
    )
    components = _components(links.unionByName(_verified(texts, profiles, cross_pairs)))

    labelled = classes.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = labelled.join(smallest, "component").select("digest", "component_id", F.col("component").alias(COMPONENT))
    return profiles.select(ROW, "doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), ROW, COMPONENT
    )


def _components(links: DataFrame) -> DataFrame:
    return stored(link_groups(links).select(F.col("member").alias("class"), F.col("group").alias("component")), "link-groups")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all their columns: of connected documents the one with the smallest id stays."""
    rows = numbered(docs)
    found = near_duplicates(rows).where("n_shingles > 0")
    best = found.groupBy(COMPONENT).agg(F.min(F.struct("doc_id", ROW)).alias("best"), F.count(F.lit(1)).alias("rows"))
    dropped = found.join(best.where("rows > 1"), COMPONENT).where(F.col(ROW) != F.col(f"best.{ROW}")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near duplicates of one another, directly or through others."""
    return near_duplicates(documents(spark, root)).drop(ROW, COMPONENT)
