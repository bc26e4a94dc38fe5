"""Mixing sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length.
The mix is laid out in shards of equal size. How many slots of a shard each
source fills is drawn by lot, such that the sum over all shards meets the target.
The slots of a source, numbered through all shards, are mapped to its blocks by a
pseudorandom permutation of the block numbers, a new one for each pass over the
source. Joining slots and blocks by number gives the pieces of documents that the
mix takes.

Everything is DataFrame expressions over narrow rows; texts are read once to
count words and once more only where mixed texts are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import ROW, numbered, stored
from .words import word_count, words_from, words_with_gaps

WEIGHTS = (1.0, 2.0, 3.0)
MAX_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
# Documents of a source are laid end to end in slices of about this many, so no task orders a whole source.
SLICE_DOCUMENTS = 1_000
SHUFFLE_ROUNDS = 24


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``totals`` (source, source_size) with place (0-based, by code point, null last) and target.

    Targets share the sum of all sizes by weight; ``weights`` repeat over the
    sources in order. No target exceeds ``max_passes`` times its source: what
    is above goes to the others by weight. Sources are ranked by how soon they
    fill up, so the ones that do are the first few of that ranking.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1).cast("bigint")
    weighted = totals.withColumn("place", place).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    )
    most = F.col("source_size") * F.lit(float(max_passes))
    everything = Window.partitionBy()
    filling = Window.orderBy(most / F.col("weight"), "place")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= most)
    first_open = F.min(F.when(F.col("open"), F.struct(most / F.col("weight"), F.col("place"), F.col("level")))).over(everything)
    return levelled.withColumn("shared", first_open["level"]).select(
        "source", "source_size", "place", F.least(most, F.coalesce(F.col("shared") * F.col("weight"), most)).alias("target")
    )


def _permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects.

    Each round pairs every number with its mirror image around a keyed centre
    and swaps the pair or not by a keyed coin, so any size works without retries.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        coin = F.xxhash64(F.greatest(x, mirror), turn, *key).bitwiseAND(F.lit(1))
        return F.when(coin == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index, swap_or_not)


def _slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, slot (numbered within its source), place, pass and block.

    A source gets its target in whole slots; a fraction of a slot is rounded up or down by lot, with the fraction as
    odds. The slots of all sources are shuffled together and cut into shards of equal size. So the counts of the sources
    in a shard are a multinomial draw by their shares of the mix, given that all shards together meet every target.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    lot = F.pmod(F.xxhash64(F.lit(seed), F.col("place")), F.lit(1 << 52)) / float(1 << 52)
    # Rounding first keeps a whole number of slots whole.
    slots = F.round(F.col("target") / F.col("source_size") * blocks, 6)
    expected = sources.where(F.col("source_size") > 0).select(
        "place", blocks.cast("bigint").alias("blocks"), F.floor(slots + lot).cast("bigint").alias("slots")
    )
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    laid = expected.withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).withColumn("before", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
    size = F.lit(shard_slots).cast("bigint")
    run = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, size)).alias("first")
    slot = F.explode(F.sequence(F.col("first"), F.least(F.col("first") + size, F.col("slots")) - 1)).alias("slot")
    # A stated number of tasks is not merged for being small before the slots unfold, and the second
    # deal lets Spark see how large they are before it plans the join with the blocks.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = laid.where("slots > 0").select("*", run).repartition(tasks, "place", "first").select("place", "blocks", "all_slots", "before", slot)
    return (
        dealt.withColumn("position", _permuted(F.col("before") + F.col("slot"), F.col("all_slots"), F.lit(seed)))
        .withColumn("shards", F.ceil(F.col("all_slots") / shard_slots))
        .withColumn("shard", F.expr("position * shards div all_slots"))
        .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")).cast("bigint"))
        .withColumn("block", _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("place"), F.col("pass")))
        .select("shard", "slot", "place", "pass", "block")
        .repartition("place", "block")
    )


class Mixture:
    """A mix over ``docs``: ``sizes`` (one row per document with its source's target) and ``pieces``."""

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = WEIGHTS,
        max_passes: int = MAX_PASSES,
        block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS,
        seed: int = 1,
    ) -> None:
        sized = stored(numbered(docs).select(ROW, "doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
        totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = stored(source_targets(totals, weights, max_passes), "source-targets")
        self.sizes = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
            ROW, "doc_id", sized["source"], "size", "source_size", "target", "place"
        )
        slices = max(sized.count() // SLICE_DOCUMENTS, 1)
        laid = self._laid(self.sizes.where("size > 0").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))))
        first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
        begin = F.greatest(F.col("start"), F.col("block") * block_words)
        end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
        blocks = laid.select(ROW, "place", "start", "size", F.explode(F.sequence(first, last)).alias("block")).select(
            ROW, "place", "block", (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words")
        ).repartition("place", "block")
        self.pieces = _slots(targets, block_words, shard_slots, seed).join(blocks, ["place", "block"])

    @staticmethod
    def _laid(sliced: DataFrame) -> DataFrame:
        """Each document's first word in the stream of its source: an offset per slice, then a running sum within it."""
        key = ["place", "slice"]
        before = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sliced.groupBy(*key).agg(F.sum("size").alias("words")).select(*key, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
        within = Window.partitionBy(*key).orderBy("doc_id", ROW).rowsBetween(Window.unboundedPreceding, -1)
        placed = sliced.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
        return placed.join(offsets, key).withColumn("start", F.col("offset") + F.col("inner"))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size in words, source_size, target of its source, and the words taken, repeats counted.

    ``first_shard`` is the first shard of the mix with words of the document,
    null if there is none. Documents without words, null texts included, give
    nothing to the mix. A null source counts as a source of its own, the last
    one. Repeated rows are documents of their own. An empty table gives an
    empty result.
    """
    mix = Mixture(docs)
    taken = mix.pieces.groupBy(ROW).agg(F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard"))
    return mix.sizes.join(taken, ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "first_shard"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: one row per document and pass that takes words from it.

    A row's text holds the words taken in that pass, in order; a document taken
    whole keeps its text as it is. ``n_chars``, if there, follows the text.
    """
    rows = numbered(docs)
    runs = Mixture(rows).pieces.groupBy(ROW, "pass").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("_runs")
    )
    joined = rows.join(runs.drop("pass"), ROW)
    words = words_with_gaps(F.col("text"))
    part = F.array_join(F.transform("_runs", lambda r: words_from(F.col("_words"), r["from_word"], r["n_words"])), "")
    whole = F.col("_taken") == word_count(F.col("text"))
    mixed = joined.withColumn("_words", F.when(~whole, words)).withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_documents_by_source(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources weighted 1, 2, 3 in turn."""
    return mixed_sizes(documents(spark, root))
