"""Packing documents into training sequences of several permitted lengths.

A document longer than the longest sequence first fills whole sequences of that
length. What is left of every document is packed best-fit: longest first, each
into the open sequence with the least room that still holds it. If none does, a
new sequence is opened, of the length that costs least per word it can expect
to hold. At the end every sequence shrinks to the shortest permitted length
that holds its contents.

Documents are dealt to groups of bounded size, and each group is packed on its
own from word counts alone, so the work is spread evenly and no task sees more
than its group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import ROW, numbered, stored
from .words import word_count, words_from, words_with_gaps

LENGTHS = (256, 512, 1024, 2048, 4096)
# Reading one more sequence costs as much as this many words, and attention doubles the cost of a word at ATTENTION_WORDS.
SEQUENCE_COST_WORDS = 16
ATTENTION_WORDS = 16_384
GROUP_DOCUMENTS = 20_000


def sequence_cost(length: int) -> float:
    """What a sequence of ``length`` words costs to train on, in words of a short sequence."""
    return SEQUENCE_COST_WORDS + length * (1 + length / ATTENTION_WORDS)


def pack_lengths(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit packing of ``sizes``, none above the longest of ``lengths``.

    Returns each item's bin and offset in it, and each bin's final length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable")
    bins, offsets = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
    opened: list[int] = []
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set while a bin with room for exactly r words is open
    left = int(np.sum(sizes))
    for item in order.tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: sequence_cost(x) / min(x, left))
            at = len(opened)
            opened.append(room)
            used.append(0)
        bins[item], offsets[item] = at, used[at]
        used[at] += size
        left -= size
        room -= size
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)]


def _pack_group(lengths: Sequence[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["rest", "doc_id", ROW], ascending=[False, True, True])
        bins, offsets, final = pack_lengths(group["rest"].to_numpy(), lengths)
        return pd.DataFrame(
            {
                ROW: group[ROW],
                "doc_id": group["doc_id"],
                "sequence_id": [f"{g}-{b}" for g, b in zip(group["group"], bins)],
                "length": final[bins],
                "offset": offsets,
                "from_word": group["size"] - group["rest"],
                "n_words": group["rest"],
            }
        )

    return pack


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Where every word of ``docs`` goes: doc_id, sequence_id, length, offset, from_word, n_words and the row number ``_row_number``.

    One row per piece of a document, ``offset`` being its first word's place in
    the sequence. The pieces of a document cover all its words once. Documents
    without words, null texts included, go nowhere. An empty table gives an
    empty result.
    """
    longest = max(lengths)
    sized = stored(numbered(docs).select(ROW, "doc_id", word_count(F.col("text")).alias("size")), "document-sizes")
    groups = sized.count() // group_documents + 1
    rest = F.col("size") % longest
    whole = sized.where(F.col("size") >= longest).select(
        ROW, "doc_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("size") / longest) - 1)).alias("part")
    )
    filled = whole.select(
        ROW,
        "doc_id",
        F.concat_ws("-", F.lit("w"), F.col(ROW), F.col("part")).alias("sequence_id"),
        F.lit(longest).cast("bigint").alias("length"),
        F.lit(0).cast("bigint").alias("offset"),
        (F.col("part") * longest).alias("from_word"),
        F.lit(longest).cast("bigint").alias("n_words"),
    )
    packed = (
        sized.where(rest > 0)
        .select(ROW, "doc_id", "size", rest.alias("rest"), F.pmod(F.xxhash64("doc_id", ROW), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInPandas(_pack_group(lengths), filled.schema)
    )
    return filled.unionByName(packed)


def packed_sequences(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """The packed sequences with their text: sequence_id, length, n_words, doc_ids and text.

    Pieces are joined by a line break in the order of their offsets; ``doc_ids`` names the document of each.
    """
    rows = numbered(docs)
    piece = F.struct("sequence_id", "length", "offset", "from_word", "n_words")
    pieces = stored(pack_documents(rows, lengths).groupBy(ROW).agg(F.collect_list(piece).alias("pieces")), "document-pieces")
    # The text itself is joined. Only a document in several pieces is then split into words.
    placed = rows.select(ROW, "doc_id", "text").join(pieces, ROW)
    placed = placed.withColumn("words", F.when(F.size("pieces") > 1, words_with_gaps(F.col("text"))))
    part = words_from(F.col("words"), F.col("piece.from_word"), F.col("piece.n_words"))
    cut = placed.select("doc_id", "text", "words", F.explode("pieces").alias("piece")).select(
        "doc_id", "piece.sequence_id", "piece.length", "piece.offset", "piece.n_words", F.when(F.col("words").isNull(), F.col("text")).otherwise(part).alias("text")
    )
    part = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    return (
        cut.groupBy("sequence_id", "length")
        .agg(F.sum("n_words").alias("n_words"), part.alias("parts"))
        .select("sequence_id", "length", "n_words", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n").alias("text"))
    )


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which training sequence each part of every document goes to."""
    return pack_documents(documents(spark, root)).drop(ROW)
