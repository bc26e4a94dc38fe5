"""Exact duplicates by partitioned hash tables that compare complete texts.

Records are dealt to buckets by a digest of their text until each bucket fits a
hash table in memory, as in a Grace hash join. Spark's shuffle holds the
buckets. A first pass over the input's own partitions already folds copies
together, so a text that fills a third of the corpus reaches its bucket once
per input task, not once per copy. What does not fit a bucket's table is dealt
out again by another part of the digest, until nothing is left over.

The tables are Python dictionaries keyed by the whole normalised text: open
addressing tables that compare complete contents when hashes agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import documents
from .tables import ROW, numbered, stored

TABLE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20

_FOLDED = pa.schema(
    [(ROW, pa.int64()), ("_first", pa.int64()), ("digest", pa.binary()), ("content", pa.binary()), ("n_bytes", pa.int64())]
)
_FOLDED_DDL = f"{ROW} bigint, _first bigint, digest binary, content binary, n_bytes bigint"


class _Rows:
    """Collects output rows and hands them on in batches of bounded size."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, row: int, first: int | None, digest: bytes, content: bytes | None, size: int) -> None:
        self.rows.append((row, first, digest, content, size))
        self.bytes += len(content or b"") + 64

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_FOLDED)
        self.rows, self.bytes = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _FOLDED)], schema=_FOLDED)


def _fold_input(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold the copies within an input partition: the first row of a text carries it on, the others only point to that row."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, tuple[int, bytes]] = {}
        held, out = 0, _Rows()
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1)):
                content = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
                first, digest = table.get(content, (None, None))
                if first is not None:
                    out.add(row.as_py(), first, digest, None, len(content))
                else:
                    key, digest = row.as_py(), hashlib.sha256(content).digest()
                    if held + len(content) <= table_bytes:
                        table[content] = key, digest
                        held += len(content) + 200
                    out.add(key, key, digest, content, len(content))
                if out.bytes > BATCH_BYTES:
                    yield out.take()
        yield out.take()

    return fold


def _match_bucket(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Point each text of a bucket to its first row; texts beyond the table's room keep their content for another round."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, int] = {}
        held, out = 0, _Rows()
        for batch in batches:
            for row, digest, content in zip(batch.column(ROW), batch.column("digest"), batch.column("content")):
                key, content = row.as_py(), content.as_py()
                first = table.get(content)
                if first is None and (not table or held + len(content) <= table_bytes):
                    first = table[content] = key
                    held += len(content) + 200
                out.add(key, first, digest.as_py(), content if first is None else None, len(content))
                if out.bytes > BATCH_BYTES:
                    yield out.take()
        yield out.take()

    return match


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and the row's number ``_row_number``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the row with the largest id is kept, and of rows
    that repeat that id as well, the first. Only the two named columns are read.
    An empty table gives an empty result. ``table_bytes`` bounds the text in one hash table.
    """
    rows = numbered(docs).select(ROW, F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    folded = stored(
        rows.select(ROW, "text").mapInArrow(_fold_input(table_bytes), _FOLDED_DDL), "folded-texts"
    )
    left = folded.where(F.col("content").isNotNull())
    size = left.agg(F.sum("n_bytes")).first()[0] or 0
    spark = docs.sparkSession
    rounds: list[DataFrame] = []
    while True:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // table_bytes + 1)
        deal = F.substring("digest", 1 + 4 * (len(rounds) % 8), 4)
        matched = stored(
            left.repartition(buckets, deal).mapInArrow(_match_bucket(table_bytes), _FOLDED_DDL), "matched-texts"
        )
        rounds.append(matched.where(F.col("_first").isNotNull()).select(F.col(ROW).alias("_local"), F.col("_first").alias("_group")))
        left = matched.where(F.col("_first").isNull())
        size = left.agg(F.sum("n_bytes")).first()[0]
        if size is None:
            break
    groups = rounds[0]
    for more in rounds[1:]:
        groups = groups.unionByName(more)
    members = (
        folded.select(ROW, F.col("_first").alias("_local"), F.lower(F.hex("digest")).alias("text_sha256"))
        .join(groups, "_local")
        .join(rows.select(ROW, "doc_id"), ROW)
        .select(ROW, "doc_id", "_group", "text_sha256")
    )
    best = members.groupBy("_group").agg(
        F.max(F.struct(F.col("doc_id"), (-F.col(ROW)).alias("place"))).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return members.join(best, "_group").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == -F.col("best.place")).alias("kept"),
        "text_sha256",
        ROW,
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    rows = numbered(docs)
    dropped = exact_duplicates(rows, id_column, text_column).where(~F.col("kept")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return exact_duplicates(documents(spark, root)).drop(ROW)
