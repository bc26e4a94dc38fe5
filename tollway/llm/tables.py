"""Shared helpers: tables in the session's shared folder, and row numbers that tell repeated rows apart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import read_table

ROW = "_row_number"
# A row number holds its file above and its place in the file in this many bits.
FILE_BITS = 40
HASH_RANGE = 1 << 30


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read again.

    Later steps read the stored columns they need, and a lost executor costs no
    recomputation of ``df``. Every call writes to a new folder.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those with the smallest hash of their id.

    A bound on the hash is set from the number of rows first, so that tasks
    send on about twice as many rows as wanted together, not each.
    """
    total = df.select(id_column).count()
    lot = F.pmod(F.xxhash64(id_column), F.lit(HASH_RANGE))
    if total > 2 * rows:
        df = df.where(lot < int(HASH_RANGE * (2 * rows + 100) / total))
    return df.orderBy(lot, id_column).limit(rows)


def _is_file_scan(df: DataFrame) -> bool:
    """Whether ``df`` is a table read from files with at most columns picked and rows filtered, so that rows have a place in a file."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.nodeName().startswith(("LogicalRelation", "Relation"))


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number per row in ``_row_number``, so rows that repeat an id stay apart.

    The number is the row's file and its place in that file. It stays the same
    however a cluster splits the files among its tasks, so a table can be read
    again under the same numbers after executors come or go. What is not read
    from Parquet files is stored once first. A table that already has the column is returned as it is.
    """
    if ROW in df.columns:
        return df
    if not _is_file_scan(df):
        df = stored(df, "rows")
    files = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    if len(files) == 1:
        return df.withColumn(ROW, F.col("_metadata.row_index"))
    paths = df.sparkSession.createDataFrame([(f, i << FILE_BITS) for i, f in enumerate(files)], "_file string, _first_row bigint")
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(paths), "_file").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_first_row") + F.col("_place")).alias(ROW)
    )


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages: page_id, url, html."""
    return read_table(spark, root, "pages")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors: vec_id, embedding."""
    return read_table(spark, root, "embeddings")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels of some documents: doc_id, quality (1 good, 0 bad)."""
    return read_table(spark, root, "labels")


def conversations(spark: SparkSession, root: str) -> DataFrame:
    """Turns of conversations: conv_id, turn, role, text."""
    return read_table(spark, root, "conversations")
