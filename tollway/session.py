"""Session helpers: checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Dimension tables up to this many rows are broadcast to every executor; larger ones are shuffled.
BROADCAST_MAX_ROWS = 2_000_000
# The same by size: bytes of text and binary columns, and 16 for each other value.
BROADCAST_MAX_BYTES = 256 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``DataFrame.checkpoint`` writes to, set from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tollway-checkpoint-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and 256 MB; reads at most ``max_rows + 1`` rows."""
    width = F.lit(0).cast("long")
    for column in df.schema:
        sized = isinstance(column.dataType, (StringType, BinaryType))
        width += F.coalesce(F.octet_length(F.col(f"`{column.name}`")), F.lit(0)) + 8 if sized else F.lit(16)
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count("width"), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for a broadcast join if its size is proven small, else left for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, so that later steps do not repeat it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settled_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """:func:`sized_broadcast` for a side that is costly to compute: it is computed once, then measured and joined."""
    return sized_broadcast(settled(df), max_rows)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder of the session's checkpoint folder, and read again.

    For large results that several later steps read: each reads only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
