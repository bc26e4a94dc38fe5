"""Reading raw text files as line tables, with the number of each line in its file.

A large file is read in many splits at once. Each split numbers its own lines,
and the lines of the splits before it in the same file are added, so no file
has to pass through one task. LF, CR and CRLF end a line; a byte order mark at
the start of a file is dropped.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import kept_table, sized_broadcast

# A line's id holds the number of its file above and its number in the file in this many bits.
LINE_BITS = 40


def _decoded(path: Column) -> Column:
    """A file path as the file system shows it; Spark reports it with spaces and other characters as %XX."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _name_below(path: Column, folder: str | None) -> Column:
    """The part of ``path`` below ``folder``, or only the file's own name."""
    if folder is None:
        return F.substring_index(path, "/", -1)
    start = F.lit(urlparse(folder).path.rstrip("/") + "/")
    return F.substr(path, F.instr(path, start) + F.length(start))


def read_text_lines(spark: SparkSession, paths: str | list[str], folder: str | None = None) -> DataFrame:
    """The lines of text files: line_id, file_name, line_no, loaded_at, line.

    ``paths`` are files, folders or patterns such as ``logs/2017-*.csv``.
    ``file_name`` is the path below ``folder``, or the file's own name without one.
    Lines keep their text as it is. ``line_id`` is unique over all files and rises
    with ``line_no``, and neither depends on how files are split. ``loaded_at``
    is when the file was last written, in the session's time zone.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    # Stored once, so that counting and numbering see the same splits.
    lines = kept_table(lines, "raw-lines")
    splits = lines.groupBy("path", "split_start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    files = F.dense_rank().over(Window.orderBy("path")) - 1
    shifts = splits.select(
        "path",
        "split_start",
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.shiftleft(files.cast("bigint"), LINE_BITS).alias("first_id"),
        _name_below(_decoded(F.col("path")), folder).alias("file_name"),
    )
    numbered = lines.join(sized_broadcast(shifts), ["path", "split_start"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.select((F.col("first_id") + F.col("line_no")).alias("line_id"), "file_name", "line_no", "loaded_at", "line")


def read_log_files(spark: SparkSession, paths: str | list[str], folder: str | None = None) -> DataFrame:
    """The lines of exit log files as the reports take them; see :func:`read_text_lines`."""
    return read_text_lines(spark, paths, folder)


def read_distance_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a station distance file: line_no, line."""
    return read_text_lines(spark, path).select("line_no", "line")
