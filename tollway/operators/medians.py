"""Exact medians per group from value counts.

A median needs the middle of each group's sorted values. Instead of
collecting a group's values into one array, rows are first reduced to
(group, value, count); a running count over each group's distinct values
then finds the value at the middle rank or ranks. A group that holds a large
share of all rows still costs one row per distinct value, and the window's
sort spills to disk when it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(counts: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Median of ``value`` per group, each row standing for ``weight`` copies of its value.

    Returns the keys, ``n`` (total weight) and ``median``: the middle value,
    or the mean of the two middle values when ``n`` is even.
    """
    keys = list(keys)
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys,
        value,
        weight,
        F.sum(weight).over(running).alias("_upto"),
        F.sum(weight).over(group).alias("_n"),
    )
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col(weight)

    def holds(rank):
        return (before < rank) & (rank <= F.col("_upto"))

    stats = ranked.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.max(F.when(holds(lower), F.col(value))).alias("_lo"),
        F.max(F.when(holds(upper), F.col(value))).alias("_hi"),
    )
    return stats.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median"))


def group_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median of ``value`` per group over raw rows, counted per distinct value first."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    return weighted_median(counts, keys, value, "_w")
