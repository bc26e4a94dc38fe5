"""Connected groups of linked rows, by contracting the graph of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored


def link_groups(links: DataFrame) -> DataFrame:
    """The members of ``links`` (a, b) as member and group, a number that connected members share.

    In each round every member merges into the first of its partners and itself,
    in a pseudorandom order that changes per round. Links within a merged
    group vanish and about half of the members are left, on a long chain too. So n connected
    members take about log2(n) rounds, and no task ever holds a whole group.
    """
    pairs = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    merges: list[DataFrame] = []
    while pairs.limit(1).count():

        def order(member: str) -> Column:
            return F.struct(F.xxhash64(member, F.lit(len(merges))), F.col(member).alias("member"))

        merged = stored(pairs.groupBy("a").agg(F.min(order("b")).alias("first")).select("a", F.least("first", order("a"))["member"].alias("into")), "merged")
        left = pairs.join(merged, "a").select("b", F.col("into").alias("from")).join(merged.withColumnRenamed("a", "b"), "b")
        pairs = stored(left.where(F.col("from") != F.col("into")).select(F.col("from").alias("a"), F.col("into").alias("b")).distinct(), "links")
        merges.append(merged)
    if not merges:
        return pairs.select(F.col("a").alias("member"), F.col("b").alias("group"))
    groups = merges[0].select(F.col("a").alias("member"), F.col("into").alias("group"))
    for later in merges[1:]:
        last = later.select(F.col("a").alias("group"), F.col("into").alias("last"))
        groups = groups.join(last, "group", "left").select("member", F.coalesce("last", "group").alias("group"))
    return groups
