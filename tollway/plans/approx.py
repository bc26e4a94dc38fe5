"""Approximate answers from mergeable sketches.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``), which
stays exact while a group holds few distinct values and keeps a relative
standard error near 0.8% beyond; quantiles use the Greenwald-Khanna summary
(``percentile_approx``). Both build one sketch per
group inside each task and merge sketches in the shuffle, so memory per group
is fixed no matter how many trips a station or class carries.

Heavy routes are counted exactly: the route count is bounded by the square of
the station count, so a grouped count with map-side combining is both exact
and cheap. The share threshold needs the total number of trips; the route
counts are checkpointed once, and the total is read from them rather than
from a second scan of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timekeys import DAY, period_key
from ..session import checkpoint_dir
from . import inputs
from .sql_blocks import ALL_LOGS, WEIGHT_TRIPS, with_ctes

# log2 of the HLL sketch size: 2^14 buckets, a relative standard error of about 0.8%.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Routes carrying at least this share of all paid trips are heavy.
HEAVY_SHARE = 0.01


def distinct_routes_per_day(trips: DataFrame) -> DataFrame:
    """Estimated distinct (entry, exit) pairs per day."""
    # Station codes come from comma-split fields, so a comma cannot occur inside one.
    route = F.concat_ws(",", F.col("entry_station"), F.col("exit_station"))
    return trips.groupBy(period_key(F.col("exit_time"), DAY).alias("period")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(route, HLL_LG_K)).cast("double").alias("est_routes")
    )


def approx_distinct_routes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct routes travelled per day, over paid trips of all logs."""
    return distinct_routes_per_day(inputs.weight_trips(spark, root)).orderBy("period")


def distinct_entries_per_exit(trips: DataFrame) -> DataFrame:
    """Estimated distinct entry stations per exit station."""
    return trips.groupBy("exit_station").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entry_station", HLL_LG_K)).cast("double").alias("est_entries")
    )


def approx_distinct_entries_per_exit(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct entry stations feeding each exit station."""
    return distinct_entries_per_exit(inputs.weight_trips(spark, root)).orderBy("exit_station")


def toll_quantiles(trips: DataFrame) -> DataFrame:
    """Per class: trips and approximate 50th, 90th and 99th percentile of the recorded toll."""
    q = F.percentile_approx(F.col("toll_value"), list(QUANTILES), QUANTILE_ACCURACY)
    sums = trips.groupBy("vehicle_class").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return sums.select(
        "vehicle_class",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_toll_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recorded toll per vehicle class."""
    return toll_quantiles(inputs.weight_trips(spark, root)).orderBy("vehicle_class")


def heavy_routes(trips: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of all trips, with their trip counts."""
    spark = trips.sparkSession
    checkpoint_dir(spark)
    counts = trips.groupBy("entry_station", "exit_station").agg(F.count(F.lit(1)).alias("est_trips"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("est_trips")).first()[0] or 0
    return counts.where(F.col("est_trips") >= F.lit(share * total))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes that carry at least 1% of all paid trips, with their counts."""
    return heavy_routes(inputs.weight_trips(spark, root)).orderBy(F.col("est_trips").desc(), "entry_station", "exit_station")


_WEIGHT = with_ctes(ALL_LOGS, WEIGHT_TRIPS)

# Reference SQL (exact counts): distinct routes per day.
APPROX_DISTINCT_ROUTES_DAILY_SQL = _WEIGHT + """
SELECT substring(exit_time, 1, 10) AS period, CAST(COUNT(DISTINCT (entry_station, exit_station)) AS DOUBLE) AS est_routes
FROM weight_trips GROUP BY 1"""

# Reference SQL (exact counts): distinct entries per exit station.
APPROX_DISTINCT_ENTRIES_PER_EXIT_SQL = _WEIGHT + """
SELECT exit_station, CAST(COUNT(DISTINCT entry_station) AS DOUBLE) AS est_entries FROM weight_trips GROUP BY 1"""

# Reference SQL (exact): trips per class and tolls at the exact ranks ceil(q x n).
APPROX_TOLL_QUANTILES_SQL = _WEIGHT + """,
ranked AS (SELECT vehicle_class, toll_value, row_number() OVER (PARTITION BY vehicle_class ORDER BY toll_value) AS r,
                  COUNT(*) OVER (PARTITION BY vehicle_class) AS n FROM weight_trips)
SELECT vehicle_class, MAX(n) AS trips,
       MAX(toll_value) FILTER (WHERE r = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT))) AS p50,
       MAX(toll_value) FILTER (WHERE r = GREATEST(1, CAST(ceil(0.9 * n) AS BIGINT))) AS p90,
       MAX(toll_value) FILTER (WHERE r = GREATEST(1, CAST(ceil(0.99 * n) AS BIGINT))) AS p99
FROM ranked GROUP BY 1"""

# Reference SQL (exact): routes with at least 1% of trips.
APPROX_HEAVY_ROUTES_SQL = _WEIGHT + """
SELECT entry_station, exit_station, COUNT(*) AS est_trips FROM weight_trips GROUP BY 1, 2
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM weight_trips)"""
