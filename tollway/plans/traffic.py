"""Traffic and recorded revenue breakdowns over paid trips of all logs.

These read the weight-priced trip set: paid trips of any class text of two or
more characters, entry station present. Every breakdown is a single hash
aggregate with a map-side partial step, so a station that carries a large
share of all trips costs one partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import as_double, non_empty
from ..functions.money import exact_sum, toll_total
from ..functions.timekeys import DAY, MONTH, exit_hour, period_key
from ..sources.exit_log import CASH, ELECTRONIC
from . import inputs
from .sql_blocks import ALL_LOGS, WEIGHT_TRIPS, with_ctes

ROUTE_KEYS = ["entry_station", "exit_station"]
TOP_ROUTES = 100


def channel_share(trips: DataFrame) -> DataFrame:
    """Daily recorded toll per channel and the electronic share of it."""
    cash = exact_sum(F.when(F.col("channel") == CASH, F.col("toll_units")).otherwise(F.lit(0)))
    elec = exact_sum(F.when(F.col("channel") == ELECTRONIC, F.col("toll_units")).otherwise(F.lit(0)))
    sums = trips.groupBy(period_key(F.col("exit_time"), DAY).alias("period")).agg(
        cash.alias("cash_units"), elec.alias("elec_units")
    )
    return sums.select(
        "period",
        toll_total(F.col("cash_units")).alias("cash_revenue"),
        toll_total(F.col("elec_units")).alias("electronic_revenue"),
        (F.col("elec_units").cast("double") / (F.col("cash_units") + F.col("elec_units")).cast("double")).alias(
            "electronic_share"
        ),
    )


def channel_daily_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily recorded toll split between cash and electronic payment, with the electronic share."""
    return channel_share(inputs.weight_trips(spark, root)).orderBy("period")


def channel_mix(trips: DataFrame, grain: str = MONTH) -> DataFrame:
    """Trips per (period, class) by payment channel and the electronic share of them."""
    sums = trips.groupBy(period_key(F.col("exit_time"), grain).alias("period"), "vehicle_class").agg(
        F.count_if(F.col("channel") == CASH).alias("cash_trips"),
        F.count_if(F.col("channel") == ELECTRONIC).alias("electronic_trips"),
    )
    total = (F.col("cash_trips") + F.col("electronic_trips")).cast("double")
    return sums.withColumn("electronic_share", F.col("electronic_trips").cast("double") / total)


def channel_mix_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash and electronic paid trips per vehicle class, to see which classes still pay cash."""
    return channel_mix(inputs.weight_trips(spark, root)).orderBy("period", "vehicle_class")


def class_mix(trips: DataFrame) -> DataFrame:
    """Trips per (day, class) and their share of the day's trips.

    The share divides by a window total over the already aggregated
    (day, class) rows, so only a handful of rows per day meet in one task.
    """
    counts = trips.groupBy(period_key(F.col("exit_time"), DAY).alias("period"), "vehicle_class").agg(
        F.count(F.lit(1)).alias("trips")
    )
    day_total = F.sum("trips").over(Window.partitionBy("period"))
    return counts.withColumn("share", F.col("trips") / day_total)


def class_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of paid trips per vehicle class within each day."""
    return class_mix(inputs.weight_trips(spark, root)).orderBy("period", "vehicle_class")


def station_daily(trips: DataFrame) -> DataFrame:
    """Trips and recorded toll per (day, exit station)."""
    return trips.groupBy(period_key(F.col("exit_time"), DAY).alias("period"), "exit_station").agg(
        F.count(F.lit(1)).alias("trips"), toll_total(exact_sum("toll_units")).alias("revenue")
    )


def exit_station_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recorded toll revenue and trips per exit station and day, all channels."""
    return station_daily(inputs.weight_trips(spark, root)).orderBy("period", "exit_station")


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips and recorded toll by hour of exit and class; times without a readable hour are skipped."""
    hour = exit_hour(F.col("exit_time"))
    return (
        trips.withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "vehicle_class")
        .agg(F.count(F.lit(1)).alias("trips"), toll_total(exact_sum("toll_units")).alias("toll"))
    )


def hourly_trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Paid trips and recorded toll by hour of exit and vehicle class over the whole log."""
    return hourly_profile(inputs.weight_trips(spark, root)).orderBy("hour", "vehicle_class")


def od_matrix(trips: DataFrame) -> DataFrame:
    """Monthly trips and recorded toll per (entry, exit) pair of raw station codes."""
    return trips.groupBy(period_key(F.col("exit_time"), MONTH).alias("period"), *ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), toll_total(exact_sum("toll_units")).alias("toll")
    )


def od_matrix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly origin-destination matrix of paid trips and recorded toll."""
    return od_matrix(inputs.weight_trips(spark, root)).orderBy("period", *ROUTE_KEYS)


def top_routes(trips: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """The ``n`` busiest routes by trips, ties by entry then exit code, ranked 1..n."""
    sums = trips.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("trips"), exact_sum("toll_units").alias("units"))
    order = [F.col("trips").desc(), *ROUTE_KEYS]
    top = sums.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *ROUTE_KEYS,
        "trips",
        toll_total(F.col("units")).alias("toll"),
    )


def top_routes_by_trips(spark: SparkSession, root: str) -> DataFrame:
    """The 100 busiest routes by paid trips over all exit logs, with their recorded toll."""
    return top_routes(inputs.weight_trips(spark, root)).orderBy("rank")


def free_trips(logs: DataFrame) -> DataFrame:
    """Trips that paid nothing (a toll reading as 0) per (day, exit station, class)."""
    toll = as_double(F.col("toll"))
    kept = logs.where(
        non_empty(F.col("entry_station"))
        & non_empty(F.col("exit_station"))
        & non_empty(F.col("exit_time"))
        & non_empty(F.col("toll"))
        & (toll == 0)
    )
    return kept.groupBy(period_key(F.col("exit_time"), DAY).alias("period"), "exit_station", "vehicle_class").agg(
        F.count(F.lit(1)).alias("free_trips")
    )


def free_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips that paid nothing per day, exit station and vehicle class, for exemption audits."""
    return free_trips(inputs.logs(spark, root)).orderBy("period", "exit_station", "vehicle_class")


_WEIGHT = with_ctes(ALL_LOGS, WEIGHT_TRIPS)

# Reference SQL: daily toll per channel and electronic share.
CHANNEL_DAILY_REVENUE_SHARE_SQL = _WEIGHT + """
SELECT substring(exit_time, 1, 10) AS period,
       COALESCE(SUM(toll_value) FILTER (WHERE channel = 'cash'), 0) AS cash_revenue,
       COALESCE(SUM(toll_value) FILTER (WHERE channel = 'electronic'), 0) AS electronic_revenue,
       COALESCE(SUM(toll_value) FILTER (WHERE channel = 'electronic'), 0) / SUM(toll_value) AS electronic_share
FROM weight_trips GROUP BY 1"""

# Reference SQL: monthly cash and electronic trips per class.
CHANNEL_MIX_BY_CLASS_SQL = _WEIGHT + """
SELECT substring(exit_time, 1, 7) AS period, vehicle_class,
       COUNT(*) FILTER (WHERE channel = 'cash') AS cash_trips,
       COUNT(*) FILTER (WHERE channel = 'electronic') AS electronic_trips,
       COUNT(*) FILTER (WHERE channel = 'electronic') / COUNT(*) AS electronic_share
FROM weight_trips GROUP BY 1, 2"""

# Reference SQL: daily class mix of trips.
CLASS_MIX_DAILY_SQL = _WEIGHT + """
SELECT period, vehicle_class, trips, trips / SUM(trips) OVER (PARTITION BY period) AS share
FROM (SELECT substring(exit_time, 1, 10) AS period, vehicle_class, COUNT(*) AS trips FROM weight_trips GROUP BY 1, 2)"""

# Reference SQL: daily trips and toll per exit station.
EXIT_STATION_DAILY_REVENUE_SQL = _WEIGHT + """
SELECT substring(exit_time, 1, 10) AS period, exit_station, COUNT(*) AS trips, SUM(toll_value) AS revenue
FROM weight_trips GROUP BY 1, 2"""

# Reference SQL: trips and toll by hour of exit and class.
HOURLY_TRIP_PROFILE_SQL = _WEIGHT + """
SELECT hour, vehicle_class, COUNT(*) AS trips, SUM(toll_value) AS toll
FROM (SELECT *, CASE WHEN substring(exit_time, 11, 1) IN (' ', 'T') AND regexp_full_match(substring(exit_time, 12, 2), '[0-9]{2}')
                          AND CAST(substring(exit_time, 12, 2) AS INTEGER) <= 23
                     THEN CAST(substring(exit_time, 12, 2) AS INTEGER) END AS hour FROM weight_trips)
WHERE hour IS NOT NULL GROUP BY 1, 2"""

# Reference SQL: monthly origin-destination matrix.
OD_MATRIX_MONTHLY_SQL = _WEIGHT + """
SELECT substring(exit_time, 1, 7) AS period, entry_station, exit_station, COUNT(*) AS trips, SUM(toll_value) AS toll
FROM weight_trips GROUP BY 1, 2, 3"""

# Reference SQL: the 100 busiest routes.
TOP_ROUTES_BY_TRIPS_SQL = _WEIGHT + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, entry_station, exit_station) AS INTEGER) AS rank, *
FROM (SELECT entry_station, exit_station, COUNT(*) AS trips, SUM(toll_value) AS toll FROM weight_trips GROUP BY 1, 2)
ORDER BY rank LIMIT 100"""

# Reference SQL: free trips per day, exit station and class.
FREE_TRIP_REPORT_SQL = with_ctes(ALL_LOGS) + """
SELECT substring(exit_time, 1, 10) AS period, exit_station, vehicle_class, COUNT(*) AS free_trips
FROM logs
WHERE length(entry_station) > 0 AND length(exit_station) > 0 AND length(exit_time) > 0 AND length(toll) > 0
  AND TRY_CAST(toll AS DOUBLE) = 0
GROUP BY 1, 2, 3"""
