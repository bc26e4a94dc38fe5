"""Routes on which leaving the road and entering again at once would be cheaper.

Under class-by-distance pricing a truck pays by the distance file. Where the
distances to and from a station on the way add up to less than the direct
distance, splitting the trip there saves money. The search joins station pairs
only for routes that trips use, so its cost depends on the network, not on the trips.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import exact_sum, fee_total, fee_units, metre_units
from ..operators.filters import ENTRY_STATION
from ..session import settled, sized_broadcast
from ..sources.tariffs import DEFAULT_RATES, rate_units_column
from . import inputs
from .sql_blocks import ALL_LOGS, truck_trips, with_ctes


def split_savings(trips: DataFrame, distances: DataFrame, rates: Mapping[int, float] = DEFAULT_RATES) -> DataFrame:
    """Routes of ``trips`` with a cheaper stop on the way: the best one, both distances, trips and revenue either way.

    Of equally short stops the one with the smallest code is given. Pairs without a finite distance of zero or more count as missing.
    """
    known = settled(distances.where((F.col("distance_m") >= 0) & (F.col("distance_m") < float("inf"))))
    route = [F.col("entry_station").alias("origin"), F.col("exit_station").alias("dest")]
    counted = settled(trips.groupBy(*route, "class_code").agg(F.count(F.lit(1)).alias("n")))
    legs = sized_broadcast(known)
    direct = counted.select("origin", "dest").distinct().join(legs, ["origin", "dest"]).withColumnRenamed("distance_m", "direct_m")
    # A first leg as long as the direct way already saves nothing.
    first = direct.join(known.select("origin", F.col("dest").alias("via"), F.col("distance_m").alias("first_m")), "origin")
    first = first.where((F.col("via") != F.col("origin")) & (F.col("via") != F.col("dest")) & (F.col("first_m") < F.col("direct_m")))
    second = sized_broadcast(known.select(F.col("origin").alias("via"), "dest", F.col("distance_m").alias("second_m")))
    split = first.join(second, ["via", "dest"]).withColumn("split_m", F.col("first_m") + F.col("second_m")).where("split_m < direct_m")
    best = split.groupBy("origin", "dest", "direct_m").agg(F.min(F.struct("split_m", "via")).alias("best"))
    rate = rate_units_column(F.col("class_code"), rates)

    def revenue(metres: str):
        return fee_total(exact_sum(fee_units(rate, metre_units(F.col(metres))) * F.col("n")))

    exposed = counted.join(sized_broadcast(settled(best.select("origin", "dest", "direct_m", "best.*"))), ["origin", "dest"])
    return exposed.groupBy(F.col("origin").alias("entry_station"), F.col("dest").alias("exit_station"), F.col("via").alias("via_station"), "direct_m", "split_m").agg(
        F.sum("n").alias("trips"), revenue("direct_m").alias("direct_revenue"), revenue("split_m").alias("split_revenue")
    )


def split_trip_loopholes(spark: SparkSession, root: str) -> DataFrame:
    """Routes where trucks would pay less by leaving and entering again on the way, most exposed revenue first."""
    trips = inputs.truck_trips(spark, root, ENTRY_STATION)
    saved = F.col("direct_revenue") - F.col("split_revenue")
    return split_savings(trips, inputs.distances(spark, root)).orderBy(saved.desc(), "entry_station", "exit_station")


# Reference SQL: every station tried as a stop on every route.
SPLIT_TRIP_LOOPHOLES_SQL = with_ctes(ALL_LOGS, truck_trips("entry_station")) + """,
known AS (SELECT * FROM distances WHERE isfinite(distance_m) AND distance_m >= 0),
routes AS (SELECT entry_station, exit_station, COUNT(*) AS trips, SUM(CAST(rate AS DOUBLE)) AS rates FROM priced GROUP BY 1, 2),
best AS (
  SELECT r.entry_station, r.exit_station, r.trips, r.rates, d.distance_m AS direct_m, a.dest AS via, a.distance_m + b.distance_m AS split_m,
         row_number() OVER (PARTITION BY r.entry_station, r.exit_station ORDER BY a.distance_m + b.distance_m, a.dest) AS rn
  FROM routes r JOIN known d ON d.origin = r.entry_station AND d.dest = r.exit_station
  JOIN known a ON a.origin = r.entry_station AND a.dest NOT IN (r.entry_station, r.exit_station)
  JOIN known b ON b.origin = a.dest AND b.dest = r.exit_station
)
SELECT entry_station, exit_station, via AS via_station, direct_m, split_m, trips, rates * direct_m / 1000 AS direct_revenue, rates * split_m / 1000 AS split_revenue
FROM best WHERE rn = 1 AND split_m < direct_m"""
