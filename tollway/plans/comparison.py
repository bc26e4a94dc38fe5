"""Weight pricing against class pricing, per class, route and distance.

All of these read one set of paid truck trips (entry station guard), attach
the route distance by broadcast lookup and compute both the recorded toll and
the class fee, so every comparison is made over the same rows. Money stays in
exact integer units until the final column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import FEE_UNIT, TOLL_UNIT, exact_sum, fee_total, fee_units, metre_units, toll_total
from ..functions.timekeys import DAY, MONTH, period_key
from ..operators.filters import ENTRY_AUX, ENTRY_STATION
from ..operators.pricing import DROP, flag_over_tolerance
from ..session import sized_broadcast
from ..sources.tariffs import DEFAULT_RATES, DEFAULT_TOLERANCE, LOWEST_TIER_RATES, rate_of, rate_units_column
from . import inputs
from .reports import REPORT_KEYS, sum_by_period
from .sql_blocks import ALL_LOGS, LOWEST_TIER_TARIFF, truck_trips, with_ctes

# Fee units per toll unit: fees count 1e-8 yuan, tolls 1e-4 yuan.
_TOLL_TO_FEE = FEE_UNIT // TOLL_UNIT
# Width of a fee/toll ratio bucket and the last bucket, which also holds all larger ratios.
RATIO_BUCKET = 0.1
LAST_RATIO_BUCKET = 30
# Width of a trip length band in metres (50 km).
BAND_METRES = 50_000
TOP_LOSING_ROUTES = 50


def _delta_units() -> F.Column:
    return F.col("fee_units_sum") - F.col("toll_units_sum") * F.lit(_TOLL_TO_FEE)


def both_revenues(trips: DataFrame, keys: list) -> DataFrame:
    """Recorded toll, class fee, their difference and trip counts per ``keys``."""
    return trips.groupBy(*keys).agg(
        exact_sum("toll_units").alias("toll_units_sum"),
        exact_sum("fee_units").alias("fee_units_sum"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(~F.col("matched")).alias("unmatched_trips"),
    )


def compare_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weight-based and class-based revenue per truck class over one set of trips, with unmatched counts."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION)
    sums = both_revenues(trips, [period_key(F.col("exit_time"), MONTH).alias("period"), "vehicle_class"])
    return sums.select(
        "period",
        "vehicle_class",
        toll_total(F.col("toll_units_sum")).alias("weight_revenue"),
        fee_total(F.col("fee_units_sum")).alias("class_revenue"),
        fee_total(_delta_units()).alias("delta"),
        "trips",
        "unmatched_trips",
    ).orderBy(*REPORT_KEYS)


def tariff_comparison(trips: DataFrame, grain: str, rates, other_rates) -> DataFrame:
    """Class revenue of the same trips under two tariffs per (period, class): trips, both revenues, their difference.

    ``trips`` carry ``class_code`` and ``distance_m``; each trip is priced under
    both tariffs in the map stage, so one shuffle of partial sums serves both.
    """
    metres = metre_units(F.col("distance_m"))
    code = F.col("class_code")
    priced = trips.select(
        period_key(F.col("exit_time"), grain).alias("period"),
        "vehicle_class",
        fee_units(rate_units_column(code, rates), metres).alias("_base"),
        fee_units(rate_units_column(code, other_rates), metres).alias("_other"),
    )
    sums = priced.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("_base").alias("_base"), exact_sum("_other").alias("_other")
    )
    return sums.select(
        *REPORT_KEYS,
        "trips",
        fee_total(F.col("_base")).alias("default_revenue"),
        fee_total(F.col("_other")).alias("lowest_tier_revenue"),
        fee_total(F.col("_other") - F.col("_base")).alias("delta"),
    ).orderBy(*REPORT_KEYS)


def lowest_tier_daily_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Daily truck revenue per class under the lowest tier of the alternative tariff, beside the default tariff.

    Uses the trips of the daily class report over all logs, so the default
    column equals that report's revenue.
    """
    trips = inputs.located_truck_trips(spark, root, ENTRY_AUX)
    return tariff_comparison(trips, DAY, DEFAULT_RATES, LOWEST_TIER_RATES)


ROUTE_KEYS = ["entry_station", "exit_station"]


def route_pricing_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weight-based against class-based revenue per route and truck class."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION)
    keys = [period_key(F.col("exit_time"), MONTH).alias("period"), *ROUTE_KEYS, "vehicle_class"]
    sums = both_revenues(trips, keys)
    return sums.select(
        "period",
        *ROUTE_KEYS,
        "vehicle_class",
        "trips",
        toll_total(F.col("toll_units_sum")).alias("weight_revenue"),
        fee_total(F.col("fee_units_sum")).alias("class_revenue"),
        fee_total(_delta_units()).alias("delta"),
    )


def top_losing(trips: DataFrame, n: int = TOP_LOSING_ROUTES) -> DataFrame:
    """The ``n`` routes whose revenue falls most under class pricing, ranked 1..n.

    Ordering uses the exact difference, ties broken by entry then exit
    station. ``orderBy().limit()`` keeps only ``n`` rows per task before the
    final merge, so no task sees all routes.
    """
    sums = both_revenues(trips, ROUTE_KEYS).withColumn("delta_units", _delta_units())
    top = sums.orderBy("delta_units", *ROUTE_KEYS).limit(n)
    order = Window.orderBy("delta_units", *ROUTE_KEYS)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        *ROUTE_KEYS,
        toll_total(F.col("toll_units_sum")).alias("weight_revenue"),
        fee_total(F.col("fee_units_sum")).alias("class_revenue"),
        fee_total(F.col("delta_units")).alias("delta"),
    )


def top_losing_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 50 routes whose truck revenue falls most when the default class tariff replaces weight pricing."""
    return top_losing(inputs.priced_truck_trips(spark, root, ENTRY_STATION)).orderBy("rank")


def neutral_rates(trips: DataFrame) -> DataFrame:
    """Per class, the per-km rate that raises exactly the recorded toll over the same trips."""
    metres_units = metre_units(F.col("distance_m"))
    sums = trips.groupBy(F.col("class_code").cast("int").alias("class_code")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("toll_units").alias("toll_units_sum"),
        exact_sum(metres_units).alias("decimetres"),
    )
    total_km = F.col("decimetres").cast("double") / F.lit(10_000.0)
    total_toll = toll_total(F.col("toll_units_sum"))
    return sums.select(
        "class_code",
        "trips",
        total_toll.alias("total_toll"),
        total_km.alias("total_km"),
        F.when(F.col("decimetres") != 0, total_toll / total_km).alias("neutral_rate"),
        rate_of(F.col("class_code"), DEFAULT_RATES).alias("default_rate"),
    )


def revenue_neutral_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per truck class, the rate that would have raised the recorded toll, over trips with a known distance."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION, missing=DROP)
    return neutral_rates(trips).orderBy("class_code")


def routes_without_distance(trips: DataFrame, distances: DataFrame) -> DataFrame:
    """Routes of trips with no exact distance pair, with trips, toll and whether the reverse pair exists."""
    unmatched = trips.where(~F.col("matched"))
    sums = unmatched.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), toll_total(exact_sum("toll_units")).alias("toll")
    )
    reverse = distances.select(
        F.col("dest").alias("entry_station"), F.col("origin").alias("exit_station"), F.lit(True).alias("_rev")
    )
    joined = sums.join(sized_broadcast(reverse), ROUTE_KEYS, "left")
    return joined.select(*ROUTE_KEYS, "trips", "toll", F.coalesce(F.col("_rev"), F.lit(False)).alias("reverse_exists"))


def unmatched_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes of priced truck trips that find no distance, to fix the distance file."""
    trips = inputs.located_truck_trips(spark, root, ENTRY_STATION)
    return routes_without_distance(trips, inputs.distances(spark, root)).orderBy(*ROUTE_KEYS)


def all_daily_by_class_matched_only(spark: SparkSession, root: str) -> DataFrame:
    """Daily class revenue per class counting only trips whose route has a known distance."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX, missing=DROP)
    return sum_by_period(trips, DAY, "fee_units", fee_total).orderBy(*REPORT_KEYS)


def trip_prices(trips: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Trip-level repricing: distance, class fee, tolerance test and the fee kept."""
    flagged = flag_over_tolerance(trips, tolerance)
    fee = fee_total(F.col("fee_units"))
    return flagged.select(
        "line_id",
        period_key(F.col("exit_time"), DAY).alias("day"),
        "vehicle_class",
        F.col("toll_value").alias("toll"),
        "distance_m",
        fee.alias("fee"),
        "over_tolerance",
        F.when(F.col("over_tolerance"), F.lit(0.0)).otherwise(fee).alias("retained_fee"),
    )


def priced_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every paid truck trip with its distance, class fee, tolerance test at 0.25 and retained fee."""
    return trip_prices(inputs.priced_truck_trips(spark, root, ENTRY_STATION))


def ratio_histogram(trips: DataFrame) -> DataFrame:
    """Trips per class and 0.1-wide bucket of fee / toll; bucket 30 also holds every larger ratio."""
    ratio = F.col("fee") / F.col("toll_value")
    bucket = F.least(F.floor(ratio / F.lit(RATIO_BUCKET)), F.lit(LAST_RATIO_BUCKET)).cast("int")
    return trips.groupBy(F.col("class_code").cast("int").alias("class_code"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def fee_to_toll_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of class fee over recorded toll per truck class, in 0.1-wide buckets."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION, missing=DROP)
    return ratio_histogram(trips).orderBy("class_code", "bucket")


def length_bands(trips: DataFrame) -> DataFrame:
    """Trips, recorded toll and class fee per class and 50 km distance band."""
    band = (F.floor(F.col("distance_m") / F.lit(float(BAND_METRES))) * 50).cast("int")
    return trips.groupBy(F.col("class_code").cast("int").alias("class_code"), band.alias("band_km")).agg(
        F.count(F.lit(1)).alias("trips"),
        toll_total(exact_sum("toll_units")).alias("toll"),
        fee_total(exact_sum("fee_units")).alias("fee"),
    )


def trip_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Truck trips, recorded toll and class fee by 50 km band and class, over trips with a known distance."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION, missing=DROP)
    return length_bands(trips).orderBy("class_code", "band_km")


def rate_model(trips: DataFrame) -> DataFrame:
    """Per class, the least-squares line toll = intercept + slope x km over trips with a positive distance."""
    km = F.col("distance_m") / F.lit(1000.0)
    fit = trips.where(F.col("distance_m") > 0).groupBy(F.col("class_code").cast("int").alias("class_code")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.regr_intercept(F.col("toll_value"), km).alias("intercept"),
        F.regr_slope(F.col("toll_value"), km).alias("slope"),
        F.regr_r2(F.col("toll_value"), km).alias("r2"),
        F.min(km).alias("_lo"),
        F.max(km).alias("_hi"),
    )
    return fit.where(F.col("_lo") < F.col("_hi")).drop("_lo", "_hi")


def toll_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """Per truck class, a straight-line fit of recorded toll against route kilometres."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION, missing=DROP)
    return rate_model(trips).orderBy("class_code")


_GUARD4 = with_ctes(ALL_LOGS, truck_trips("entry_station"))
_GUARD3 = with_ctes(ALL_LOGS, truck_trips("entry_aux"))

# Reference SQL: monthly weight and class revenue side by side.
COMPARE_PRICING_SQL = _GUARD4 + """
SELECT substring(exit_time, 1, 7) AS period, vehicle_class, SUM(toll_value) AS weight_revenue,
       CAST(SUM(fee_dec) AS DOUBLE) AS class_revenue, CAST(SUM(fee_dec) AS DOUBLE) - SUM(toll_value) AS delta,
       COUNT(*) AS trips, COUNT(*) FILTER (WHERE NOT matched) AS unmatched_trips
FROM priced GROUP BY 1, 2"""

# Reference SQL: monthly weight and class revenue per route and class.
ROUTE_PRICING_COMPARISON_SQL = _GUARD4 + """
SELECT substring(exit_time, 1, 7) AS period, entry_station, exit_station, vehicle_class, COUNT(*) AS trips,
       SUM(toll_value) AS weight_revenue, CAST(SUM(fee_dec) AS DOUBLE) AS class_revenue,
       CAST(SUM(fee_dec) AS DOUBLE) - SUM(toll_value) AS delta
FROM priced GROUP BY 1, 2, 3, 4"""

# Reference SQL: the 50 routes losing most under class pricing.
TOP_LOSING_ROUTES_SQL = _GUARD4 + """
SELECT CAST(row_number() OVER (ORDER BY delta, entry_station, exit_station) AS INTEGER) AS rank, *
FROM (SELECT entry_station, exit_station, SUM(toll_value) AS weight_revenue, CAST(SUM(fee_dec) AS DOUBLE) AS class_revenue,
             CAST(SUM(fee_dec) - SUM(CAST(toll_value AS DECIMAL(18,4))) AS DOUBLE) AS delta
      FROM priced GROUP BY 1, 2)
ORDER BY rank LIMIT 50"""

# Reference SQL: revenue-neutral per-km rate per class.
REVENUE_NEUTRAL_RATES_SQL = _GUARD4 + """
SELECT class_code, COUNT(*) AS trips, SUM(toll_value) AS total_toll, SUM(metres) / 1000 AS total_km,
       CASE WHEN SUM(metres) <> 0 THEN SUM(toll_value) / (SUM(metres) / 1000) END AS neutral_rate,
       CAST(MIN(rate) AS DOUBLE) AS default_rate
FROM priced WHERE matched GROUP BY 1"""

# Reference SQL: routes without a distance pair.
UNMATCHED_ROUTES_SQL = _GUARD4 + """
SELECT p.entry_station, p.exit_station, COUNT(*) AS trips, SUM(p.toll_value) AS toll,
       EXISTS (SELECT 1 FROM distances d WHERE d.origin = p.exit_station AND d.dest = p.entry_station) AS reverse_exists
FROM priced p WHERE NOT p.matched GROUP BY 1, 2"""

# Reference SQL: daily class revenue over distance-matched trips only.
ALL_DAILY_BY_CLASS_MATCHED_ONLY_SQL = _GUARD3 + """
SELECT substring(exit_time, 1, 10) AS period, vehicle_class, CAST(SUM(fee_dec) AS DOUBLE) AS revenue
FROM priced WHERE matched GROUP BY 1, 2"""

# Reference SQL: trip-level repricing at c = 0.25.
PRICED_TRIPS_SQL = _GUARD4 + """
SELECT line_id, substring(exit_time, 1, 10) AS day, vehicle_class, toll_value AS toll, metres AS distance_m,
       CAST(fee_dec AS DOUBLE) AS fee, fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) AS over_tolerance,
       CASE WHEN fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) THEN 0.0 ELSE CAST(fee_dec AS DOUBLE) END AS retained_fee
FROM priced"""

# Reference SQL: fee/toll ratio histogram.
FEE_TO_TOLL_RATIO_HISTOGRAM_SQL = _GUARD4 + """
SELECT class_code, CAST(LEAST(floor(fee / toll_value / 0.1), 30) AS INTEGER) AS bucket, COUNT(*) AS trips
FROM priced WHERE matched GROUP BY 1, 2"""

# Reference SQL: 50 km distance bands.
TRIP_LENGTH_DISTRIBUTION_SQL = _GUARD4 + """
SELECT class_code, CAST(50 * floor(metres / 50000) AS INTEGER) AS band_km, COUNT(*) AS trips,
       SUM(toll_value) AS toll, CAST(SUM(fee_dec) AS DOUBLE) AS fee
FROM priced WHERE matched GROUP BY 1, 2"""

# Reference SQL: least-squares toll against km per class.
TOLL_RATE_MODEL_SQL = _GUARD4 + """
SELECT class_code, COUNT(*) AS trips, regr_intercept(toll_value, metres / 1000) AS intercept,
       regr_slope(toll_value, metres / 1000) AS slope, regr_r2(toll_value, metres / 1000) AS r2
FROM priced WHERE matched AND metres > 0 GROUP BY 1 HAVING COUNT(DISTINCT metres) >= 2"""

# Reference SQL: daily class revenue under the default and the lowest-tier tariff.
LOWEST_TIER_DAILY_BY_CLASS_SQL = _GUARD3 + "," + LOWEST_TIER_TARIFF + """
SELECT substring(p.exit_time, 1, 10) AS period, p.vehicle_class, COUNT(*) AS trips,
       CAST(SUM(p.fee_dec) AS DOUBLE) AS default_revenue,
       CAST(SUM(CAST(l.rate AS DECIMAL(18,4)) * CAST(p.metres AS DECIMAL(18,1)) * 0.001) AS DOUBLE) AS lowest_tier_revenue,
       CAST(SUM(CAST(l.rate AS DECIMAL(18,4)) * CAST(p.metres AS DECIMAL(18,1)) * 0.001) - SUM(p.fee_dec) AS DOUBLE) AS delta
FROM priced p JOIN lowest_tier l ON p.class_code = l.class_code GROUP BY 1, 2"""
