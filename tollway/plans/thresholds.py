"""Searches for the best tariff value over all trips: a loss budget's tolerance and the rate that earns most.

Each trip has a critical value, up to which it pays. The answer is always the
critical value of some trip, and what a value earns or puts at risk is a running
sum over the trips with larger ones. Instead of sorting all trips, a first pass
sums them up by narrow ranges of critical values. That rules out every range
but a few, and a second pass looks at single values only within those. So no
class is sorted as a whole, and no trip is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum, metre_units, toll_total
from ..operators.filters import ENTRY_AUX, ENTRY_STATION
from ..operators.pricing import DROP
from ..session import settled_broadcast
from ..sources.tariffs import DEFAULT_TOLERANCE, validate_tolerance
from . import inputs
from .sql_blocks import ALL_LOGS, truck_trips, with_ctes

# Share of recorded toll that may be at risk when choosing a tolerance.
LOSS_BUDGET = 0.05
# A range of critical values spans about a thousandth of its values.
RANGES_PER_E_FOLD = 1000
_METRE_UNITS_PER_KM = 10_000.0


def _range_of(value: Column) -> Column:
    return F.floor(F.log(value) * RANGES_PER_E_FOLD)


def _from_largest(*keys: str, order: str, inclusive: bool):
    last = Window.currentRow if inclusive else -1
    return Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, last)


def _sum(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _critical_factor(fee: Column, toll: Column) -> Column:
    """The smallest factor of at least 1 with ``fee <= toll x factor``, by that very test in doubles.

    The quotient of fee and toll can be a rounding step off, so its neighbours are tried as well.
    """
    quotient = fee / toll
    step = quotient * 1.2e-16
    tried = F.when(toll * (quotient - step) >= fee, quotient - step).when(toll * quotient >= fee, quotient)
    tried = tried.when(toll * (quotient + step) >= fee, quotient + step).otherwise(quotient + 2 * step)
    return F.when(fee <= toll, F.lit(1.0)).otherwise(F.greatest(tried, F.lit(1.0)))


def budget_tolerance(trips: DataFrame, budget_share: float = LOSS_BUDGET) -> DataFrame:
    """Per class, the smallest tolerance at which toll at risk is at most ``budget_share`` of recorded toll.

    Returns class_code, total_toll, tolerance, and toll and trips still at risk there.
    """
    rated = trips.select("class_code", "toll_units", _critical_factor(F.col("fee"), F.col("toll_value")).alias("factor"))
    rated = rated.withColumn("range", _range_of(F.col("factor")))
    ranges = rated.groupBy("class_code", "range").agg(exact_sum("toll_units").alias("units"), F.count(F.lit(1)).alias("n"))
    above = _from_largest("class_code", order="range", inclusive=False)
    ranges = ranges.select(
        "class_code",
        "range",
        _sum("units", above).alias("units_above"),
        _sum("n", above).alias("n_above"),
        F.sum("units").over(Window.partitionBy("class_code")).alias("total_units"),
    )
    # Below the lowest range that can meet the budget, more is at risk.
    within = F.col("units_above") <= F.col("total_units") * F.lit(budget_share)
    crossing = ranges.where(within).groupBy("class_code").agg(F.min_by(F.struct("range", "units_above", "n_above", "total_units"), "range").alias("at"))
    crossing = settled_broadcast(crossing.select("class_code", "at.*"))
    levels = (
        rated.join(crossing, ["class_code", "range"])
        .groupBy("class_code", "factor", "units_above", "n_above", "total_units")
        .agg(exact_sum("toll_units").alias("units"), F.count(F.lit(1)).alias("n"))
    )
    larger = _from_largest("class_code", order="factor", inclusive=False)
    at_risk = levels.select(
        "class_code",
        "factor",
        "total_units",
        (F.col("units_above") + _sum("units", larger)).alias("units"),
        (F.col("n_above") + _sum("n", larger)).alias("n"),
    )
    best = at_risk.where(F.col("units") <= F.col("total_units") * F.lit(budget_share)).groupBy("class_code", "total_units")
    return best.agg(F.min_by(F.struct("factor", "units", "n"), "factor").alias("best")).select(
        F.col("class_code").cast("int").alias("class_code"),
        toll_total(F.col("total_units")).alias("total_toll"),
        (F.col("best.factor") - 1).alias("tolerance"),
        toll_total(F.col("best.units")).alias("toll_at_risk"),
        F.col("best.n").alias("trips_at_risk"),
    )


def tolerance_for_loss_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per truck class, the smallest tolerance keeping toll at risk within 5% of recorded toll, default tariff."""
    return budget_tolerance(inputs.priced_truck_trips(spark, root, ENTRY_STATION)).orderBy("class_code")


def best_rates(trips: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per class, the per-km rate that earns most when trips priced beyond ``tolerance`` pay nothing.

    ``trips`` have toll_value and distance_m. A trip bears rates up to
    ``toll x (1 + tolerance) / km``. Returns class_code, trips, best_rate (the
    smallest on ties), best_revenue and trips_kept. Trips without a distance above zero or a finite toll take no part.
    """
    finite = F.lit(float("inf"))
    limit = F.col("toll_value") * F.lit(1.0 + validate_tolerance(tolerance)) / (F.col("distance_m") / F.lit(1000.0))
    borne = trips.where((F.col("distance_m") > 0) & (F.col("distance_m") < finite) & (F.col("toll_value") < finite)).select(
        "class_code", metre_units(F.col("distance_m")).alias("metres"), limit.alias("limit")
    )
    borne = borne.withColumn("range", _range_of(F.col("limit")))
    ranges = borne.groupBy("class_code", "range").agg(
        exact_sum("metres").alias("metres"), F.count(F.lit(1)).alias("n"), F.min("limit").alias("low"), F.max("limit").alias("high")
    )
    from_here, above = (_from_largest("class_code", order="range", inclusive=i) for i in (True, False))
    ranges = ranges.select(
        "class_code",
        "range",
        (F.col("low") * _sum("metres", from_here)).alias("reached"),
        (F.col("high") * _sum("metres", from_here)).alias("possible"),
        _sum("metres", above).alias("metres_above"),
        _sum("n", above).alias("n_above"),
        F.sum("n").over(Window.partitionBy("class_code")).alias("trips"),
    )
    # A range whose highest rate, borne by all of its trips, earns less than another range surely does is out.
    most = F.max("reached").over(Window.partitionBy("class_code"))
    open_ranges = ranges.withColumn("most", most).where(F.col("possible") * (1 + 1e-12) >= F.col("most"))
    kept = ["metres_above", "n_above", "trips"]
    levels = (
        borne.join(settled_broadcast(open_ranges.select("class_code", "range", *kept)), ["class_code", "range"])
        .groupBy("class_code", "range", "limit", *kept)
        .agg(exact_sum("metres").alias("metres"), F.count(F.lit(1)).alias("n"))
    )
    bearing = _from_largest("class_code", "range", order="limit", inclusive=True)
    earned = levels.select(
        "class_code",
        "trips",
        "limit",
        (F.col("limit") * ((F.col("metres_above") + _sum("metres", bearing)) / _METRE_UNITS_PER_KM)).alias("revenue"),
        (F.col("n_above") + _sum("n", bearing)).alias("kept"),
    )
    best = earned.groupBy("class_code", "trips").agg(
        F.max(F.struct("revenue", (-F.col("limit")).alias("minus_rate"), "kept")).alias("best")
    )
    return best.select(
        F.col("class_code").cast("int").alias("class_code"),
        "trips",
        (-F.col("best.minus_rate")).alias("best_rate"),
        F.col("best.revenue").alias("best_revenue"),
        F.col("best.kept").alias("trips_kept"),
    )


def revenue_maximising_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per truck class, the per-km rate that earns most when trips priced beyond tolerance 0.25 pay nothing."""
    return best_rates(inputs.located_truck_trips(spark, root, ENTRY_AUX, missing=DROP)).orderBy("class_code")


# Reference SQL: smallest tolerance within a 5% loss budget per class; a quotient can be one rounding step too small.
TOLERANCE_FOR_LOSS_BUDGET_SQL = with_ctes(ALL_LOGS, truck_trips("entry_station")) + """,
cand AS (
  SELECT DISTINCT class_code, GREATEST(0.0, fee / toll_value - 1) AS c FROM priced
  UNION SELECT DISTINCT class_code, GREATEST(0.0, nextafter(fee / toll_value, CAST('inf' AS DOUBLE)) - 1) FROM priced
), risk AS (
  SELECT k.class_code, k.c,
         (SELECT SUM(toll_value) FROM priced p WHERE p.class_code = k.class_code) AS total_toll,
         (SELECT COALESCE(SUM(toll_value), 0) FROM priced p WHERE p.class_code = k.class_code AND p.fee > p.toll_value * (1 + k.c)) AS toll_at_risk,
         (SELECT COUNT(*) FROM priced p WHERE p.class_code = k.class_code AND p.fee > p.toll_value * (1 + k.c)) AS trips_at_risk
  FROM cand k
)
SELECT class_code, total_toll, c AS tolerance, toll_at_risk, trips_at_risk
FROM (SELECT *, row_number() OVER (PARTITION BY class_code ORDER BY c) AS rn
      FROM risk WHERE toll_at_risk <= 0.05 * total_toll)
WHERE rn = 1"""

# Reference SQL: every trip's limit as a rate, with the kilometres of all trips that bear it.
REVENUE_MAXIMISING_RATES_SQL = with_ctes(ALL_LOGS, truck_trips("entry_aux")) + """,
borne AS (
  SELECT class_code, metres, toll_value * 1.25 / (metres / 1000) AS rate FROM priced WHERE matched AND metres > 0
), earned AS (
  SELECT class_code, rate, rate * SUM(CAST(metres AS DECIMAL(18,1))) OVER w / 1000 AS revenue, COUNT(*) OVER w AS kept, COUNT(*) OVER (PARTITION BY class_code) AS trips
  FROM borne WINDOW w AS (PARTITION BY class_code ORDER BY rate DESC RANGE UNBOUNDED PRECEDING)
)
SELECT class_code, trips, rate AS best_rate, revenue AS best_revenue, kept AS trips_kept
FROM (SELECT *, row_number() OVER (PARTITION BY class_code ORDER BY revenue DESC, rate) AS rn FROM earned) WHERE rn = 1"""
