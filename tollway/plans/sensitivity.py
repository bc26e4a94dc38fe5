"""Tolerance and tariff sensitivity of class pricing.

A trip is over tolerance ``c`` when its class fee exceeds its recorded toll by
more than ``c``: ``fee > toll x (1 + c)``, in doubles. The reports here ask
what happens to revenue when such trips are lost:

* retained revenue: class revenue with over-tolerance trips paying nothing;
* potential loss: recorded toll and trips that would be over tolerance;
* a sweep of both over every tariff and tolerance scenario in one scan;
* the curve of toll at risk over a grid of tolerances;
* per class, the tolerance at which nothing is at risk.

The sweep sums up trips once by kilometres per yuan of toll, which decides
whether a trip is over tolerance, so more scenarios hardly take longer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum, fee_double, fee_total, metre_units, over_tolerance, toll_total
from ..functions.timekeys import DAY, MONTH, period_key
from ..operators.filters import ENTRY_AUX, ENTRY_STATION
from ..operators.pricing import DROP, flag_over_tolerance
from ..session import kept_table, settled_broadcast, sized_broadcast
from ..sources import tables
from ..sources.tariffs import DEFAULT_TOLERANCE, TRUCK_CLASSES, scenario_rates, validate_tolerance
from . import inputs
from .sql_blocks import ALL_LOGS, truck_trips, with_ctes

REPORT_KEYS = ["period", "vehicle_class"]
# A range of kilometres per yuan spans about a thousandth of its values.
RANGES_PER_E_FOLD = 1000
# Tolerances of the risk curve: 0.00, 0.05, ..., 1.00.
CURVE_TOLERANCES = tuple(i / 20 for i in range(21))


def retained_revenue_report(trips: DataFrame, tolerance: float, grain: str = DAY) -> DataFrame:
    """Class revenue per (period, class) with over-tolerance trips paying nothing; a group losing every trip shows 0."""
    flagged = flag_over_tolerance(trips, validate_tolerance(tolerance))
    kept = F.when(F.col("over_tolerance"), F.lit(0)).otherwise(F.col("fee_units"))
    return (
        flagged.groupBy(period_key(F.col("exit_time"), grain).alias("period"), "vehicle_class")
        .agg(fee_total(exact_sum(kept)).alias("revenue"))
        .orderBy(*REPORT_KEYS)
    )


def potential_loss_report(trips: DataFrame, tolerance: float, grain: str = DAY) -> DataFrame:
    """Recorded toll and count of over-tolerance trips per (period, class); groups with none are absent."""
    flagged = flag_over_tolerance(trips, validate_tolerance(tolerance))
    return (
        flagged.where(F.col("over_tolerance"))
        .groupBy(period_key(F.col("exit_time"), grain).alias("period"), "vehicle_class")
        .agg(toll_total(exact_sum("toll_units")).alias("toll_at_risk"), F.count(F.lit(1)).alias("trips"))
        .orderBy(*REPORT_KEYS)
    )


def retained_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily class revenue per class when trips over tolerance 0.25 under the default tariff pay nothing."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return retained_revenue_report(trips, DEFAULT_TOLERANCE)


def potential_loss(spark: SparkSession, root: str) -> DataFrame:
    """Daily recorded toll and trips over tolerance 0.25 under the default tariff, per class."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return potential_loss_report(trips, DEFAULT_TOLERANCE)


def monthly_retained_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly class revenue per class when trips over tolerance 0.25 under the default tariff pay nothing.

    The same trips as the daily retained revenue, summed per month instead of per day.
    """
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return retained_revenue_report(trips, DEFAULT_TOLERANCE, MONTH)


def route_loss_report(trips: DataFrame, tolerance: float) -> DataFrame:
    """Recorded toll and count of over-tolerance trips per (entry, exit, class); routes with none are absent.

    Partial sums per task come before the shuffle on the route key, so a route
    carrying a large share of all trips sends one row per task, not its trips.
    """
    flagged = flag_over_tolerance(trips, validate_tolerance(tolerance))
    return (
        flagged.where(F.col("over_tolerance"))
        .groupBy("entry_station", "exit_station", "vehicle_class")
        .agg(F.count(F.lit(1)).alias("trips"), toll_total(exact_sum("toll_units")).alias("toll_at_risk"))
        .orderBy(F.col("toll_at_risk").desc(), "entry_station", "exit_station", "vehicle_class")
    )


def route_potential_loss(spark: SparkSession, root: str) -> DataFrame:
    """Toll and trips at risk per route and truck class, for tolerance 0.25 under the default tariff.

    Breaks the daily potential loss down by route, to show which routes carry the risk.
    """
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return route_loss_report(trips, DEFAULT_TOLERANCE)


def monthly_route_potential_loss(spark: SparkSession, root: str) -> DataFrame:
    """Toll and trips at risk per month, route and truck class, for tolerance 0.25 under the default tariff.

    Follows over time which routes carry the risk.
    """
    flagged = flag_over_tolerance(inputs.priced_truck_trips(spark, root, ENTRY_AUX), DEFAULT_TOLERANCE)
    keys = [period_key(F.col("exit_time"), MONTH).alias("period"), "entry_station", "exit_station", "vehicle_class"]
    return (
        flagged.where(F.col("over_tolerance"))
        .groupBy(*keys)
        .agg(toll_total(exact_sum("toll_units")).alias("toll_at_risk"), F.count(F.lit(1)).alias("trips"))
        .orderBy("period", F.col("toll_at_risk").desc(), "entry_station", "exit_station", "vehicle_class")
    )


def _price_range(km_per_yuan: Column) -> Column:
    """The narrow range that kilometres per yuan of toll fall in; trips without a distance come below all others."""
    return F.when(km_per_yuan > 0, F.floor(F.log(km_per_yuan) * RANGES_PER_E_FOLD)).otherwise(F.lit(-(1 << 40)))


def sweep_scenarios(trips: DataFrame, scenarios: DataFrame, grain: str = DAY) -> DataFrame:
    """Class, retained and at-risk revenue for every scenario, without pricing every trip for each of them.

    ``trips`` are paid truck trips with ``distance_m`` attached; ``scenarios``
    has one row per scenario with rates rate_11 ... rate_15, none below zero, and a tolerance of -1 or more.

    Whether a trip is over tolerance depends on its kilometres per yuan of toll
    alone. So trips are summed up once by narrow ranges of that ratio, and a
    running sum over the ranges gives what lies above a scenario's limit. Only trips in the
    range of the limit itself are put to the tolerance test in doubles.
    """
    if scenarios.where((F.least(*[f"rate_{c}" for c in TRUCK_CLASSES]) < 0) | (F.col("tolerance") < -1)).limit(1).count():
        raise ValueError("scenarios need rates of at least 0 and tolerances of at least -1")
    ranged = trips.select(
        "class_code",
        period_key(F.col("exit_time"), grain).alias("period"),
        "vehicle_class",
        "toll_value",
        "toll_units",
        "distance_m",
        _price_range(F.col("distance_m") / F.lit(1000.0) / F.col("toll_value")).alias("range"),
    )
    sums = [exact_sum("toll_units").alias("toll"), exact_sum(metre_units(F.col("distance_m"))).alias("metres"), F.count(F.lit(1)).alias("n")]
    group = ["class_code", *REPORT_KEYS]
    index = kept_table(ranged.groupBy(*group, "range").agg(*sums), "toll-index")

    # A limit this close to the edge of a range has trips to test on both sides.
    limit = F.when(F.col("rate") > 0, F.log((F.lit(1.0) + F.col("tolerance")) / F.col("rate")) * RANGES_PER_E_FOLD)
    low, high = (F.coalesce(F.floor(limit + edge), F.when(F.col("rate") > 0, F.lit(-(1 << 40))).otherwise(F.lit(1 << 40))) for edge in (-1e-6, 1e-6))
    limits = settled_broadcast(scenario_rates(scenarios).withColumns({"low": low, "high": high}))

    # Index rows and scenarios in one order, a scenario before the range of its own limit.
    values = ["toll", "metres", "n"]
    totals = index.groupBy(*group).agg(*[F.sum(v).alias(v) for v in values])
    asked = totals.select(*group, F.struct(*values).alias("total")).join(limits, "class_code")
    asked = asked.select(*group, F.col("high").alias("range"), F.struct("scenario_id", "tariff_id", "tolerance", "rate_units", "total").alias("asked"))
    merged = asked.unionByName(index, allowMissingColumns=True)
    above = Window.partitionBy(*group).orderBy(F.col("range").desc(), F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surely = merged.select(*group, "asked", *[F.coalesce(F.sum(v).over(above), F.lit(0)).alias(v) for v in values]).where(F.col("asked").isNotNull())
    surely = surely.select("asked.*", *REPORT_KEYS, *values)

    tested = limits.select("scenario_id", "class_code", "rate", "tolerance", F.explode(F.array_distinct(F.array("low", "high"))).alias("range"))
    near = ranged.join(sized_broadcast(tested), ["class_code", "range"])
    over = over_tolerance(fee_double(F.col("rate"), F.col("distance_m")), F.col("toll_value"), F.col("tolerance"))
    near = near.where(over & (F.col("range") > -(1 << 40))).groupBy("scenario_id", *REPORT_KEYS).agg(*[s.alias(f"near_{v}") for s, v in zip(sums, values)])
    both = surely.join(near, ["scenario_id", *REPORT_KEYS], "left")
    at_risk = {v: F.col(v) + F.coalesce(F.col(f"near_{v}"), F.lit(0)) for v in values}
    return both.select(
        "scenario_id",
        "tariff_id",
        "tolerance",
        *REPORT_KEYS,
        fee_total(F.col("rate_units") * F.col("total.metres")).alias("class_revenue"),
        fee_total(F.col("rate_units") * (F.col("total.metres") - at_risk["metres"])).alias("retained_revenue"),
        toll_total(at_risk["toll"]).alias("toll_at_risk"),
        at_risk["n"].alias("trips_at_risk"),
    )


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Daily class, retained and at-risk revenue per class for every scenario of the scenario table."""
    trips = inputs.located_truck_trips(spark, root, ENTRY_AUX)
    scenarios = tables.tariff_scenarios(spark, root)
    return sweep_scenarios(trips, scenarios).orderBy("scenario_id", *REPORT_KEYS)


def risk_curve(trips: DataFrame, tolerances: Sequence[float], grain: str = MONTH) -> DataFrame:
    """Trips and toll at risk for each tolerance and (period, class); zero where nothing is at risk.

    Being over tolerance is monotone in ``c``, so each trip is summarised by
    how many grid tolerances it is over (``k``). Trips are aggregated on
    (period, class, k) in one shuffle, and only those few rows are spread over
    the grid afterwards.
    """
    grid = sorted(validate_tolerance(c) for c in tolerances)
    over_count = sum(
        F.when(over_tolerance(F.col("fee"), F.col("toll_value"), c), F.lit(1)).otherwise(F.lit(0)) for c in grid
    )
    levels = trips.groupBy(
        period_key(F.col("exit_time"), grain).alias("period"), "vehicle_class", over_count.alias("k")
    ).agg(F.count(F.lit(1)).alias("n"), exact_sum("toll_units").alias("units"))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("tolerance")) for i, c in enumerate(grid)])
    spread = levels.select("period", "vehicle_class", "k", "n", "units", F.inline(steps))
    at_risk = F.col("i") < F.col("k")
    return spread.groupBy("tolerance", "period", "vehicle_class").agg(
        F.sum(F.when(at_risk, F.col("n")).otherwise(F.lit(0))).alias("trips_at_risk"),
        toll_total(F.sum(F.when(at_risk, F.col("units")).otherwise(F.lit(0)))).alias("toll_at_risk"),
    )


def tolerance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and toll at risk per class for tolerances 0.00 to 1.00 in steps of 0.05."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return risk_curve(trips, CURVE_TOLERANCES).orderBy("tolerance", *REPORT_KEYS)


def break_even(trips: DataFrame) -> DataFrame:
    """Per class: trips, largest fee/toll ratio, the tolerance at which none is over, and trips over at zero."""
    ratio = F.col("fee") / F.col("toll_value")
    return trips.groupBy(F.col("class_code").cast("int").alias("class_code")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(ratio).alias("max_ratio"),
        F.greatest(F.lit(0.0), F.max(ratio) - F.lit(1.0)).alias("break_even_c"),
        F.count_if(F.col("fee") > F.col("toll_value")).alias("over_at_zero"),
    )


def break_even_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Per truck class, the smallest tolerance with no trip over it, over trips with a known distance."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_STATION, missing=DROP)
    return break_even(trips).orderBy("class_code")


_GUARD3 = with_ctes(ALL_LOGS, truck_trips("entry_aux"))
_GUARD4 = with_ctes(ALL_LOGS, truck_trips("entry_station"))

# Reference SQL: daily class revenue without over-tolerance trips, c = 0.25.
RETAINED_REVENUE_SQL = _GUARD3 + """
SELECT substring(exit_time, 1, 10) AS period, vehicle_class,
       CAST(SUM(CASE WHEN fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) THEN 0 ELSE fee_dec END) AS DOUBLE) AS revenue
FROM priced GROUP BY 1, 2"""

# Reference SQL: daily toll and trips over tolerance 0.25.
POTENTIAL_LOSS_SQL = _GUARD3 + """
SELECT substring(exit_time, 1, 10) AS period, vehicle_class, SUM(toll_value) AS toll_at_risk, COUNT(*) AS trips
FROM priced WHERE fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) GROUP BY 1, 2"""

# Reference SQL: monthly class revenue without over-tolerance trips, c = 0.25.
MONTHLY_RETAINED_REVENUE_SQL = _GUARD3 + """
SELECT substring(exit_time, 1, 7) AS period, vehicle_class,
       CAST(SUM(CASE WHEN fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) THEN 0 ELSE fee_dec END) AS DOUBLE) AS revenue
FROM priced GROUP BY 1, 2"""

# Reference SQL: toll and trips over tolerance 0.25 per route and class.
ROUTE_POTENTIAL_LOSS_SQL = _GUARD3 + """
SELECT entry_station, exit_station, vehicle_class, COUNT(*) AS trips, SUM(toll_value) AS toll_at_risk
FROM priced WHERE fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) GROUP BY 1, 2, 3"""

# Reference SQL: toll and trips over tolerance 0.25 per month, route and class.
MONTHLY_ROUTE_POTENTIAL_LOSS_SQL = _GUARD3 + """
SELECT substring(exit_time, 1, 7) AS period, entry_station, exit_station, vehicle_class, SUM(toll_value) AS toll_at_risk, COUNT(*) AS trips
FROM priced WHERE fee > toll_value * (1 + CAST(0.25 AS DOUBLE)) GROUP BY 1, 2, 3, 4"""

# Reference SQL: every scenario of the scenario table.
SCENARIO_SWEEP_SQL = _GUARD3 + """,
rates AS (
  SELECT scenario_id, tariff_id, tolerance, class_code, rate FROM tariff_scenarios,
  (VALUES (11), (12), (13), (14), (15)) AS c(class_code),
  LATERAL (SELECT CASE class_code WHEN 11 THEN rate_11 WHEN 12 THEN rate_12 WHEN 13 THEN rate_13
                                  WHEN 14 THEN rate_14 ELSE rate_15 END AS rate)
), scored AS (
  SELECT r.scenario_id, r.tariff_id, r.tolerance, substring(p.exit_time, 1, 10) AS period, p.vehicle_class,
         p.toll_value,
         CAST(r.rate AS DECIMAL(18,4)) * CAST(p.metres AS DECIMAL(18,1)) * 0.001 AS fee_dec,
         r.rate * (p.metres / 1000.0) > p.toll_value * (1 + r.tolerance) AS over
  FROM priced p JOIN rates r ON p.class_code = r.class_code
)
SELECT scenario_id, tariff_id, tolerance, period, vehicle_class,
       CAST(SUM(fee_dec) AS DOUBLE) AS class_revenue,
       CAST(SUM(CASE WHEN over THEN 0 ELSE fee_dec END) AS DOUBLE) AS retained_revenue,
       COALESCE(SUM(CASE WHEN over THEN toll_value END), 0) AS toll_at_risk,
       COUNT(*) FILTER (WHERE over) AS trips_at_risk
FROM scored GROUP BY 1, 2, 3, 4, 5"""

# Reference SQL: monthly risk curve over tolerances 0.00 ... 1.00.
TOLERANCE_CURVE_SQL = _GUARD3 + """,
grid AS (SELECT i / 20.0 AS tolerance FROM range(21) t(i)),
groups AS (SELECT DISTINCT substring(exit_time, 1, 7) AS period, vehicle_class FROM priced)
SELECT g.tolerance, k.period, k.vehicle_class,
       (SELECT COUNT(*) FROM priced p WHERE substring(p.exit_time, 1, 7) = k.period AND p.vehicle_class = k.vehicle_class
          AND p.fee > p.toll_value * (1 + g.tolerance)) AS trips_at_risk,
       (SELECT COALESCE(SUM(p.toll_value), 0) FROM priced p WHERE substring(p.exit_time, 1, 7) = k.period
          AND p.vehicle_class = k.vehicle_class AND p.fee > p.toll_value * (1 + g.tolerance)) AS toll_at_risk
FROM grid g, groups k"""

# Reference SQL: break-even tolerance per class over matched trips.
BREAK_EVEN_TOLERANCE_SQL = _GUARD4 + """
SELECT class_code, COUNT(*) AS trips, MAX(fee / toll_value) AS max_ratio,
       GREATEST(0.0, MAX(fee / toll_value) - 1) AS break_even_c,
       COUNT(*) FILTER (WHERE fee > toll_value) AS over_at_zero
FROM priced WHERE matched GROUP BY 1"""
