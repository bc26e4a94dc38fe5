"""Day-by-day views of daily revenue: running totals, changes, rolling sums, ranks and weekday profiles.

Each first reduces trips to one row per (day, class) with an exact revenue
sum, then applies windows or joins to those few rows. Windows partition by
class or day, never over the whole table, and run after the trip-level
aggregate, so their input does not grow with the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum, fee_total, toll_total
from ..functions.timekeys import DAY, period_date, period_key
from ..operators.filters import ENTRY_AUX
from . import inputs
from .sql_blocks import ALL_LOGS, WEIGHT_TRIPS, truck_trips, with_ctes

REPORT_KEYS = ["period", "vehicle_class"]


def daily_units(trips: DataFrame, amount: str) -> DataFrame:
    """Exact sum of ``amount`` per (day, class), with the day as a DATE (null when not a valid date)."""
    sums = trips.groupBy(period_key(F.col("exit_time"), DAY).alias("period"), "vehicle_class").agg(
        exact_sum(amount).alias("units")
    )
    return sums.withColumn("day", period_date(F.col("period")))


def month_to_date(daily: DataFrame) -> DataFrame:
    """Revenue per (day, class) with its running total over earlier days of the same month prefix."""
    month = F.substring(F.col("period"), 1, 7)
    running = Window.partitionBy("vehicle_class", month).orderBy("period").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "period",
        "vehicle_class",
        fee_total(F.col("units")).alias("revenue"),
        fee_total(F.sum("units").over(running)).alias("month_to_date"),
    )


def month_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily class-priced truck revenue per class with its running month-to-date total."""
    trips = inputs.priced_truck_trips(spark, root, ENTRY_AUX)
    return month_to_date(daily_units(trips, "fee_units")).orderBy(*REPORT_KEYS)


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each (day, class) revenue beside the same class's revenue on the calendar day before."""
    previous = daily.where(F.col("day").isNotNull()).select(
        "vehicle_class", F.date_add(F.col("day"), 1).alias("day"), F.col("units").alias("prev_units")
    )
    joined = daily.join(previous, ["vehicle_class", "day"], "left")
    return joined.select(
        "period",
        "vehicle_class",
        toll_total(F.col("units")).alias("revenue"),
        toll_total(F.col("prev_units")).alias("previous_revenue"),
        toll_total(F.col("units") - F.col("prev_units")).alias("change"),
    )


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily recorded revenue per class compared with the previous calendar day."""
    return day_over_day(daily_units(inputs.weight_trips(spark, root), "toll_units")).orderBy(*REPORT_KEYS)


def rolling_7day(daily: DataFrame) -> DataFrame:
    """Each (day, class) revenue with the class's total over the seven calendar days ending that day."""
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("vehicle_class").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "period",
        "vehicle_class",
        toll_total(F.col("units")).alias("revenue"),
        F.when(F.col("day").isNotNull(), toll_total(F.sum("units").over(week))).alias("revenue_7d"),
    )


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily recorded revenue per class with the total of the seven calendar days ending that day."""
    return rolling_7day(daily_units(inputs.weight_trips(spark, root), "toll_units")).orderBy(*REPORT_KEYS)


def class_rank(daily: DataFrame) -> DataFrame:
    """Dense rank of classes by revenue within each day, highest first; equal revenues share a rank."""
    order = Window.partitionBy("period").orderBy(F.col("units").desc())
    return daily.select(
        "period",
        "vehicle_class",
        toll_total(F.col("units")).alias("revenue"),
        F.dense_rank().over(order).cast("int").alias("rank"),
    )


def daily_class_rank(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle classes ranked by recorded revenue within each day."""
    return class_rank(daily_units(inputs.weight_trips(spark, root), "toll_units")).orderBy("period", "rank", "vehicle_class")


def weekday(daily: DataFrame) -> DataFrame:
    """Days, total and average daily revenue per (ISO day of week, class); invalid dates skipped."""
    valid = daily.where(F.col("day").isNotNull())
    sums = valid.groupBy((F.weekday(F.col("day")) + 1).alias("day_of_week"), "vehicle_class").agg(
        F.count(F.lit(1)).alias("days"), F.sum("units").alias("units")
    )
    return sums.select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "vehicle_class",
        "days",
        toll_total(F.col("units")).alias("revenue"),
        (toll_total(F.col("units")) / F.col("days")).alias("avg_daily_revenue"),
    )


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average daily recorded revenue per vehicle class by day of the week."""
    return weekday(daily_units(inputs.weight_trips(spark, root), "toll_units")).orderBy("day_of_week", "vehicle_class")


_DAILY_WEIGHT = with_ctes(ALL_LOGS, WEIGHT_TRIPS) + """,
daily AS (
  SELECT substring(exit_time, 1, 10) AS period, vehicle_class, SUM(CAST(toll_value AS DECIMAL(18,4))) AS revenue,
         CASE WHEN regexp_full_match(substring(exit_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substring(exit_time, 1, 10) AS DATE) END AS day
  FROM weight_trips GROUP BY 1, 2
)"""

# Reference SQL: daily class revenue with month-to-date totals.
MONTH_TO_DATE_REVENUE_SQL = with_ctes(ALL_LOGS, truck_trips("entry_aux")) + """,
daily AS (SELECT substring(exit_time, 1, 10) AS period, vehicle_class, SUM(fee_dec) AS revenue FROM priced GROUP BY 1, 2)
SELECT period, vehicle_class, CAST(revenue AS DOUBLE) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY vehicle_class, substring(period, 1, 7) ORDER BY period
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS month_to_date
FROM daily"""

# Reference SQL: change against the previous calendar day.
DAY_OVER_DAY_CHANGE_SQL = _DAILY_WEIGHT + """
SELECT a.period, a.vehicle_class, CAST(a.revenue AS DOUBLE) AS revenue, CAST(b.revenue AS DOUBLE) AS previous_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) AS change
FROM daily a LEFT JOIN daily b ON a.vehicle_class = b.vehicle_class AND b.day = a.day - INTERVAL 1 DAY"""

# Reference SQL: seven-day rolling totals.
ROLLING_7DAY_REVENUE_SQL = _DAILY_WEIGHT + """
SELECT a.period, a.vehicle_class, CAST(a.revenue AS DOUBLE) AS revenue,
       CASE WHEN a.day IS NOT NULL THEN CAST((SELECT SUM(b.revenue) FROM daily b WHERE b.vehicle_class = a.vehicle_class
            AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS DOUBLE) END AS revenue_7d
FROM daily a"""

# Reference SQL: dense rank of classes within each day.
DAILY_CLASS_RANK_SQL = _DAILY_WEIGHT + """
SELECT period, vehicle_class, CAST(revenue AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY period ORDER BY revenue DESC) AS INTEGER) AS rank
FROM daily"""

# Reference SQL: weekday profile.
WEEKDAY_PROFILE_SQL = _DAILY_WEIGHT + """
SELECT CAST(isodow(day) AS INTEGER) AS day_of_week, vehicle_class, COUNT(*) AS days, CAST(SUM(revenue) AS DOUBLE) AS revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_daily_revenue
FROM daily WHERE day IS NOT NULL GROUP BY 1, 2"""
