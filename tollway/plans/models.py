"""Statistical models over trips: toll anomalies, toll prediction and demand forecasts.

* Anomalies compare each trip's toll with the median toll of its route and
  class, scaled by the median absolute deviation, both computed exactly
  from per-value counts.
* Toll prediction trains a Spark ML linear model on class, distance and exit
  time, holds out a fifth of the trips by a hash of their line id, and reports
  the held-out error per class against a per-class mean baseline.
* Demand forecasts fit a trend and a weekday effect to each busy route's
  daily trips in the logged months and project the following week. All fits
  come from grouped sums, so days without trips are counted as zero without
  materialising a route-by-day grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOLL_UNIT
from ..functions.timekeys import exit_timestamp, file_month, period_date, period_key
from ..operators.medians import weighted_median
from ..operators.pricing import attach_distance
from ..session import settled, settled_broadcast, sized_broadcast
from . import inputs
from .sql_blocks import ALL_LOGS, WEIGHT_TRIPS, with_ctes

ANOMALY_KEYS = ["entry_station", "exit_station", "vehicle_class"]
# A route and class needs this many trips before its tolls are judged.
ANOMALY_MIN_TRIPS = 5
# A toll is anomalous when it is more than this many median absolute deviations from the median.
ANOMALY_SPREAD = 5.0

# One trip in this many is held out for testing, chosen by a hash of its line id.
HOLDOUT_EVERY = 5
# Routes with at least this share of all paid trips get a demand forecast.
BUSY_ROUTE_SHARE = 0.001
FORECAST_DAYS = 7
# The toll model tells this many of the most frequent classes apart; the rest share one set of weights.
MODEL_CLASSES = 100


def toll_anomalies(trips: DataFrame) -> DataFrame:
    """Trips whose toll is more than 5 MADs from the median toll of their route and class."""
    units = trips.select("line_id", *ANOMALY_KEYS, F.col("toll_units").cast("double").alias("u"))
    counts = settled(units.groupBy(*ANOMALY_KEYS, "u").agg(F.count(F.lit(1)).alias("w")))
    centre = weighted_median(counts, ANOMALY_KEYS, "u", "w").where(F.col("n") >= ANOMALY_MIN_TRIPS)
    centre = centre.select(*ANOMALY_KEYS, F.col("median").alias("m"))
    spread_rows = counts.join(centre, ANOMALY_KEYS).select(
        *ANOMALY_KEYS, F.abs(F.col("u") - F.col("m")).alias("d"), "w"
    )
    spread = weighted_median(spread_rows, ANOMALY_KEYS, "d", "w").select(*ANOMALY_KEYS, F.col("median").alias("mad"))
    stats = settled_broadcast(centre.join(spread, ANOMALY_KEYS).where(F.col("mad") > 0))
    flagged = units.join(stats, ANOMALY_KEYS).where(F.abs(F.col("u") - F.col("m")) > F.lit(ANOMALY_SPREAD) * F.col("mad"))
    scale = F.lit(float(TOLL_UNIT))
    return flagged.select(
        "line_id",
        *ANOMALY_KEYS,
        (F.col("u") / scale).alias("toll"),
        (F.col("m") / scale).alias("median_toll"),
        (F.col("mad") / scale).alias("mad"),
    )


def toll_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Paid trips whose recorded toll is far from the usual toll of the same route and class."""
    return toll_anomalies(inputs.weight_trips(spark, root)).orderBy("line_id")


def _prediction_features(trips: DataFrame) -> DataFrame:
    ts = exit_timestamp(F.col("exit_time"))
    return trips.where(F.col("matched") & (F.col("distance_m") > 0)).select(
        "line_id",
        "vehicle_class",
        F.col("toll_value").alias("label"),
        (F.col("distance_m") / F.lit(1000.0)).alias("km"),
        F.coalesce(F.hour(ts), F.lit(12)).cast("double").alias("hour"),
        F.coalesce(F.weekday(ts), F.lit(0)).cast("string").alias("weekday"),
        (F.abs(F.xxhash64(F.col("line_id"))) % HOLDOUT_EVERY == 0).alias("held_out"),
    )


def toll_predictions(trips: DataFrame) -> DataFrame:
    """Held-out error per class of a linear toll model on class, km, class x km, hour and weekday.

    ``trips`` are paid trips with ``distance_m`` and ``matched``. Every trip is
    used: four fifths train the model, one fifth (by line id hash) tests it.
    """
    rows = settled(_prediction_features(trips))
    frequent = rows.groupBy("vehicle_class").count().orderBy(F.desc("count"), "vehicle_class").limit(MODEL_CLASSES)
    frequent = frequent.select("vehicle_class", F.col("vehicle_class").alias("model_class"))
    rows = rows.join(F.broadcast(frequent), "vehicle_class", "left").fillna("other", ["model_class"])
    train = rows.where(~F.col("held_out"))
    test = rows.where(F.col("held_out"))
    stages = [
        StringIndexer(inputCol="model_class", outputCol="class_ix", handleInvalid="keep"),
        StringIndexer(inputCol="weekday", outputCol="weekday_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["class_ix", "weekday_ix"], outputCols=["class_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["km"], outputCol="km_vec"),
        Interaction(inputCols=["class_vec", "km_vec"], outputCol="class_km"),
        VectorAssembler(inputCols=["class_vec", "class_km", "km", "hour", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=1e-6, solver="normal"),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    baseline = sized_broadcast(train.groupBy("vehicle_class").agg(F.avg("label").alias("class_mean"), F.count(F.lit(1)).alias("train_trips")))
    err = F.col("prediction") - F.col("label")
    joined = scored.join(baseline, "vehicle_class", "left")
    return joined.groupBy("vehicle_class").agg(
        F.max("train_trips").alias("train_trips"),
        F.count(F.lit(1)).alias("test_trips"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.coalesce(F.col("class_mean"), F.lit(0.0)) - F.col("label"))).alias("baseline_mae"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum((F.col("label") - F.col("class_mean")) ** 2))).alias("r2"),
    )


def weight_toll_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error per class of a model predicting the weight-based toll from class, distance and time."""
    trips = attach_distance(inputs.weight_trips(spark, root), inputs.distances(spark, root))
    return toll_predictions(trips).orderBy("vehicle_class")


def _calendar_sums(history_start: dt.date, history_days: int) -> dict[int, tuple[int, int]]:
    """Per weekday (0 = Monday): number of history days and the sum of their day indexes."""
    sums: dict[int, tuple[int, int]] = {}
    for t in range(history_days):
        k = (history_start + dt.timedelta(days=t)).weekday()
        n, s = sums.get(k, (0, 0))
        sums[k] = (n + 1, s + t)
    return sums


def forecast_routes(
    trips: DataFrame,
    history_start: dt.date,
    history_days: int,
    horizon: int = FORECAST_DAYS,
    share: float = BUSY_ROUTE_SHARE,
) -> DataFrame:
    """Daily trip forecasts for busy routes over ``horizon`` days after a history window.

    Each busy route's daily counts over the ``history_days`` days from
    ``history_start`` (zero on days without trips) get a least-squares trend
    ``level + slope x t`` plus the mean residual of each weekday; forecasts are
    clipped at zero. The fit needs only per-(route, weekday) trip counts and
    day-index sums, so it is one grouped aggregate over the trips.
    """
    if history_days < 2:
        raise ValueError("a forecast needs at least two days of history")
    day = period_date(period_key(F.col("exit_time"), "day"))
    t = F.datediff(day, F.lit(history_start))
    in_window = trips.withColumn("t", t).where((F.col("t") >= 0) & (F.col("t") < history_days))
    route_keys = ["entry_station", "exit_station"]
    by_dow = settled(
        in_window.groupBy(*route_keys, F.weekday(day).alias("dow")).agg(
            F.count(F.lit(1)).cast("double").alias("s_yk"), F.sum("t").cast("double").alias("s_tyk")
        )
    )
    all_trips = by_dow.agg(F.sum("s_yk")).first()[0] or 0.0
    d = float(history_days)
    s_t = d * (d - 1) / 2
    s_tt = (d - 1) * d * (2 * d - 1) / 6
    fits = by_dow.groupBy(*route_keys).agg(F.sum("s_yk").alias("s_y"), F.sum("s_tyk").alias("s_ty"))
    fits = fits.where(F.col("s_y") >= share * all_trips)
    slope = (F.lit(d) * F.col("s_ty") - F.lit(s_t) * F.col("s_y")) / F.lit(d * s_tt - s_t * s_t)
    fits = fits.withColumn("slope", slope).withColumn("level", (F.col("s_y") - F.col("slope") * F.lit(s_t)) / F.lit(d))

    weekdays = _calendar_sums(history_start, history_days)
    steps = []
    for i in range(horizon):
        t_f = history_days + i
        when = history_start + dt.timedelta(days=t_f)
        n_k, s_tk = weekdays.get(when.weekday(), (0, 0))
        steps.append(
            F.struct(
                F.lit(t_f).alias("t_f"),
                F.lit(when).alias("forecast_day"),
                F.lit(when.weekday()).alias("dow"),
                F.lit(float(n_k)).alias("n_k"),
                F.lit(float(s_tk)).alias("s_tk"),
            )
        )
    ahead = fits.select(
        *route_keys, "level", "slope", F.col("s_y").cast("bigint").alias("history_trips"), F.inline(F.array(*steps))
    )
    joined = ahead.join(by_dow.select(*route_keys, "dow", "s_yk"), [*route_keys, "dow"], "left")
    effect = F.when(
        F.col("n_k") > 0,
        (F.coalesce(F.col("s_yk"), F.lit(0.0)) - F.col("n_k") * F.col("level") - F.col("slope") * F.col("s_tk"))
        / F.col("n_k"),
    ).otherwise(F.lit(0.0))
    forecast = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("t_f") + effect)
    return joined.select(
        *route_keys,
        "forecast_day",
        (F.col("dow") + 1).cast("int").alias("day_of_week"),
        forecast.alias("forecast_trips"),
        "history_trips",
        F.col("slope").alias("trend_per_day"),
    )


def logged_months(lines: DataFrame) -> tuple[dt.date, int]:
    """First day and number of days from the earliest to the latest month named by the log file names."""
    months = lines.select(file_month(F.col("file_name")).alias("m")).where(F.col("m").rlike("^[12][0-9]{3}-(0[1-9]|1[0-2])$"))
    first, last = months.agg(F.min("m"), F.max("m")).first()
    if first is None:
        raise ValueError("no log file name names a month")
    start = dt.date(int(first[:4]), int(first[5:7]), 1)
    year, mon = int(last[:4]), int(last[5:7])
    following = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, (following - start).days


def route_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast daily paid trips of busy routes for the week after the last logged month, from all logged months."""
    lines = inputs.tables.exit_log_lines(spark, root)
    start, days = logged_months(lines)
    return forecast_routes(inputs.weight_trips(spark, root), start, days).orderBy(
        "entry_station", "exit_station", "forecast_day"
    )


# Reference SQL: trips far from their route and class median toll.
TOLL_ANOMALY_FLAGS_SQL = with_ctes(ALL_LOGS, WEIGHT_TRIPS) + """,
c AS (SELECT entry_station, exit_station, vehicle_class, median(toll_value) AS m, COUNT(*) AS n
      FROM weight_trips GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5),
s AS (SELECT w.entry_station, w.exit_station, w.vehicle_class, c.m, median(abs(w.toll_value - c.m)) AS mad
      FROM weight_trips w JOIN c USING (entry_station, exit_station, vehicle_class) GROUP BY 1, 2, 3, 4)
SELECT w.line_id, w.entry_station, w.exit_station, w.vehicle_class, w.toll_value AS toll, s.m AS median_toll, s.mad
FROM weight_trips w JOIN s USING (entry_station, exit_station, vehicle_class)
WHERE s.mad > 0 AND abs(w.toll_value - s.m) > 5 * s.mad"""
