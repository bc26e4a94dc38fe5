"""Daily truck revenue reports that are revised every night as lines land.

Each night adds up only the lines that landed that day. Report rows that gain
trips are filed again as a new revision with their new totals; all others are
left alone. Every night has a folder of its own, which appears when it is complete and
is never changed, so earlier revisions stay readable and running a night again does nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import exact_sum, fee_total, toll_total
from ..functions.timekeys import day_key
from ..operators.filters import ENTRY_AUX, paid_truck_trips
from ..operators.pricing import repriced_trips
from ..session import checkpoint_dir
from ..sinks.writers import folder_names, publish, write_distance_table, write_table
from ..sources import tables
from ..sources.distances import build_distance_table
from ..sources.exit_log import read_all_logs
from .sql_blocks import ALL_LOGS, truck_trips, with_ctes

KEYS = ["period", "vehicle_class"]
_TOTALS = ["trips", "toll_units", "fee_units"]
_ROWS = "period string, vehicle_class string, revision int, trips bigint, toll_units double, fee_units double"


def _revisions(spark: SparkSession, store: str) -> DataFrame:
    if not folder_names(spark, store):
        return spark.createDataFrame([], f"{_ROWS}, landing_day date")
    return spark.read.schema(f"{_ROWS}, landing_day date").parquet(store)


def revise_reports(trips: DataFrame, distances: DataFrame, store: str, day: dt.date) -> None:
    """File the report rows that the truck trips landed on ``day`` change, as their next revision under ``store``.

    Days are filed in order: a day before the last one filed is an error, unless it is filed already.
    """
    spark, store = trips.sparkSession, store.rstrip("/")
    filed, folder = folder_names(spark, store), f"landing_day={day.isoformat()}"
    if folder in filed:
        return
    if filed and filed[-1] > folder:
        raise ValueError(f"{day} lands before {filed[-1]}, which is filed already")
    earlier = _revisions(spark, store)
    priced = repriced_trips(trips, distances)
    landed = priced.groupBy(day_key(F.col("exit_time")).alias("period"), "vehicle_class").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("toll_units").alias("toll_units"), exact_sum("fee_units").alias("fee_units")
    )
    before = earlier.groupBy(*KEYS).agg(F.max_by(F.struct("revision", *_TOTALS), "revision").alias("before"))
    revised = landed.join(before, KEYS, "left").select(
        *KEYS,
        (F.coalesce("before.revision", F.lit(0)) + 1).alias("revision"),
        *[(F.col(c) + F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in _TOTALS],
    )
    publish(spark, f"{store}/{folder}", lambda path: revised.coalesce(1).write.parquet(path))


def report_revisions(spark: SparkSession, store: str) -> DataFrame:
    """Every revision filed under ``store``: landing_day, period, vehicle_class, revision, trips, weight_revenue, class_revenue."""
    return _revisions(spark, store).select(
        "landing_day", *KEYS, "revision", "trips", toll_total(F.col("toll_units")).alias("weight_revenue"), fee_total(F.col("fee_units")).alias("class_revenue")
    )


def report_as_of(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """The daily reports as they stood at the end of ``day``."""
    known = report_revisions(spark, store).where(F.col("landing_day") <= F.lit(day))
    values = ["revision", "trips", "weight_revenue", "class_revenue"]
    return known.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "revision").alias("last")).select(*KEYS, "last.*")


def nightly_report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """All revisions of the daily truck revenue reports, after one run per landing day over the lines landed that day."""
    work = f"{checkpoint_dir(spark)}/nightly-{uuid.uuid4().hex}"
    lines = tables.exit_log_lines(spark, root)
    trips = paid_truck_trips(read_all_logs(lines), ENTRY_AUX)
    columns = ["entry_station", "exit_station", "exit_time", "vehicle_class", "class_code", "toll_value", "toll_units"]
    # Landed trips by day, so that each night reads only its own.
    write_table(trips.select(*columns, F.to_date("loaded_at").alias("landing_day")), f"{work}/landed", ["landing_day"])
    write_distance_table(build_distance_table(tables.distance_lines(spark, root)), f"{work}/distances")
    landed, distances = spark.read.parquet(f"{work}/landed"), spark.read.parquet(f"{work}/distances")
    for (day,) in landed.select("landing_day").distinct().orderBy("landing_day").collect():
        revise_reports(landed.where(F.col("landing_day") == F.lit(day)), distances, f"{work}/reports", day)
    return report_revisions(spark, f"{work}/reports").orderBy("landing_day", *KEYS)


# Reference SQL: running totals over landing days.
NIGHTLY_REPORT_REVISIONS_SQL = with_ctes(ALL_LOGS, truck_trips("entry_aux")) + """,
landed AS (
  SELECT CAST(loaded_at AS DATE) AS landing_day, substring(exit_time, 1, 10) AS period, vehicle_class, COUNT(*) AS n, SUM(toll_value) AS toll, SUM(fee_dec) AS fee
  FROM priced GROUP BY 1, 2, 3
)
SELECT landing_day, period, vehicle_class, row_number() OVER w AS revision, CAST(SUM(n) OVER w AS BIGINT) AS trips, SUM(toll) OVER w AS weight_revenue, CAST(SUM(fee) OVER w AS DOUBLE) AS class_revenue
FROM landed WINDOW w AS (PARTITION BY period, vehicle_class ORDER BY landing_day)"""
