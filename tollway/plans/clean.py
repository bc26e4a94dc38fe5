"""The clean trip table: valid paid truck trips reduced to seven columns.

Later reports can read this table instead of the raw logs: it is Parquet, so
filters and column selections reach the scan, and partitioning by month and
channel lets a month's or a channel's report skip every other folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timekeys import month_key
from ..operators.filters import ENTRY_AUX, paid_truck_trips
from ..sources import tables
from ..sources.exit_log import read_all_logs
from .sql_blocks import ALL_LOGS, paid, with_ctes

CLEAN_COLUMNS = [
    "line_id",
    "channel",
    "entry_aux",
    "entry_station",
    "exit_station",
    "exit_time",
    "vehicle_class",
    "toll",
    "month",
]
CLEAN_PARTITIONS = ["month", "channel"]


def clean_trip_rows(logs: DataFrame) -> DataFrame:
    """Valid paid truck trips of parsed log lines, one row per kept line."""
    trips = paid_truck_trips(logs, ENTRY_AUX)
    return trips.select(
        "line_id",
        "channel",
        "entry_aux",
        "entry_station",
        "exit_station",
        "exit_time",
        "vehicle_class",
        F.col("toll_value").alias("toll"),
        month_key(F.col("exit_time")).alias("month"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Raw exit log lines reduced to the clean trip table."""
    return clean_trip_rows(read_all_logs(lines))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid paid truck trips from all exit logs, reduced to channel and six data fields."""
    return clean_lines(tables.exit_log_lines(spark, root))


# Reference SQL: the clean trip table.
CLEAN_TRIPS_SQL = with_ctes(ALL_LOGS, paid("entry_aux")) + """
SELECT line_id, channel, entry_aux, entry_station, exit_station, exit_time, vehicle_class,
       toll_value AS toll, substring(exit_time, 1, 7) AS month
FROM paid WHERE class_code BETWEEN 11 AND 15"""
