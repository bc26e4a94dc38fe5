"""Scans of the raw inputs as typed tables: the log readers and the distance table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables
from ..sources.distances import build_distance_table as distance_table
from ..sources.exit_log import read_all_log_fields, read_cash_log as cash_log, read_electronic_log as electronic_log
from .sql_blocks import ALL_LOGS, CASH_LOGS, DISTANCES, ELECTRONIC_LOGS, with_ctes


def read_cash_log(spark: SparkSession, root: str) -> DataFrame:
    """Cash exit log data lines with the seven used fields as raw text."""
    return cash_log(tables.exit_log_lines(spark, root))


def read_electronic_log(spark: SparkSession, root: str) -> DataFrame:
    """Electronic exit log data lines with the seven used fields as raw text."""
    return electronic_log(tables.exit_log_lines(spark, root))


def read_all_logs(spark: SparkSession, root: str) -> DataFrame:
    """All exit log data lines of both layouts with the seven used fields as raw text."""
    return read_all_log_fields(tables.exit_log_lines(spark, root))


def build_distance_table(spark: SparkSession, root: str) -> DataFrame:
    """One distance per directed station pair, the latest line of the distance file winning."""
    return distance_table(tables.distance_lines(spark, root))


_SCAN_COLUMNS = """
SELECT file_name, line_no, channel, rate_version, entry_aux, entry_station, exit_station, exit_time, vehicle_class, toll
FROM logs"""

# Reference SQL: cash log scan.
READ_CASH_LOG_SQL = with_ctes(CASH_LOGS) + _SCAN_COLUMNS
# Reference SQL: electronic log scan.
READ_ELECTRONIC_LOG_SQL = with_ctes(ELECTRONIC_LOGS) + _SCAN_COLUMNS
# Reference SQL: scan of all logs.
READ_ALL_LOGS_SQL = with_ctes(ALL_LOGS) + _SCAN_COLUMNS
# Reference SQL: the distance table.
BUILD_DISTANCE_TABLE_SQL = with_ctes(DISTANCES) + """
SELECT origin, dest, distance_m FROM distances"""
