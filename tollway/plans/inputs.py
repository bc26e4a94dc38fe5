"""Shared inputs of the plans: scanned logs, trip sets and the distance table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators.filters import ENTRY_STATION, paid_truck_trips, paid_weight_trips
from ..operators.pricing import SENTINEL, attach_distance, repriced_trips
from ..sources import tables
from ..sources.distances import build_distance_table
from ..sources.exit_log import ALL, read_logs
from ..sources.tariffs import DEFAULT_RATES


def logs(spark: SparkSession, root: str, channel: str = ALL, keep_line: bool = False) -> DataFrame:
    return read_logs(tables.exit_log_lines(spark, root), channel, keep_line)


def distances(spark: SparkSession, root: str) -> DataFrame:
    """The distance table, kept in memory after its first use.

    It is a small dimension (one row per directed station pair) that every
    repricing report joins; caching it spares each report a parse of the
    distance file. Its size does not grow with the trips.
    """
    return build_distance_table(tables.distance_lines(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)


def weight_trips(spark: SparkSession, root: str, channel: str = ALL) -> DataFrame:
    """Paid trips with a class of two or more characters and all required fields."""
    return paid_weight_trips(logs(spark, root, channel))


def truck_trips(spark: SparkSession, root: str, entry_guard: str = ENTRY_STATION, channel: str = ALL) -> DataFrame:
    """Paid truck-class trips (11-15) with the required fields, the guard field included."""
    return paid_truck_trips(logs(spark, root, channel), entry_guard)


def priced_truck_trips(
    spark: SparkSession,
    root: str,
    entry_guard: str = ENTRY_STATION,
    channel: str = ALL,
    rates: Mapping[int, float] = DEFAULT_RATES,
    missing: str = SENTINEL,
) -> DataFrame:
    """Paid truck trips with distance, rate and class fee."""
    return repriced_trips(truck_trips(spark, root, entry_guard, channel), distances(spark, root), rates, missing)


def located_truck_trips(
    spark: SparkSession, root: str, entry_guard: str = ENTRY_STATION, missing: str = SENTINEL
) -> DataFrame:
    """Paid truck trips with their route distance, not yet priced."""
    return attach_distance(truck_trips(spark, root, entry_guard), distances(spark, root), missing)
