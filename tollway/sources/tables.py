"""Locating the input tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXIT_LOG_LINES = "exit_log_lines"
DISTANCE_LINES = "distance_lines"
TARIFF_SCENARIOS = "tariff_scenarios"
DOCUMENTS = "documents"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def exit_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw exit log lines: line_id, file_name, line_no, loaded_at, line."""
    return read_table(spark, root, EXIT_LOG_LINES)


def distance_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw distance file lines: line_no, line."""
    return read_table(spark, root, DISTANCE_LINES)


def tariff_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Tariff and tolerance scenarios: scenario_id, tariff_id, tolerance, rate_11 ... rate_15."""
    return read_table(spark, root, TARIFF_SCENARIOS)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Text documents: doc_id, text, ..."""
    return read_table(spark, root, DOCUMENTS)
