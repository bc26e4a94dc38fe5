"""From raw log and distance files to filed truck revenue reports, in one run.

The run is a chain of steps with stored tables between them: clean trips by
month and channel, the distance table, the report rows, and one CSV folder per
report. Each appears under its name only when it is complete. A run that was
stopped can be started again with the same output folder and goes on after the
last complete step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import strict_int
from ..functions.money import exact_sum, fee_total, toll_total, toll_units
from ..functions.timekeys import day_key
from ..operators.pricing import flag_over_tolerance, repriced_trips
from ..sinks.writers import folder_exists, publish, scenario_report_path, write_distance_table, write_report, write_table
from ..sources.distances import build_distance_table
from ..sources.log_files import read_distance_file, read_log_files
from ..sources.tariffs import DEFAULT_RATES, DEFAULT_TOLERANCE, validate_tolerance
from .clean import CLEAN_PARTITIONS, clean_lines

# The CSV reports: name, their value columns, and the rows they hold.
REPORTS = {
    "repriced": (["class_revenue"], None),
    "retained": (["retained_revenue"], None),
    "at_risk": (["toll_at_risk", "trips_at_risk"], "trips_at_risk > 0"),
}


def daily_truck_revenue(trips: DataFrame, distances: DataFrame, tolerance: float, rates: Mapping[int, float]) -> DataFrame:
    """Recorded, repriced, retained and at-risk revenue per day and class, from the clean trip table."""
    toll = F.col("toll")
    typed = trips.withColumns({"toll_value": toll, "toll_units": toll_units(toll), "class_code": strict_int(F.col("vehicle_class"))})
    flagged = flag_over_tolerance(repriced_trips(typed, distances, rates), validate_tolerance(tolerance))
    over = F.col("over_tolerance")
    return flagged.groupBy(day_key(F.col("exit_time")).alias("period"), "vehicle_class").agg(
        toll_total(exact_sum("toll_units")).alias("weight_revenue"),
        fee_total(exact_sum("fee_units")).alias("class_revenue"),
        fee_total(exact_sum(F.when(over, F.lit(0)).otherwise(F.col("fee_units")))).alias("retained_revenue"),
        toll_total(exact_sum(F.when(over, F.col("toll_units")).otherwise(F.lit(0)))).alias("toll_at_risk"),
        F.count_if(over).alias("trips_at_risk"),
    )


def file_truck_reports(
    spark: SparkSession,
    log_files: str | list[str],
    distance_file: str,
    out: str,
    tolerance: float = DEFAULT_TOLERANCE,
    tariff_id: str = "default",
    rates: Mapping[int, float] = DEFAULT_RATES,
) -> DataFrame:
    """Read raw files, store the tables under ``out``, file the daily reports there and return their rows.

    ``out/trips`` and ``out/distances`` hold the stored tables,
    ``out/<report>/tolerance=<c>/tariff_id=<tariff>`` one sorted, fully quoted CSV
    without a header for each of ``repriced``, ``retained`` and ``at_risk``. Steps that are already complete under ``out`` are not
    repeated, so use one output folder per set of input files; further tolerances and tariffs can be filed from its tables.
    """

    def step(path: str, write: Callable[[str], None]) -> str:
        if not folder_exists(spark, path):
            publish(spark, path, write)
        return path

    out = out.rstrip("/")
    trips = step(f"{out}/trips", lambda path: write_table(clean_lines(read_log_files(spark, log_files)), path, CLEAN_PARTITIONS))
    distances = step(f"{out}/distances", lambda path: write_distance_table(build_distance_table(read_distance_file(spark, distance_file)), path))

    def summarise(path: str) -> None:
        write_table(daily_truck_revenue(spark.read.parquet(trips), spark.read.parquet(distances), tolerance, rates).coalesce(1), path)

    rows = spark.read.parquet(step(scenario_report_path(f"{out}/summary", tolerance, tariff_id), summarise))
    for report, (values, kept) in REPORTS.items():
        table = rows.select("period", "vehicle_class", *values, "trips_at_risk") if kept else rows
        chosen = (table.where(kept) if kept else table).select("period", "vehicle_class", *values)
        step(scenario_report_path(f"{out}/{report}", tolerance, tariff_id), lambda path, chosen=chosen: write_report(chosen, path))
    return rows
