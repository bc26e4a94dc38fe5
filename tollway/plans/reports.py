"""Revenue reports per day or month and vehicle class.

Twelve presets cover the channel (cash, electronic or all logs), the grain
(day or month) and the basis: the toll recorded under weight pricing, or the
class fee ``rate x distance`` of the class tariff. The presets also fix which
field guards the entry (field 3 or field 4) because the report jobs differ in
exactly that, so their totals need not add up across presets.

Plan shape for a class-priced report: one scan of the log lines, one split per
line, a broadcast distance lookup, a partial hash aggregate per task and a
single shuffle of (period, class) partial sums; sorting adds an exchange of
report rows only.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import (
    CASH_FILE_TAG,
    CASH_WIDTH,
    ELECTRONIC_FILE_TAG,
    ELECTRONIC_WIDTH,
    LOG_WIDTHS,
    as_double,
    positive,
    strict_int,
)
from ..functions.money import exact_sum, fee_total, fee_units, metre_units, toll_total, toll_units
from ..functions.timekeys import DAY, MONTH, period_key
from ..operators.filters import (
    ENTRY_AUX,
    ENTRY_STATION,
    paid_truck_trips,
    paid_weight_trips,
    required_fields,
)
from ..operators.pricing import SENTINEL, attach_distance, repriced_trips
from ..session import settled_broadcast
from ..sources.exit_log import ALL, CASH, ELECTRONIC, is_header, parse_log_lines, read_logs
from ..sources.tariffs import DEFAULT_RATES, TRUCK_CLASSES, rate_units_column
from ..sources import tables
from . import inputs
from .sql_blocks import LOGS_BY_CHANNEL, WEIGHT_TRIPS, truck_trips, with_ctes

WEIGHT = "weight"
CLASS = "class"
REPORT_KEYS = ["period", "vehicle_class"]


@dataclass(frozen=True)
class Preset:
    """What one revenue report reads and sums."""

    channel: str
    grain: str
    basis: str
    entry_guard: str


# The twelve report presets: channel, grain, basis and the field that guards the entry.
PRESETS = {
    "cash_daily_by_weight": Preset(CASH, DAY, WEIGHT, ENTRY_STATION),
    "cash_monthly_by_weight": Preset(CASH, MONTH, WEIGHT, ENTRY_STATION),
    "cash_daily_by_class": Preset(CASH, DAY, CLASS, ENTRY_AUX),
    "cash_monthly_by_class": Preset(CASH, MONTH, CLASS, ENTRY_STATION),
    "electronic_daily_by_weight": Preset(ELECTRONIC, DAY, WEIGHT, ENTRY_STATION),
    "electronic_monthly_by_weight": Preset(ELECTRONIC, MONTH, WEIGHT, ENTRY_STATION),
    "electronic_daily_by_class": Preset(ELECTRONIC, DAY, CLASS, ENTRY_STATION),
    "electronic_monthly_by_class": Preset(ELECTRONIC, MONTH, CLASS, ENTRY_STATION),
    "all_daily_by_weight": Preset(ALL, DAY, WEIGHT, ENTRY_STATION),
    "all_monthly_by_weight": Preset(ALL, MONTH, WEIGHT, ENTRY_STATION),
    "all_daily_by_class": Preset(ALL, DAY, CLASS, ENTRY_AUX),
    "all_monthly_by_class": Preset(ALL, MONTH, CLASS, ENTRY_STATION),
}


def sum_by_period(trips: DataFrame, grain: str, amount: str, total) -> DataFrame:
    """Sum an exact money column by (period, raw class text); periods without trips have no row."""
    return trips.groupBy(period_key(F.col("exit_time"), grain).alias("period"), "vehicle_class").agg(
        total(exact_sum(amount)).alias("revenue")
    )


def revenue_report(
    lines: DataFrame,
    preset: Preset,
    distances: DataFrame | None = None,
    rates: Mapping[int, float] = DEFAULT_RATES,
    missing: str = SENTINEL,
) -> DataFrame:
    """One revenue report over raw log lines: period, vehicle_class, revenue, sorted by both keys."""
    logs = read_logs(lines, preset.channel)
    if preset.basis == WEIGHT:
        trips = paid_weight_trips(logs)
        report = sum_by_period(trips, preset.grain, "toll_units", toll_total)
    elif preset.basis == CLASS:
        if distances is None:
            raise ValueError("class-priced reports need the distance table")
        trips = repriced_trips(paid_truck_trips(logs, preset.entry_guard), distances, rates, missing)
        report = sum_by_period(trips, preset.grain, "fee_units", fee_total)
    else:
        raise ValueError(f"basis must be {WEIGHT!r} or {CLASS!r}, not {preset.basis!r}")
    return report.orderBy(*REPORT_KEYS)


def _channel_rows(preset: Preset) -> Column:
    """True for parsed lines (with ``_head``) that the preset's channel reader keeps."""
    if preset.channel == ALL:
        return F.col("width").isin(*LOG_WIDTHS) & ~is_header(F.col("rate_version"))
    tag, width = (CASH_FILE_TAG, CASH_WIDTH) if preset.channel == CASH else (ELECTRONIC_FILE_TAG, ELECTRONIC_WIDTH)
    return F.col("file_name").contains(tag) & (F.col("width") == width) & F.col("_head").isNull()


def _basis_rows(preset: Preset) -> Column:
    """True for typed lines that are paid trips of the preset's basis and entry guard."""
    paid = required_fields(preset.entry_guard) & positive(F.col("toll_value"))
    if preset.basis == WEIGHT:
        return paid & (F.length(F.col("vehicle_class")) >= 2)
    return paid & F.col("class_code").between(TRUCK_CLASSES[0], TRUCK_CLASSES[-1])


def preset_reports(
    lines: DataFrame,
    distances: DataFrame,
    presets: Mapping[str, Preset] = PRESETS,
    rates: Mapping[int, float] = DEFAULT_RATES,
) -> DataFrame:
    """Several presets' reports from one scan of the lines: report, period, vehicle_class, revenue.

    Running the presets one by one reads the whole log once per preset. Here
    each line is split once, marked if it repeats line 1 or 2 of its file (a
    size-checked broadcast join), priced once, and tagged with every preset
    whose rows it belongs to; it then stands for one (report, period, units)
    row per such preset. One partial aggregate and one shuffle of
    (report, period, class) sums serve all presets, and each report's rows
    equal that preset's own report.
    """
    heads = lines.where(F.col("line_no").isin(1, 2)).select("file_name", "line").distinct()
    parsed = parse_log_lines(lines, keep_line=True)
    marked = parsed.join(settled_broadcast(heads.withColumn("_head", F.lit(True))), ["file_name", "line"], "left")
    typed = marked.withColumns(
        {"toll_value": as_double(F.col("toll")), "class_code": strict_int(F.col("vehicle_class"))}
    )
    located = attach_distance(typed, distances, SENTINEL)
    # Units are computed only where some preset can keep the line, so a NaN toll or
    # distance on a line that no preset keeps is never cast to a whole number.
    truck = F.col("class_code").between(TRUCK_CLASSES[0], TRUCK_CLASSES[-1])
    code_rate = rate_units_column(F.col("class_code"), rates)
    priced = located.withColumns(
        {
            "toll_units": F.when(positive(F.col("toll_value")), toll_units(F.col("toll_value"))),
            "fee_units": F.when(truck, fee_units(code_rate, metre_units(F.col("distance_m")))),
        }
    )
    tags = []
    for name, preset in presets.items():
        units = F.col("toll_units") if preset.basis == WEIGHT else F.col("fee_units")
        keep = F.coalesce(_channel_rows(preset) & _basis_rows(preset), F.lit(False))
        tags.append(
            F.when(
                keep,
                F.struct(
                    F.lit(name).alias("report"),
                    period_key(F.col("exit_time"), preset.grain).alias("period"),
                    units.alias("units"),
                ),
            )
        )
    tagged = priced.select(
        "vehicle_class", F.inline(F.filter(F.array(*tags), lambda tag: tag.isNotNull()))
    )
    sums = tagged.groupBy("report", "period", "vehicle_class").agg(exact_sum("units").alias("units"))
    by_weight = [name for name, preset in presets.items() if preset.basis == WEIGHT]
    revenue = F.when(F.col("report").isin(*by_weight), toll_total(F.col("units"))).otherwise(fee_total(F.col("units")))
    return sums.select("report", *REPORT_KEYS, revenue.alias("revenue")).orderBy("report", *REPORT_KEYS)


def all_revenue_reports(spark: SparkSession, root: str) -> DataFrame:
    """All twelve revenue reports from a single scan of the exit logs, one ``report`` column naming each."""
    return preset_reports(tables.exit_log_lines(spark, root), inputs.distances(spark, root))


def run_preset(spark: SparkSession, root: str, name: str) -> DataFrame:
    preset = PRESETS[name]
    lines = tables.exit_log_lines(spark, root)
    dist = inputs.distances(spark, root) if preset.basis == CLASS else None
    return revenue_report(lines, preset, dist)


def cash_daily_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded cash tolls per day and class."""
    return run_preset(spark, root, "cash_daily_by_weight")


def cash_monthly_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded cash tolls per month and class."""
    return run_preset(spark, root, "cash_monthly_by_weight")


def cash_daily_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Cash truck trips repriced by the class tariff, per day and class."""
    return run_preset(spark, root, "cash_daily_by_class")


def cash_monthly_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Cash truck trips repriced by the class tariff, per month and class."""
    return run_preset(spark, root, "cash_monthly_by_class")


def electronic_daily_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded electronic tolls per day and class."""
    return run_preset(spark, root, "electronic_daily_by_weight")


def electronic_monthly_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded electronic tolls per month and class."""
    return run_preset(spark, root, "electronic_monthly_by_weight")


def electronic_daily_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Electronic truck trips repriced by the class tariff, per day and class."""
    return run_preset(spark, root, "electronic_daily_by_class")


def electronic_monthly_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Electronic truck trips repriced by the class tariff, per month and class."""
    return run_preset(spark, root, "electronic_monthly_by_class")


def all_daily_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded tolls of all logs per day and class."""
    return run_preset(spark, root, "all_daily_by_weight")


def all_monthly_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Recorded tolls of all logs per month and class."""
    return run_preset(spark, root, "all_monthly_by_weight")


def all_daily_by_class(spark: SparkSession, root: str) -> DataFrame:
    """All truck trips repriced by the class tariff, per day and class."""
    return run_preset(spark, root, "all_daily_by_class")


def all_monthly_by_class(spark: SparkSession, root: str) -> DataFrame:
    """All truck trips repriced by the class tariff, per month and class."""
    return run_preset(spark, root, "all_monthly_by_class")


def _preset_sql(preset: Preset) -> str:
    n = 10 if preset.grain == DAY else 7
    if preset.basis == WEIGHT:
        body = with_ctes(LOGS_BY_CHANNEL[preset.channel], WEIGHT_TRIPS)
        return body + f"""
SELECT substring(exit_time, 1, {n}) AS period, vehicle_class, SUM(toll_value) AS revenue
FROM weight_trips GROUP BY 1, 2"""
    body = with_ctes(LOGS_BY_CHANNEL[preset.channel], truck_trips(preset.entry_guard))
    return body + f"""
SELECT substring(exit_time, 1, {n}) AS period, vehicle_class, CAST(SUM(fee_dec) AS DOUBLE) AS revenue
FROM priced GROUP BY 1, 2"""


# Reference SQL of each report preset, over views named after the input tables.
REPORT_SQL = {name: _preset_sql(preset) for name, preset in PRESETS.items()}

# Reference SQL: the twelve presets' reports stacked, each under its name.
ALL_REVENUE_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, * FROM ({sql})" for name, sql in REPORT_SQL.items()
)
