"""Class tariffs and tariff scenarios.

A tariff gives a per-km rate in yuan for each truck class 11-15 (truck classes
1-5). A scenario pairs a tariff with a tolerance ``c``: a trip is over
tolerance when its class fee exceeds its recorded toll by more than ``c``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import RATE_UNIT, in_units, rate_units_of

TRUCK_CLASSES = (11, 12, 13, 14, 15)

# Published class tariff, yuan per km for truck classes 11 to 15.
DEFAULT_RATES = {11: 0.5, 12: 1.0, 13: 1.5, 14: 1.8, 15: 2.0}
# Lowest tier of the alternative tariff, yuan per km for truck classes 11 to 15.
LOWEST_TIER_RATES = {11: 0.52, 12: 1.22, 13: 2.1, 14: 2.62, 15: 3.32}

# Tolerance used by the retained-revenue and revenue-at-risk reports.
DEFAULT_TOLERANCE = 0.25


def validate_rates(rates: Mapping[int, float]) -> dict[int, float]:
    """Check that a tariff prices exactly the five truck classes with finite rates."""
    if sorted(rates) != list(TRUCK_CLASSES):
        raise ValueError(f"a tariff needs rates for classes {TRUCK_CLASSES}, got {sorted(rates)}")
    checked = {}
    for code, rate in rates.items():
        rate = float(rate)
        if not math.isfinite(rate):
            raise ValueError(f"rate for class {code} is not finite: {rate!r}")
        checked[int(code)] = rate
    return checked


def validate_tolerance(tolerance: float) -> float:
    tolerance = float(tolerance)
    if not math.isfinite(tolerance):
        raise ValueError(f"tolerance is not finite: {tolerance!r}")
    return tolerance


def rate_of(class_code: Column, rates: Mapping[int, float]) -> Column:
    """The per-km rate of a class code as a double; null outside the tariff."""
    rates = validate_rates(rates)
    expr = None
    for code, rate in rates.items():
        expr = (F.when if expr is None else expr.when)(class_code == code, F.lit(rate))
    return expr


def rate_units_column(class_code: Column, rates: Mapping[int, float]) -> Column:
    """The per-km rate of a class code in 1e-4 yuan; null outside the tariff."""
    rates = validate_rates(rates)
    expr = None
    for code, rate in rates.items():
        expr = (F.when if expr is None else expr.when)(class_code == code, F.lit(rate_units_of(rate)))
    return expr


def scenario_rates(scenarios: DataFrame) -> DataFrame:
    """One row per (scenario, truck class): scenario_id, tariff_id, tolerance, class_code, rate, rate_units.

    A scenario with a non-finite rate or tolerance fails the job when the rows are read.
    """
    stacked = scenarios.select(
        "scenario_id",
        "tariff_id",
        "tolerance",
        F.inline(
            F.array(*[F.struct(F.lit(code).alias("class_code"), F.col(f"rate_{code}").alias("rate")) for code in TRUCK_CLASSES])
        ),
    )
    bad_rate = F.col("rate").isNull() | F.isnan("rate") | (F.abs(F.col("rate")) == float("inf"))
    bad_tol = F.col("tolerance").isNull() | F.isnan("tolerance") | (F.abs(F.col("tolerance")) == float("inf"))
    message = F.concat(F.lit("scenario "), F.col("scenario_id").cast("string"), F.lit(" has an invalid rate or tolerance"))
    checked_rate = F.when(bad_rate | bad_tol, F.raise_error(message)).otherwise(F.col("rate"))
    return stacked.select(
        "scenario_id",
        "tariff_id",
        F.col("tolerance").cast("double").alias("tolerance"),
        "class_code",
        checked_rate.cast("double").alias("rate"),
        in_units(F.col("rate"), RATE_UNIT).alias("rate_units"),
    )
