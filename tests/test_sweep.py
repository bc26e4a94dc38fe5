"""The scenario sweep against pricing every trip for every scenario. All trips and scenarios are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tollway.functions.money import toll_units
from tollway.plans.sensitivity import sweep_scenarios

TRIPS = "class_code int, vehicle_class string, exit_time string, toll_value double, distance_m double"
SCENARIOS = "scenario_id bigint, tariff_id string, tolerance double, rate_11 double, rate_12 double, rate_13 double, rate_14 double, rate_15 double"


def test_many_scenarios_match_the_test_in_doubles(spark):
    rng = random.Random(4)
    # Tolls of 100 at fees of 115 stand exactly at tolerance 0.15, where doubles decide.
    trips = [(11, rng.choice(["11", "011"]), f"2017-01-0{rng.randrange(1, 4)} 08", rng.choice([100.0, 10.0, 33.3]), rng.choice([115_000.0, 230_000.0, 20_000.0, -1.0, 0.0])) for _ in range(300)]
    trips += [(12, "12", "2017-01-01 08", 5.0 * i, 1000.0 * i) for i in range(1, 40)]
    scenarios = [(i, f"t{i % 7}", rng.choice([0.0, 0.15, 0.25, 1.3, -1.0]), rng.choice([0.0, 0.5, 1.0, 0.145]), rng.choice([0.5, 5.0, 1e6]), 1.0, 1.0, 1.0) for i in range(60)]
    expected = {}
    for sid, tariff, c, *rates in scenarios:
        for code, text, time, toll, metres in trips:
            rate = rates[code - 11]
            fee, row = rate * (metres / 1000.0), expected.setdefault((sid, tariff, c, time[:10], text), [0.0, 0.0, 0.0, 0])
            over = fee > toll * (1 + c)
            for i, value in enumerate((fee, 0.0 if over else fee, toll * over, int(over))):
                row[i] += value
    frame = spark.createDataFrame(trips, TRIPS).withColumn("toll_units", toll_units(F.col("toll_value")))
    got = spark_rows(sweep_scenarios(frame, spark.createDataFrame(scenarios, SCENARIOS)))
    assert_same_rows(got, [(*k, *v) for k, v in expected.items()], 5)


def test_negative_rates_are_refused(spark):
    frame = spark.createDataFrame([], TRIPS).withColumn("toll_units", F.lit(0.0))
    with pytest.raises(ValueError, match="at least 0"):
        sweep_scenarios(frame, spark.createDataFrame([(1, "t", 0.1, -0.5, 1.0, 1.0, 1.0, 1.0)], SCENARIOS))
