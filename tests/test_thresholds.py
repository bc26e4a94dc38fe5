"""The searches for a tolerance and for the best rate against trying every value. All trips are made up."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tollway.functions.money import toll_units
from tollway.plans.thresholds import best_rates, budget_tolerance


def _trips(seed, n=400):
    """(class_code, toll, metres) with many ties, one route that makes up a third of the trips, and extreme tolls."""
    rng = random.Random(seed)
    rows = [(rng.choice([11, 12]), rng.choice([5.0, 10.0, 12.5, 38.1, 56.1]), rng.choice([1000.0, 1000.04, 20_000.0, 77_700.0, 123_456.7])) for _ in range(n)]
    return rows + [(11, 10.0, 20_000.0)] * (n // 2) + [(12, 0.0001, 5e6), (12, 1e9, 1.0), (13, 7.0, 9_000.0)]


def test_best_rates_equal_trying_every_limit(spark):
    for seed in range(3):
        rows = _trips(seed)
        expected = []
        for code in (11, 12, 13):
            own = [(toll * 1.25 / (metres / 1000.0), Fraction(str(metres)) / 1000) for c, toll, metres in rows if c == code]
            rate = max(sorted({r for r, _ in own}), key=lambda x: x * float(sum(km for r, km in own if r >= x)))
            kept = [km for r, km in own if r >= rate]
            expected.append((code, len(own), rate, rate * float(sum(kept)), len(kept)))
        odd = [(11, float("inf"), 10.0), (11, 5.0, 0.0), (11, 5.0, -1.0)]
        trips = spark.createDataFrame(rows + odd, "class_code int, toll_value double, distance_m double")
        assert_same_rows(spark_rows(best_rates(trips)), expected, 1)


def test_equal_revenue_goes_to_the_smaller_rate(spark):
    # Rate 1 over 2 km and rate 2 over 1 km both earn 2 yuan.
    trips = spark.createDataFrame([(11, 0.8, 1000.0), (11, 1.6, 1000.0)], "class_code int, toll_value double, distance_m double")
    assert spark_rows(best_rates(trips)) == [(11, 2, 1.0, 2.0, 2)]


def test_tolerance_is_the_smallest_within_the_budget(spark):
    for seed in range(3):
        for share in (0.05, 0.4):
            rows = [(code, toll, metres * 0.0007) for code, toll, metres in _trips(seed)]
            expected = []
            for code in (11, 12, 13):
                own = [(toll, fee) for c, toll, fee in rows if c == code]
                total = sum(toll for toll, _ in own)
                tried = {max(0.0, fee / toll * (1 + k * 1.2e-16) - 1) for toll, fee in own for k in (-1, 0, 1, 2)} | {0.0}
                risk = lambda c: [toll for toll, fee in own if fee > toll * (1 + c)]
                best = min(c for c in tried if sum(risk(c)) <= share * total)
                expected.append((code, total, best, sum(risk(best)), len(risk(best))))
            trips = spark.createDataFrame(rows, "class_code int, toll_value double, fee double").withColumn("toll_units", toll_units(F.col("toll_value")))
            assert_same_rows(spark_rows(budget_tolerance(trips, share)), expected, 1)


def test_a_trip_at_the_boundary_is_decided_by_the_double_test(spark):
    # For some amounts, toll x (fee / toll) is a rounding step less than the fee.
    toll, fee = next((t / 10, m / 1000) for t in range(101, 999, 2) for m in range(200_000, 200_400) if m / 1000 > t / 10 * (1 + (m / 1000 / (t / 10) - 1)))
    trips = spark.createDataFrame([(11, toll, fee), (11, 0.5 * toll, 1.0)], "class_code int, toll_value double, fee double")
    row = budget_tolerance(trips.withColumn("toll_units", toll_units(F.col("toll_value")))).first()
    assert row.trips_at_risk == 0 and fee <= toll * (1 + row.tolerance)
