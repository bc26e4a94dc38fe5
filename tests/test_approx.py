"""Sketch answers stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tollway.plans import approx, inputs


def test_distinct_routes_within_five_percent(spark, sf001):
    trips = inputs.weight_trips(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in trips.groupBy(F.substring("exit_time", 1, 10)).agg(F.countDistinct("entry_station", "exit_station")).collect()
    }
    got = {r.period: r.est_routes for r in approx.approx_distinct_routes_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_entries_within_five_percent(spark, sf001):
    trips = inputs.weight_trips(spark, sf001)
    exact = {r[0]: r[1] for r in trips.groupBy("exit_station").agg(F.countDistinct("entry_station")).collect()}
    got = {r.exit_station: r.est_entries for r in approx.approx_distinct_entries_per_exit(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_occurring_tolls_near_the_exact_rank(spark, sf001):
    trips = inputs.weight_trips(spark, sf001)
    tolls = {}
    for r in trips.select("vehicle_class", "toll_value").collect():
        tolls.setdefault(r.vehicle_class, []).append(r.toll_value)
    for row in approx.approx_toll_quantiles(spark, sf001).collect():
        values = sorted(tolls[row.vehicle_class])
        n = len(values)
        assert row.trips == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_routes_threshold(spark):
    # Made-up trips: route a->b carries 30 of 100 trips, a->c 1, the rest spread over 69 single routes.
    rows = [("a", "b")] * 30 + [("a", "c")] + [(f"x{i}", "y") for i in range(69)]
    df = spark.createDataFrame(rows, "entry_station STRING, exit_station STRING")
    got = {(r.entry_station, r.exit_station): r.est_trips for r in approx.heavy_routes(df).collect()}
    assert got[("a", "b")] == 30 and all(v >= 1 for v in got.values())
    assert len(got) == 71  # every route holds at least 1% of 100 trips
    got_small = approx.heavy_routes(df, share=0.05).collect()
    assert [(r.entry_station, r.est_trips) for r in got_small] == [("a", 30)]
