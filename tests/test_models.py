"""Anomaly flags, the toll model and the demand forecast against brute-force answers."""

from __future__ import annotations

import datetime as dt
import statistics

from tollway.operators.medians import group_median
from tollway.plans import models


def test_group_median_odd_even_and_repeats(spark):
    # Made-up values: group a has an odd count with repeats, b an even count, c one value.
    rows = [("a", v) for v in (5.0, 1.0, 5.0, 3.0, 9.0)] + [("b", v) for v in (4.0, 1.0, 2.0, 10.0)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    got = {r.k: (r.n, r.median) for r in group_median(df, ["k"], "v").collect()}
    assert got == {"a": (5, 5.0), "b": (4, 3.0), "c": (1, 7.0)}


def brute_anomalies(rows):
    groups = {}
    for line_id, e, x, c, toll in rows:
        groups.setdefault((e, x, c), []).append((line_id, toll))
    out = set()
    for key, items in groups.items():
        if len(items) < 5:
            continue
        tolls = [t for _, t in items]
        m = statistics.median(tolls)
        mad = statistics.median([abs(t - m) for t in tolls])
        for line_id, t in items:
            if mad > 0 and abs(t - m) > 5 * mad:
                out.add((line_id, m, mad))
    return out


def test_toll_anomalies_match_brute_force(spark):
    # Made-up trips: one route with a wild toll, one with identical tolls (MAD 0), one too small to judge.
    rows = []
    i = 0
    for toll in (10, 11, 10, 12, 11, 10, 95):
        i += 1
        rows.append((i, "a", "b", "11", float(toll)))
    for toll in (20, 20, 20, 20, 20, 80):
        i += 1
        rows.append((i, "a", "c", "12", float(toll)))
    for toll in (1, 100, 1000):
        i += 1
        rows.append((i, "b", "c", "11", float(toll)))
    df = spark.createDataFrame(rows, "line_id BIGINT, entry_station STRING, exit_station STRING, vehicle_class STRING, toll DOUBLE")
    df = df.withColumn("toll_units", (df.toll * 10000).cast("long"))
    got = {(r.line_id, r.median_toll, r.mad) for r in models.toll_anomalies(df).collect()}
    assert got == brute_anomalies(rows)
    assert {g[0] for g in got} == {7}


def test_toll_model_beats_the_class_mean_on_held_out_trips(spark):
    # Made-up trips whose toll is linear in km per class, with a little noise.
    rows = []
    for i in range(3000):
        cls = "11" if i % 2 else "12"
        km = 10 + (i * 37) % 200
        rate = 0.6 if cls == "11" else 1.1
        toll = 5 + rate * km + ((i * 13) % 7 - 3) * 0.1
        rows.append((i, cls, km * 1000.0, True, float(toll), f"2017-01-{1 + i % 28:02d} {i % 24:02d}:00:00"))
    df = spark.createDataFrame(
        rows, "line_id BIGINT, vehicle_class STRING, distance_m DOUBLE, matched BOOLEAN, toll_value DOUBLE, exit_time STRING"
    )
    out = {r.vehicle_class: r for r in models.toll_predictions(df).collect()}
    assert set(out) == {"11", "12"}
    for r in out.values():
        assert r.test_trips > 0 and r.train_trips > r.test_trips
        assert r.mae < 0.2 * r.baseline_mae
        assert r.r2 > 0.99


def test_forecast_recovers_trend_and_weekday_effect(spark):
    # Made-up route with 10 + 0.5 t trips a day and 4 extra on Saturdays, plus a quiet route.
    start = dt.date(2017, 1, 1)
    rows = []
    for t in range(31):
        day = start + dt.timedelta(days=t)
        n = 10 + t // 2 * 1 + (4 if day.weekday() == 5 else 0)
        rows += [("a", "b", f"{day.isoformat()} 08:00:00")] * n
    rows += [("q", "r", "2017-01-05 08:00:00")]
    df = spark.createDataFrame(rows, "entry_station STRING, exit_station STRING, exit_time STRING")
    got = models.forecast_routes(df, start, 31, horizon=7, share=0.01).collect()
    assert {(r.entry_station, r.exit_station) for r in got} == {("a", "b")}
    assert len(got) == 7
    by_day = {r.forecast_day: r.forecast_trips for r in got}
    for i in range(7):
        day = start + dt.timedelta(days=31 + i)
        truth = 10 + (31 + i) // 2 + (4 if day.weekday() == 5 else 0)
        assert abs(by_day[day] - truth) < 2.0


def test_forecast_history_spans_all_logged_months(spark):
    lines = spark.createDataFrame([("cash201703.csv",), ("cash201701.csv",), ("cash209913.csv",)], "file_name STRING")
    assert models.logged_months(lines) == (dt.date(2017, 1, 1), 31 + 28 + 31)


def test_a_class_with_one_toll_has_an_error_but_no_r2(spark):
    # Made-up trips: class 12 always pays the same.
    rows = [(i, "11" if i % 2 else "12", 10.0 + i % 7 if i % 2 else 20.0, 1000.0 * (1 + i % 9), "2017-01-01 08:00:00", True) for i in range(400)]
    trips = spark.createDataFrame(rows, "line_id bigint, vehicle_class string, toll_value double, distance_m double, exit_time string, matched boolean")
    got = {r.vehicle_class: r for r in models.toll_predictions(trips).collect()}
    assert got["12"].r2 is None and got["12"].mae >= 0 and got["11"].r2 is not None
