"""Breakdowns and audits of the small hand-made logs, against results worked out by hand."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import TRIPS, trip_line, write_tables
from tollway.plans import comparison, quality, sensitivity, thresholds, timeline, traffic

D1, D2, FEB = "2017-01-01", "2017-01-02", "2017-02-01"
# At each tolerance from 0.00 to 1.00: class 11 has trips with a fee of 50 yuan for tolls of 40, 30 and 30, class 13 one with 30 for 20.
CLASS_11_AT_RISK = [(3, 100.0)] * 5 + [(2, 60.0)] * 9 + [(0, 0.0)] * 7
CLASS_13_AT_RISK = [(1, 20.0)] * 10 + [(0, 0.0)] * 11

# Query, number of key columns, and its rows. Routes 101-102, 101-103 and 102-103 are 100, 50 and 20 km long; 102-101 has no distance.
CASES = {
    "channel_daily_revenue_share": (traffic, 1, [(D1, 155.0, 130.0, 130 / 285), (D2, 195.0, 120.0, 120 / 315), (FEB, 0.0, 120.0, 1.0)]),
    "class_mix_daily": (
        traffic, 2,
        [(D1, "11", 4, 4 / 6), (D1, "12", 1, 1 / 6), (D1, "16", 1, 1 / 6), (D2, "12", 1, 0.25), (D2, "13", 1, 0.25), (D2, "14", 2, 0.5), (FEB, "15", 1, 1.0)],
    ),
    "channel_mix_by_class": (
        traffic, 2,
        [("2017-01", "11", 2, 2, 0.5), ("2017-01", "12", 2, 0, 0.0), ("2017-01", "13", 0, 1, 1.0), ("2017-01", "14", 1, 1, 0.5), ("2017-01", "16", 0, 1, 1.0), ("2017-02", "15", 0, 1, 1.0)],
    ),
    "free_trip_report": (traffic, 3, [(D1, "102", "11", 1)]),
    "hourly_trip_profile": (
        traffic, 2,
        [(0, "13", 1, 20.0), (0, "15", 1, 120.0), (8, "11", 1, 60.0), (8, "14", 1, 150.0), (9, "11", 1, 40.0), (9, "12", 1, 45.0), (10, "11", 2, 60.0), (11, "14", 1, 100.0), (12, "16", 1, 70.0), (23, "12", 1, 55.0)],
    ),
    "od_matrix_monthly": (
        traffic, 3,
        [("2017-01", "101", "102", 5, 230.0), ("2017-01", "101", "103", 3, 200.0), ("2017-01", "102", "101", 1, 150.0), ("2017-01", "102", "103", 1, 20.0), ("2017-02", "101", "103", 1, 120.0)],
    ),
    "top_routes_by_trips": (traffic, 1, [(1, "101", "102", 5, 230.0), (2, "101", "103", 4, 320.0), (3, "102", "101", 1, 150.0), (4, "102", "103", 1, 20.0)]),
    "month_to_date_revenue": (
        timeline, 2,
        [(D1, "11", 200.0, 200.0), (D1, "12", 50.0, 50.0), (D2, "13", 30.0, 30.0), (D2, "14", -0.0018, -0.0018), (D2, "15", -0.002, -0.002), (FEB, "15", 100.0, 100.0)],
    ),
    "day_over_day_change": (
        timeline, 2,
        [(D1, "11", 160.0, None, None), (D1, "12", 55.0, None, None), (D1, "16", 70.0, None, None), (D2, "12", 45.0, 55.0, -10.0), (D2, "13", 20.0, None, None), (D2, "14", 250.0, None, None), (FEB, "15", 120.0, None, None)],
    ),
    "rolling_7day_revenue": (
        timeline, 2,
        [(D1, "11", 160.0, 160.0), (D1, "12", 55.0, 55.0), (D1, "16", 70.0, 70.0), (D2, "12", 45.0, 100.0), (D2, "13", 20.0, 20.0), (D2, "14", 250.0, 250.0), (FEB, "15", 120.0, 120.0)],
    ),
    "daily_class_rank": (
        timeline, 2,
        [(D1, "11", 160.0, 1), (D1, "16", 70.0, 2), (D1, "12", 55.0, 3), (D2, "14", 250.0, 1), (D2, "12", 45.0, 2), (D2, "13", 20.0, 3), (FEB, "15", 120.0, 1)],
    ),
    "unmatched_routes": (comparison, 2, [("102", "101", 1, 150.0, True)]),
    "all_daily_by_class_matched_only": (comparison, 2, [(D1, "11", 200.0), (D1, "12", 50.0), (D2, "13", 30.0), (FEB, "15", 100.0)]),
    "revenue_neutral_rates": (
        comparison, 1,
        [(11, 4, 160.0, 400.0, 0.4, 0.5), (12, 2, 100.0, 100.0, 1.0, 1.0), (13, 1, 20.0, 20.0, 1.0, 1.5), (14, 1, 100.0, 50.0, 2.0, 1.8), (15, 1, 120.0, 50.0, 2.4, 2.0)],
    ),
    "fee_to_toll_ratio_histogram": (comparison, 2, [(11, 8, 1), (11, 12, 1), (11, 16, 2), (12, 9, 1), (12, 11, 1), (13, 15, 1), (14, 9, 1), (15, 8, 1)]),
    "trip_length_distribution": (
        comparison, 2,
        [(11, 100, 4, 160.0, 200.0), (12, 50, 2, 100.0, 100.0), (13, 0, 1, 20.0, 30.0), (14, 50, 1, 100.0, 90.0), (15, 50, 1, 120.0, 100.0)],
    ),
    "break_even_tolerance": (
        sensitivity, 1,
        [(11, 4, 50 / 30, 50 / 30 - 1, 3), (12, 2, 50 / 45, 50 / 45 - 1, 1), (13, 1, 1.5, 0.5, 1), (14, 1, 0.9, 0.0, 0), (15, 1, 100 / 120, 0.0, 0)],
    ),
    "tolerance_for_loss_budget": (
        thresholds, 1,
        [(11, 160.0, 50 / 30 - 1, 0.0, 0), (12, 100.0, 50 / 45 - 1, 0.0, 0), (13, 20.0, 0.5, 0.0, 0), (14, 250.0, 0.0, 0.0, 0), (15, 120.0, 0.0, 0.0, 0)],
    ),
    "priced_trips": (
        comparison, 1,
        [(3, D1, "11", 60.0, 100_000.0, 50.0, False, 50.0), (4, D1, "11", 40.0, 100_000.0, 50.0, False, 50.0), (5, D1, "12", 55.0, 50_000.0, 50.0, False, 50.0),
         (6, D2, "14", 150.0, -1.0, -0.0018, False, -0.0018), (7, D2, "12", 45.0, 50_000.0, 50.0, False, 50.0), (14, D1, "11", 30.0, 100_000.0, 50.0, True, 0.0),
         (15, D2, "13", 20.0, 20_000.0, 30.0, True, 0.0), (16, FEB, "15", 120.0, 50_000.0, 100.0, False, 100.0), (19, D1, "11", 30.0, 100_000.0, 50.0, True, 0.0),
         (21, D2, "14", 100.0, 50_000.0, 90.0, False, 90.0)],
    ),
    "route_pricing_comparison": (
        comparison, 4,
        [("2017-01", "101", "102", "11", 4, 160.0, 200.0, 40.0), ("2017-01", "101", "103", "12", 2, 100.0, 100.0, 0.0), ("2017-01", "101", "103", "14", 1, 100.0, 90.0, -10.0),
         ("2017-01", "102", "101", "14", 1, 150.0, -0.0018, -150.0018), ("2017-01", "102", "103", "13", 1, 20.0, 30.0, 10.0), ("2017-02", "101", "103", "15", 1, 120.0, 100.0, -20.0)],
    ),
    "top_losing_routes": (
        comparison, 1,
        [(1, "102", "101", 150.0, -0.0018, -150.0018), (2, "101", "103", 320.0, 290.0, -30.0), (3, "102", "103", 20.0, 30.0, 10.0), (4, "101", "102", 160.0, 200.0, 40.0)],
    ),
    "tolerance_curve": (
        sensitivity, 3,
        [(i / 20, "2017-01", "11", *risk) for i, risk in enumerate(CLASS_11_AT_RISK)]
        + [(i / 20, "2017-01", "13", *risk) for i, risk in enumerate(CLASS_13_AT_RISK)]
        + [(i / 20, period, cls, 0, 0.0) for i in range(21) for period, cls in (("2017-01", "12"), ("2017-01", "14"), ("2017-01", "15"), ("2017-02", "15"))],
    ),
    # The first of January 2017 is a Sunday.
    "weekday_profile": (
        timeline, 2,
        [(7, "11", 1, 160.0, 160.0), (7, "12", 1, 55.0, 55.0), (7, "16", 1, 70.0, 70.0), (1, "12", 1, 45.0, 45.0), (1, "13", 1, 20.0, 20.0), (1, "14", 1, 250.0, 250.0), (3, "15", 1, 120.0, 120.0)],
    ),
    # All lines landed on 3 January at 8:00; a trip that ended exactly a day before is not late.
    "late_line_report": (quality, 1, [(D1, 10, 10, 0, 48.0), (D2, 5, 1, 0, 32.0), (FEB, 1, 0, 1, -(28 * 24 + 16 + 1 / 6))]),
    "duplicate_line_report": (quality, 1, [(trip_line(TRIPS[2]), 2, 1, 14)]),
    "distance_conflicts": (quality, 2, [("101", "102", 2, 2, 90_000.0, 100_000.0, 100_000.0)]),
    "asymmetric_routes": (quality, 2, [("101", "102", 100_000.0, None), ("101", "103", 50_000.0, None), ("102", "103", 20_000.0, None)]),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_of_the_small_logs(spark, root, name):
    plans, key, expected = CASES[name]
    assert_same_rows(spark_rows(getattr(plans, name)(spark, root)), expected, key)


def test_toll_rate_model_of_two_lines(spark, tmp_path):
    # Class 11 lies on 10 + 0.5 per km; class 12 has two tolls for 100 km, ten yuan below and above its line 20 + 0.4 per km.
    tolls = [("11", "101", "102", 60), ("11", "101", "103", 35), ("11", "102", "103", 20), ("12", "101", "102", 50), ("12", "101", "102", 70), ("12", "101", "103", 40), ("13", "101", "103", 9)]
    trips = [(str(i), "cash", "52", entry, exit_, "2017-01-01 08:00:00", cls, str(toll)) for i, (cls, entry, exit_, toll) in enumerate(tolls)]
    found = comparison.toll_rate_model(spark, write_tables(spark, str(tmp_path), trips))
    assert_same_rows(spark_rows(found), [(11, 3, 10.0, 0.5, 1.0), (12, 3, 20.0, 0.4, 4 / 7)], 1)
