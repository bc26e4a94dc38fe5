"""Nightly revisions of the daily reports. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import distance_frame, log_frame
from tollway.operators.filters import ENTRY_AUX, paid_truck_trips
from tollway.plans.revisions import report_as_of, report_revisions, revise_reports
from tollway.sources.distances import build_distance_table
from tollway.sources.exit_log import read_all_logs

FIRST, SECOND, THIRD = (dt.date(2017, 1, d) for d in (2, 3, 5))


def _landed(spark, *trips):
    rows = [(f"n{i}", "cash", "52", "101", "102", f"{day} 08:00:00", "11", toll) for i, (day, toll) in enumerate(trips)]
    return paid_truck_trips(read_all_logs(log_frame(spark, trips=rows)), ENTRY_AUX)


def test_each_night_revises_only_what_it_changes(spark, scratch_dir):
    store, distances = f"{scratch_dir}/reports", build_distance_table(distance_frame(spark))
    nights = [
        (FIRST, _landed(spark, ("2017-01-01", "60"), ("2017-01-02", "5"))),
        (SECOND, _landed(spark, ("2017-01-01", "40"), ("2017-01-01", "40"))),
        (THIRD, _landed(spark, ("2017-01-02", "1"), ("2017-01-04", "2"))),
    ]
    for day, trips in nights:
        revise_reports(trips, distances, store, day)
        # Running a night again, with whatever it is given, changes nothing.
        revise_reports(nights[0][1], distances, store, day)
    got = [tuple(r) for r in report_revisions(spark, store).orderBy("landing_day", "period").collect()]
    assert got == [
        (FIRST, "2017-01-01", "11", 1, 1, 60.0, 50.0),
        (FIRST, "2017-01-02", "11", 1, 1, 5.0, 50.0),
        (SECOND, "2017-01-01", "11", 2, 3, 140.0, 150.0),
        (THIRD, "2017-01-02", "11", 2, 2, 6.0, 100.0),
        (THIRD, "2017-01-04", "11", 1, 1, 2.0, 50.0),
    ]
    stood = {r.period: (r.revision, r.weight_revenue) for r in report_as_of(spark, store, SECOND).collect()}
    assert stood == {"2017-01-01": (2, 140.0), "2017-01-02": (1, 5.0)}
    with pytest.raises(ValueError, match="filed already"):
        revise_reports(nights[0][1], distances, store, dt.date(2017, 1, 4))
