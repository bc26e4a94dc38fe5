"""Gaps, field profiles and split trips on small logs. All trips are made up for the tests."""

from __future__ import annotations

from tests.fixtures import CASH_WIDTH, DISTANCE_SCHEMA, LOG_FIELDS, log_frame
from tollway.operators.filters import ENTRY_STATION, paid_truck_trips
from tollway.plans.coverage import field_profile, log_gaps
from tollway.plans.loopholes import split_savings
from tollway.sources.distances import build_distance_table
from tollway.sources.exit_log import read_all_logs


def _trip(exit_station, time, cls="11", entry="101", toll="10", channel="cash"):
    return ("c", channel, "52", entry, exit_station, time, cls, toll)


def test_gaps_longer_than_a_day_are_found_at_both_ends_and_between(spark):
    times = ["2017-01-01 00:00:00", "2017-01-02 00:00:00", "2017-01-03 00:00:01", "2017-01-03T08:00:00", "2017-01-06 08:00:00", "no time"]
    trips = [_trip("A", t) for t in times] + [_trip("B", "2017-01-02 12:00:00", toll="0"), _trip("B", "2017-01-01 00:00:00", channel="electronic")]
    got = [(r.channel, r.exit_station, str(r.gap_start), str(r.gap_end), round(r.gap_hours, 3), r.station_lines) for r in log_gaps(read_all_logs(log_frame(spark, trips=trips))).collect()]
    # Exactly 24 hours, as between the first two exits at A, are no gap.
    assert sorted(got) == [
        ("cash", "A", "2017-01-02 00:00:00", "2017-01-03 00:00:01", 24.0, 5),
        ("cash", "A", "2017-01-03 08:00:00", "2017-01-06 08:00:00", 72.0, 5),
        ("cash", "B", "2017-01-01 00:00:00", "2017-01-02 12:00:00", 36.0, 1),
        ("cash", "B", "2017-01-02 12:00:00", "2017-01-06 08:00:00", 92.0, 1),
        ("electronic", "B", "2017-01-01 00:00:00", "2017-01-06 08:00:00", 128.0, 1),
    ]


def test_fields_are_profiled_by_position(spark):
    trips = [_trip("A", "t", toll=toll) for toll in ("-1.5", "10", "10", "2.", "x", "")]
    rows = {r.position: r for r in field_profile(log_frame(spark, trips=trips)).collect()}
    assert sorted(rows) == list(range(CASH_WIDTH))
    toll = rows[LOG_FIELDS["toll"]]
    assert toll.field_name == f"F{LOG_FIELDS['toll']:03d}" and rows[0].field_name == "TOLLRATEVER"
    assert tuple(toll[3:]) == (6, 5, 4, "10", 2, 3, -1.5, 10.0)


def test_the_shortest_stop_on_the_way_is_found(spark):
    lines = ["h"] + [f"x,x,{m},{a},{b}" for a, b, m in [("A", "D", 9000), ("A", "B", 4000), ("B", "D", 4000), ("A", "C", 1000), ("C", "D", 7000), ("A", "E", "NaN"), ("E", "D", 1)]]
    distances = build_distance_table(spark.createDataFrame(list(enumerate(lines, 1)), DISTANCE_SCHEMA))
    # Splitting A to D at B or C saves a kilometre each; B comes first. A to B has no stop on the way.
    trips = [_trip("D", "2017-01-01 08:00:00", cls, entry="A") for cls in ("11", "11", "12")] + [_trip("B", "2017-01-01 08:00:00", entry="A")]
    rows = split_savings(paid_truck_trips(read_all_logs(log_frame(spark, trips=trips)), ENTRY_STATION), distances).collect()
    assert [tuple(r) for r in rows] == [("A", "D", "B", 9000.0, 8000.0, 3, 18.0, 16.0)]
