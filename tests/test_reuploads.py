"""Merging re-uploaded logs into the stored trips. All trips are made up for the tests."""

from __future__ import annotations

import pytest

from tests.fixtures import CASH_FILE, CASH_WIDTH, header_lines, log_frame, trip_line
from tollway.plans.reuploads import latest_version, merge_logs, merged_trips, restated_revenue

AGAIN = "zx/exlistcashre201701.csv"


def _trip(minute, toll="10", cls="11", day="2017-01-05"):
    return trip_line(("", "cash", "52", "101", "102", f"{day} 08:{minute:02}:00", cls, toll))


def _file(spark, name, lines):
    rows = [(i, name, i, None, line) for i, line in enumerate(header_lines(CASH_WIDTH) + lines, 1)]
    return spark.createDataFrame(rows, log_frame(spark).schema)


def _rows(spark, store, version=None):
    return sorted(map(tuple, restated_revenue(merged_trips(spark, store, version)).collect()))


@pytest.fixture()
def files(spark):
    # Minute 1 stands twice in the first upload and again in the second, minutes 3 and 4 only in the second.
    first = _file(spark, CASH_FILE, [_trip(1), _trip(1), _trip(2, "7"), _trip(5, "9", day="2017-02-01")])
    again = _file(spark, AGAIN, [_trip(1), _trip(3, "4"), _trip(3, "4"), _trip(4, "1", "12")])
    return first, again


EXPECTED = [
    ("2017-01-05", "11", 27.0, 21.0, 3, 1, 3),
    ("2017-01-05", "12", 0.0, 1.0, 1, 1, 0),
    ("2017-02-01", "11", 9.0, 9.0, 1, 0, 0),
]


def test_order_and_repetition_of_merges_do_not_matter(spark, files, scratch_dir):
    first, again = files
    for store, order in ((f"{scratch_dir}/a", [first, again, again, first]), (f"{scratch_dir}/b", [again, first])):
        versions = [merge_logs(lines, store) for lines in order]
        assert versions == list(range(1, len(order) + 1)) and latest_version(spark, store) == len(order)
        assert _rows(spark, store) == EXPECTED
        assert merged_trips(spark, store).count() == 5


def test_a_newer_copy_of_a_file_replaces_the_older_and_versions_stay(spark, files, scratch_dir):
    first, again = files
    merge_logs(first, scratch_dir)
    merge_logs(again, scratch_dir)
    # The file is sent again without its January trips.
    merge_logs(_file(spark, AGAIN, [_trip(6, "2", day="2017-02-01")]), scratch_dir)
    assert _rows(spark, scratch_dir) == [("2017-01-05", "11", 27.0, 17.0, 2, 0, 1), ("2017-02-01", "11", 9.0, 11.0, 2, 1, 0)]
    assert _rows(spark, scratch_dir, 2) == EXPECTED
    assert _rows(spark, scratch_dir, 1) == [("2017-01-05", "11", 27.0, 17.0, 2, 0, 1), ("2017-02-01", "11", 9.0, 9.0, 1, 0, 0)]


def test_a_merge_stopped_halfway_changes_nothing(spark, files, scratch_dir, monkeypatch):
    first, again = files
    merge_logs(first, scratch_dir)
    before = _rows(spark, scratch_dir)

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr("tollway.plans.reuploads.publish", stopped)
    with pytest.raises(RuntimeError):
        merge_logs(again, scratch_dir)
    assert _rows(spark, scratch_dir) == before and latest_version(spark, scratch_dir) == 1
