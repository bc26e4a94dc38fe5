"""Reports over the hand-made logs give the results worked out by hand."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, spark_rows
from tests.fixtures import EXPECTED, write_tables
from tollway.plans import comparison, reports, sensitivity

QUERIES = {
    **{name: getattr(reports, name) for name in reports.PRESETS},
    "retained_revenue": sensitivity.retained_revenue,
    "potential_loss": sensitivity.potential_loss,
    "compare_pricing": comparison.compare_pricing,
}


@pytest.fixture(scope="module")
def fixture_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_hand_result(spark, fixture_root, name):
    got = spark_rows(QUERIES[name](spark, fixture_root))
    assert_same_rows(got, EXPECTED[name], 2, abs_tol=1e-9)


def test_reports_come_sorted(spark, fixture_root):
    rows = spark_rows(reports.all_daily_by_weight(spark, fixture_root))
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys)


def test_retained_group_losing_every_trip_shows_zero(spark, fixture_root):
    rows = {(r[0], r[1]): r[2] for r in spark_rows(sensitivity.retained_revenue(spark, fixture_root))}
    assert rows[("2017-01-02", "13")] == 0.0


def test_potential_loss_omits_groups_without_risk(spark, fixture_root):
    keys = {(r[0], r[1]) for r in spark_rows(sensitivity.potential_loss(spark, fixture_root))}
    assert keys == {("2017-01-01", "11"), ("2017-01-02", "13")}
