"""Relations that must hold between reports over the same tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tests.fixtures import distance_frame, log_frame
from tollway.operators.filters import ENTRY_AUX, ENTRY_STATION
from tollway.plans import comparison, inputs, reports, sensitivity
from tollway.plans.sensitivity import potential_loss_report, sweep_scenarios
from tollway.sources import tables
from tollway.sources.distances import build_distance_table
from tollway.sources.tariffs import DEFAULT_RATES


def test_days_add_up_to_months(spark, sf001):
    months = defaultdict(float)
    for period, cls, revenue in spark_rows(reports.all_daily_by_weight(spark, sf001)):
        months[(period[:7], cls)] += revenue
    monthly = {(p, c): r for p, c, r in spark_rows(reports.all_monthly_by_weight(spark, sf001))}
    assert set(months) == set(monthly)
    assert all(abs(months[k] - monthly[k]) < 1e-6 for k in monthly)


def test_doubling_rates_doubles_class_revenue(spark, sf001):
    lines = tables.exit_log_lines(spark, sf001)
    dist = inputs.distances(spark, sf001)
    preset = reports.PRESETS["all_monthly_by_class"]
    base = {(p, c): r for p, c, r in spark_rows(reports.revenue_report(lines, preset, dist))}
    doubled = {code: 2 * rate for code, rate in DEFAULT_RATES.items()}
    twice = {(p, c): r for p, c, r in spark_rows(reports.revenue_report(lines, preset, dist, doubled))}
    assert all(abs(twice[k] - 2 * base[k]) < 1e-6 for k in base)


def test_raising_tolerance_never_raises_toll_at_risk(spark, sf001):
    trips = inputs.priced_truck_trips(spark, sf001, ENTRY_STATION)
    totals = [potential_loss_report(trips, c).agg(F.sum("toll_at_risk")).first()[0] or 0.0 for c in (0.0, 0.1, 0.25, 0.5)]
    assert all(a >= b for a, b in zip(totals, totals[1:]))


def test_sweep_scenario_agrees_with_single_reports(spark, sf001):
    sweep = sensitivity.scenario_sweep(spark, sf001).where((F.col("tariff_id") == "default") & (F.col("tolerance") == 0.25))
    rows = {(r.period, r.vehicle_class): r for r in sweep.collect()}
    retained = {(p, c): v for p, c, v in spark_rows(sensitivity.retained_revenue(spark, sf001))}
    loss = {(p, c): (t, n) for p, c, t, n in spark_rows(sensitivity.potential_loss(spark, sf001))}
    assert set(rows) == set(retained)
    for k, r in rows.items():
        assert abs(r.retained_revenue - retained[k]) < 1e-6
        assert (abs(r.toll_at_risk - loss.get(k, (0.0, 0))[0]) < 1e-6) and r.trips_at_risk == loss.get(k, (0.0, 0))[1]


def test_repartitioning_the_lines_changes_nothing(spark, sf001):
    lines = tables.exit_log_lines(spark, sf001)
    dist = inputs.distances(spark, sf001)
    preset = reports.PRESETS["all_daily_by_class"]
    a = spark_rows(reports.revenue_report(lines, preset, dist))
    b = spark_rows(reports.revenue_report(lines.repartition(13), preset, dist))
    assert a == b


def test_scenarios_share_one_scan(spark, sf0001):
    trips = inputs.located_truck_trips(spark, sf0001)
    df = sweep_scenarios(trips, tables.tariff_scenarios(spark, sf0001))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.split("== Initial Plan ==")[0].count("exit_log_lines.parquet") == 1


def test_lowest_tier_default_column_is_the_daily_class_report(spark, sf001):
    daily = {(p, c): r for p, c, r in spark_rows(reports.all_daily_by_class(spark, sf001))}
    side_by_side = comparison.lowest_tier_daily_by_class(spark, sf001).collect()
    assert {(r.period, r.vehicle_class) for r in side_by_side} == set(daily)
    for r in side_by_side:
        assert abs(r.default_revenue - daily[(r.period, r.vehicle_class)]) < 1e-6
        assert abs(r.delta - (r.lowest_tier_revenue - r.default_revenue)) < 1e-6


def test_route_losses_add_up_to_the_daily_loss(spark, sf001):
    daily = sensitivity.potential_loss(spark, sf001).collect()
    routes = sensitivity.route_potential_loss(spark, sf001).collect()
    assert sum(r.trips for r in routes) == sum(r.trips for r in daily)
    assert abs(sum(r.toll_at_risk for r in routes) - sum(r.toll_at_risk for r in daily)) < 1e-6


def test_months_of_retained_revenue_add_up_from_days(spark, sf001):
    months = defaultdict(float)
    for period, cls, revenue in spark_rows(sensitivity.retained_revenue(spark, sf001)):
        months[(period[:7], cls)] += revenue
    monthly = {(p, c): r for p, c, r in spark_rows(sensitivity.monthly_retained_revenue(spark, sf001))}
    assert set(months) == set(monthly)
    assert all(abs(months[k] - monthly[k]) < 1e-6 for k in monthly)


def test_cash_plus_electronic_equals_all_on_clean_logs(spark):
    # The hand-built logs are clean: each file holds its own width and headers only on lines 1 and 2,
    # so the channel readers and the combined reader keep the same lines.
    lines = log_frame(spark)
    dist = build_distance_table(distance_frame(spark))
    for basis in (reports.WEIGHT, reports.CLASS):
        for guard in (ENTRY_AUX, ENTRY_STATION):
            for grain in ("day", "month"):
                def totals(channel):
                    preset = reports.Preset(channel, grain, basis, guard)
                    return {(p, c): r for p, c, r in spark_rows(reports.revenue_report(lines, preset, dist))}

                combined = totals("all")
                both = defaultdict(float)
                for channel in ("cash", "electronic"):
                    for key, revenue in totals(channel).items():
                        both[key] += revenue
                assert set(both) == set(combined), (basis, guard, grain)
                assert all(abs(both[k] - combined[k]) < 1e-9 for k in combined), (basis, guard, grain)
