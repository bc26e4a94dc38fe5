"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tollway.plans import (
    approx,
    clean,
    comparison,
    coverage,
    loopholes,
    models,
    quality,
    reports,
    reuploads,
    revisions,
    scans,
    sensitivity,
    text,
    thresholds,
    timeline,
    traffic,
)

# (query, reference SQL, key columns)
CASES = {
    **{name: (getattr(reports, name), reports.REPORT_SQL[name], 2) for name in reports.PRESETS},
    "retained_revenue": (sensitivity.retained_revenue, sensitivity.RETAINED_REVENUE_SQL, 2),
    "potential_loss": (sensitivity.potential_loss, sensitivity.POTENTIAL_LOSS_SQL, 2),
    "all_revenue_reports": (reports.all_revenue_reports, reports.ALL_REVENUE_REPORTS_SQL, 3),
    "monthly_retained_revenue": (sensitivity.monthly_retained_revenue, sensitivity.MONTHLY_RETAINED_REVENUE_SQL, 2),
    "route_potential_loss": (sensitivity.route_potential_loss, sensitivity.ROUTE_POTENTIAL_LOSS_SQL, 3),
    "lowest_tier_daily_by_class": (
        comparison.lowest_tier_daily_by_class,
        comparison.LOWEST_TIER_DAILY_BY_CLASS_SQL,
        2,
    ),
    "scenario_sweep": (sensitivity.scenario_sweep, sensitivity.SCENARIO_SWEEP_SQL, (0, 3, 4)),
    "tolerance_curve": (sensitivity.tolerance_curve, sensitivity.TOLERANCE_CURVE_SQL, 3),
    "tolerance_for_loss_budget": (thresholds.tolerance_for_loss_budget, thresholds.TOLERANCE_FOR_LOSS_BUDGET_SQL, 1),
    "revenue_maximising_rates": (thresholds.revenue_maximising_rates, thresholds.REVENUE_MAXIMISING_RATES_SQL, 1),
    "merge_reuploaded_logs": (reuploads.merge_reuploaded_logs, reuploads.MERGE_REUPLOADED_LOGS_SQL, 2),
    "monthly_route_potential_loss": (sensitivity.monthly_route_potential_loss, sensitivity.MONTHLY_ROUTE_POTENTIAL_LOSS_SQL, 4),
    "break_even_tolerance": (sensitivity.break_even_tolerance, sensitivity.BREAK_EVEN_TOLERANCE_SQL, 1),
    "compare_pricing": (comparison.compare_pricing, comparison.COMPARE_PRICING_SQL, 2),
    "route_pricing_comparison": (comparison.route_pricing_comparison, comparison.ROUTE_PRICING_COMPARISON_SQL, 4),
    "top_losing_routes": (comparison.top_losing_routes, comparison.TOP_LOSING_ROUTES_SQL, 1),
    "revenue_neutral_rates": (comparison.revenue_neutral_rates, comparison.REVENUE_NEUTRAL_RATES_SQL, 1),
    "unmatched_routes": (comparison.unmatched_routes, comparison.UNMATCHED_ROUTES_SQL, 2),
    "all_daily_by_class_matched_only": (
        comparison.all_daily_by_class_matched_only,
        comparison.ALL_DAILY_BY_CLASS_MATCHED_ONLY_SQL,
        2,
    ),
    "priced_trips": (comparison.priced_trips, comparison.PRICED_TRIPS_SQL, 1),
    "fee_to_toll_ratio_histogram": (comparison.fee_to_toll_ratio_histogram, comparison.FEE_TO_TOLL_RATIO_HISTOGRAM_SQL, 2),
    "trip_length_distribution": (comparison.trip_length_distribution, comparison.TRIP_LENGTH_DISTRIBUTION_SQL, 2),
    "toll_rate_model": (comparison.toll_rate_model, comparison.TOLL_RATE_MODEL_SQL, 1),
    "channel_daily_revenue_share": (traffic.channel_daily_revenue_share, traffic.CHANNEL_DAILY_REVENUE_SHARE_SQL, 1),
    "class_mix_daily": (traffic.class_mix_daily, traffic.CLASS_MIX_DAILY_SQL, 2),
    "channel_mix_by_class": (traffic.channel_mix_by_class, traffic.CHANNEL_MIX_BY_CLASS_SQL, 2),
    "exit_station_daily_revenue": (traffic.exit_station_daily_revenue, traffic.EXIT_STATION_DAILY_REVENUE_SQL, 2),
    "hourly_trip_profile": (traffic.hourly_trip_profile, traffic.HOURLY_TRIP_PROFILE_SQL, 2),
    "od_matrix_monthly": (traffic.od_matrix_monthly, traffic.OD_MATRIX_MONTHLY_SQL, 3),
    "top_routes_by_trips": (traffic.top_routes_by_trips, traffic.TOP_ROUTES_BY_TRIPS_SQL, 1),
    "free_trip_report": (traffic.free_trip_report, traffic.FREE_TRIP_REPORT_SQL, 3),
    "month_to_date_revenue": (timeline.month_to_date_revenue, timeline.MONTH_TO_DATE_REVENUE_SQL, 2),
    "day_over_day_change": (timeline.day_over_day_change, timeline.DAY_OVER_DAY_CHANGE_SQL, 2),
    "rolling_7day_revenue": (timeline.rolling_7day_revenue, timeline.ROLLING_7DAY_REVENUE_SQL, 2),
    "daily_class_rank": (timeline.daily_class_rank, timeline.DAILY_CLASS_RANK_SQL, 2),
    "weekday_profile": (timeline.weekday_profile, timeline.WEEKDAY_PROFILE_SQL, 2),
    "line_validation_report": (quality.line_validation_report, quality.LINE_VALIDATION_REPORT_SQL, 2),
    "quarantine_bad_lines": (quality.quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL, 1),
    "duplicate_line_report": (quality.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL, 1),
    "late_line_report": (quality.late_line_report, quality.LATE_LINE_REPORT_SQL, 1),
    "distance_conflicts": (quality.distance_conflicts, quality.DISTANCE_CONFLICTS_SQL, 2),
    "asymmetric_routes": (quality.asymmetric_routes, quality.ASYMMETRIC_ROUTES_SQL, 2),
    "approx_heavy_routes": (approx.approx_heavy_routes, approx.APPROX_HEAVY_ROUTES_SQL, 2),
    "word_count": (text.word_count, text.WORD_COUNT_SQL, 1),
    "read_cash_log": (scans.read_cash_log, scans.READ_CASH_LOG_SQL, 2),
    "read_electronic_log": (scans.read_electronic_log, scans.READ_ELECTRONIC_LOG_SQL, 2),
    "read_all_logs": (scans.read_all_logs, scans.READ_ALL_LOGS_SQL, 2),
    "build_distance_table": (scans.build_distance_table, scans.BUILD_DISTANCE_TABLE_SQL, 2),
    "clean_trips": (clean.clean_trips, clean.CLEAN_TRIPS_SQL, 1),
    "station_log_gaps": (coverage.station_log_gaps, coverage.STATION_LOG_GAPS_SQL, 3),
    "profile_log_fields": (coverage.profile_log_fields, coverage.PROFILE_LOG_FIELDS_SQL, 2),
    "split_trip_loopholes": (loopholes.split_trip_loopholes, loopholes.SPLIT_TRIP_LOOPHOLES_SQL, 2),
    "nightly_report_revisions": (revisions.nightly_report_revisions, revisions.NIGHTLY_REPORT_REVISIONS_SQL, 3),
    "toll_anomaly_flags": (models.toll_anomaly_flags, models.TOLL_ANOMALY_FLAGS_SQL, 1),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql, key = CASES[name]
    assert_same_rows(spark_rows(query(spark, sf001)), duck_rows(sf001, sql), key)


@pytest.mark.parametrize("name", ["all_daily_by_class", "line_validation_report", "duplicate_line_report", "word_count",
                                  "quarantine_bad_lines", "scenario_sweep", "toll_anomaly_flags", "late_line_report",
                                  "route_potential_loss", "lowest_tier_daily_by_class",
                                  "all_revenue_reports", "channel_mix_by_class",
                                  "revenue_maximising_rates", "merge_reuploaded_logs", "tolerance_for_loss_budget",
                                  "station_log_gaps", "profile_log_fields", "split_trip_loopholes", "nightly_report_revisions"])
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    query, sql, key = CASES[name]
    assert_same_rows(spark_rows(query(spark, odd)), duck_rows(odd, sql), key)
