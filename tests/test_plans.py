"""Physical plans stay on the JVM, split each line once, broadcast the small sides and push filters down."""

from __future__ import annotations

import re

import pytest

from tollway.plans import comparison, quality, reports, sensitivity, traffic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [reports.all_daily_by_class, reports.cash_daily_by_weight, sensitivity.scenario_sweep, comparison.compare_pricing,
     traffic.exit_station_daily_revenue, quality.line_validation_report],
)
def test_no_python_in_plans(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_one_split_per_log_scan_and_broadcast_lookup(spark, sf0001):
    df = reports.all_daily_by_class(spark, sf0001)
    df.collect()
    text = plan_text(df)
    final = text.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*exit_log_lines", final)) == 1
    split_lines = [line for line in text.splitlines() if "split(rtrim(line" in line]
    # Each line is split once into an array; fields are read from that array, never re-split.
    assert split_lines and all("Generate inline" in line for line in split_lines)
    assert "BroadcastHashJoin" in final


def test_scan_reads_only_the_needed_columns(spark, sf0001):
    df = reports.all_monthly_by_weight(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "loaded_at" not in schema and "line_no" not in schema


def test_channel_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(reports.cash_daily_by_weight(spark, sf0001))
    assert "PushedFilters: [IsNotNull(file_name), StringContains(file_name,exlistcash)" in text


def test_all_presets_read_the_log_once(spark, sf0001):
    df = reports.all_revenue_reports(spark, sf0001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet [^\n]*exit_log_lines[^\n]*", final)
    # The first two lines of each file are looked up beforehand, once, and joined from their stored copy.
    assert len(scans) == 1 and "line_no" not in scans[0]
    assert len(re.findall(r"split\(rtrim\(line#\d+", final)) == 2  # log lines and distance lines, once each
