"""Line-level edge cases of reading, filtering and pricing. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tests.fixtures import CASH_FILE, ELECTRONIC_FILE, distance_frame, header_lines, log_frame, render, trip_line
from tollway.functions.money import exact_sum, fee_total, over_tolerance, toll_total
from tollway.functions.timekeys import exit_timestamp, hour_start
from tollway.operators.filters import ENTRY_STATION, line_reason, paid_truck_trips, paid_weight_trips
from tollway.operators.pricing import price_trips
from tollway.plans.reports import PRESETS, preset_reports, revenue_report
from tollway.sources.distances import build_distance_table
from tollway.sources.exit_log import parse_log_lines, read_all_logs, read_cash_log, read_channel_log, read_electronic_log

GOOD = ("g", "cash", "52", "101", "102", "2017-01-01 08:00:00", "11", "60")


def cash_lines_kept(spark, extra_lines):
    df = log_frame(spark, trips=[], extra=[(CASH_FILE, line) for line in extra_lines])
    return spark_rows(read_cash_log(df))


def test_cash_width_rules(spark):
    good = trip_line(GOOD)
    short = ",".join(good.split(",")[:-1])
    long_ = good + ",x"
    empty_last = ",".join(good.split(",")[:-1] + [""])
    trailing = good + ",,,"
    quoted = good.replace("x,x", '"x,x"', 1) + ",x"
    kept = cash_lines_kept(spark, [good, short, long_, empty_last, trailing, quoted])
    assert len(kept) == 2  # the good line and the one with extra trailing commas


def test_electronic_line_with_17_empty_tail_fields(spark):
    fields = trip_line(("e", "electronic", "52", "101", "102", "2017-01-01 08:00:00", "11", "30")).split(",")
    line = ",".join(fields[:83] + [""] * 17)
    df = log_frame(spark, trips=[], extra=[(ELECTRONIC_FILE, line)])
    assert spark_rows(read_electronic_log(df)) == []
    assert len(spark_rows(read_all_logs(df))) == 1


def test_header_repeated_mid_file_is_dropped_by_both_rules(spark):
    heads = header_lines(83)
    df = log_frame(spark, trips=[GOOD], extra=[(CASH_FILE, heads[0]), (CASH_FILE, heads[1])])
    assert len(spark_rows(read_cash_log(df))) == 1
    assert len(spark_rows(read_all_logs(df))) == 1


def test_channel_reader_drops_data_lines_equal_to_the_first_two(spark):
    # A cash file whose first two lines are data: every copy of them is dropped.
    line = trip_line(GOOD)
    other = trip_line(("h", "cash", "52", "101", "103", "2017-01-01 09:00:00", "12", "55"))
    rows = [(1, CASH_FILE, 1, None, line), (2, CASH_FILE, 2, None, other), (3, CASH_FILE, 3, None, line)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, loaded_at TIMESTAMP_NTZ, line STRING")
    assert spark_rows(read_channel_log(df, "cash")) == []


def typed(spark, trips):
    return paid_weight_trips(read_all_logs(log_frame(spark, trips=trips)))


def test_class_text_rules(spark):
    base = list(GOOD)
    trips = []
    for i, cls in enumerate(["011", "ab", " 11", "", "16", "1"]):
        t = base.copy()
        t[0], t[6] = f"c{i}", cls
        trips.append(tuple(t))
    weight = sorted(r["vehicle_class"] for r in typed(spark, trips).collect())
    assert weight == [" 11", "011", "16", "ab"]
    truck = paid_truck_trips(read_all_logs(log_frame(spark, trips=trips)), ENTRY_STATION)
    assert sorted((r["vehicle_class"], r["class_code"]) for r in truck.collect()) == [("011", 11)]


def test_toll_text_rules(spark):
    trips = []
    for i, toll in enumerate(["abc", "NaN", "0.00", "-0", "-3", "12.5", " 7"]):
        t = list(GOOD)
        t[0], t[7] = f"m{i}", toll
        trips.append(tuple(t))
    kept = sorted(r["toll_value"] for r in typed(spark, trips).collect())
    assert kept == [7.0, 12.5]


def test_short_exit_time_keeps_month_prefix(spark):
    t = list(GOOD)
    t[5] = "2017-01"
    lines = log_frame(spark, trips=[tuple(t)])
    monthly = spark_rows(revenue_report(lines, PRESETS["all_monthly_by_weight"]))
    assert monthly == [("2017-01", "11", 60.0)]


def test_unmatched_route_uses_minus_one_metre(spark):
    t = list(GOOD)
    t[3], t[4] = "999", "998"
    lines = log_frame(spark, trips=[tuple(t)])
    dist = build_distance_table(distance_frame(spark))
    rows = spark_rows(revenue_report(lines, PRESETS["all_monthly_by_class"], dist))
    assert rows == [("2017-01", "11", -0.0005)]


def test_codes_are_not_trimmed_for_the_lookup(spark):
    t = list(GOOD)
    t[3] = " 101"
    lines = log_frame(spark, trips=[tuple(t)])
    dist = build_distance_table(distance_frame(spark))
    rows = spark_rows(revenue_report(lines, PRESETS["all_monthly_by_class"], dist))
    assert rows == [("2017-01", "11", -0.0005)]


def test_double_rounding_in_the_tolerance_test(spark):
    df = spark.createDataFrame([(115.0, 100.0)], "fee DOUBLE, toll DOUBLE")
    row = df.select(over_tolerance(F.col("fee"), F.col("toll"), 0.15).alias("over")).first()
    assert row["over"] is True  # 100 x 1.15 is just under 115 in doubles
    tie = spark.createDataFrame([(125.0, 100.0)], "fee DOUBLE, toll DOUBLE")
    assert tie.select(over_tolerance(F.col("fee"), F.col("toll"), 0.25).alias("o")).first()["o"] is False


def test_distance_table_rules(spark):
    table = {(r["origin"], r["dest"]): r["distance_m"] for r in build_distance_table(distance_frame(spark)).collect()}
    assert table == {("101", "102"): 100000.0, ("101", "103"): 50000.0, ("102", "103"): 20000.0}


def test_validation_reasons_in_order(spark):
    good = trip_line(GOOD)
    f = good.split(",")

    def with_field(i, v):
        g = f.copy()
        g[i] = v
        return ",".join(g)

    cases = {
        header_lines(83)[0]: "header",
        ",".join(f[:-1]): "width",
        with_field(3, ""): "missing",
        with_field(23, "abc"): "malformed",
        with_field(16, "2017-01"): "malformed",
        with_field(20, "ab"): "malformed",
        with_field(23, "NaN"): "unpaid",
        with_field(23, "0"): "unpaid",
        with_field(20, "16"): "non_truck",
        good: "ok",
    }
    rows = [(i, CASH_FILE, i, None, line) for i, line in enumerate(cases, start=1)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, loaded_at TIMESTAMP_NTZ, line STRING")
    parsed = parse_log_lines(df, keep_line=True)
    got = {r["line"]: r["reason"] for r in parsed.withColumn("reason", line_reason(parsed)).collect()}
    assert got == cases


def test_empty_input_gives_empty_reports(spark):
    lines = log_frame(spark, trips=[])
    dist = build_distance_table(distance_frame(spark))
    for preset in PRESETS.values():
        assert spark_rows(revenue_report(lines, preset, dist)) == []


def test_render_places_fields():
    line = render({"toll": "5"}, 83).split(",")
    assert len(line) == 83 and line[23] == "5"


def test_exact_sum_survives_totals_beyond_the_long_range(spark):
    big = (1 << 62) + 12345
    values = [("a", big), ("a", big), ("a", big), ("a", -7), ("b", -(1 << 40) - 3), ("b", 5), ("c", None)]
    df = spark.createDataFrame(values, "k string, v long")
    got = {r.k: r.total for r in df.groupBy("k").agg(exact_sum("v").alias("total")).collect()}
    # The exact total, rounded once to the nearest double.
    assert got == {"a": float(3 * big - 7), "b": float(-(1 << 40) + 2), "c": None}


def test_sums_accept_every_valid_amount(spark):
    for tolls in (["1e30", "5"], ["Infinity", "5"], ["0.00001", "0.00001"], ["12.34567", "1.1"]):
        trips = []
        for i, toll in enumerate(tolls):
            t = list(GOOD)
            t[0], t[7] = f"s{i}", toll
            trips.append(tuple(t))
        total = typed(spark, trips).agg(toll_total(exact_sum("toll_units"))).first()[0]
        assert total == pytest.approx(sum(map(float, tolls)), rel=1e-12)


def test_fees_keep_fine_rates_and_distances(spark):
    rates = {11: 0.33333, 12: 1.0, 13: 1.5, 14: 1.8, 15: 2.0}
    trips = spark.createDataFrame([(11, 1234.567), (11, 1000.0)], "class_code int, distance_m double")
    total = price_trips(trips, rates).agg(fee_total(exact_sum("fee_units"))).first()[0]
    assert total == pytest.approx(0.33333 * 2.234567, rel=1e-12)


def test_only_real_seconds_make_a_time(spark):
    times = spark.createDataFrame([("2017-01-05 10:20:60",), ("2017-01-05 10:20:59",)], "t string")
    assert [r[0] is None for r in times.select(exit_timestamp(F.col("t"))).collect()] == [True, False]


def test_full_hour_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moment = F.lit("2017-03-12 02:30:00").cast("timestamp_ntz")
        assert spark.range(1).select(hour_start(moment).cast("string")).first()[0] == "2017-03-12 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tiny_and_huge_tolls_count_in_all_reports_at_once(spark):
    tolls = ["0.00005"] * 3 + ["1e15"]
    trips = [(f"x{i}", "cash", "52", "101", "102", "2017-01-01 08:00:00", "11" if i < 3 else "12", toll) for i, toll in enumerate(tolls)]
    rows = preset_reports(log_frame(spark, trips=trips), build_distance_table(distance_frame(spark))).collect()
    got = {r.vehicle_class: r.revenue for r in rows if r.report == "all_daily_by_weight"}
    assert got == {"11": pytest.approx(0.00015), "12": pytest.approx(1e15)}
