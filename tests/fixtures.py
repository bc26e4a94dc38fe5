"""Small hand-made exit logs and distance files, and the results worked out by hand for them.

All rows are made up for the tests. A trip is rendered as a full-width log
line with 'x' in every field the reports do not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tollway.functions.fields import CASH_WIDTH, ELECTRONIC_WIDTH, LOG_FIELDS

CASH_FILE = "zx/exlistcash201701.csv"
ELECTRONIC_FILE = "zx/exlistelec201701.csv"
LOADED = dt.datetime(2017, 1, 3, 8, 0, 0)

# (id, channel, entry_aux, entry_station, exit_station, exit_time, vehicle_class, toll)
TRIPS = [
    ("t01", "cash", "52", "101", "102", "2017-01-01 08:00:00", "11", "60"),
    ("t02", "cash", "52", "101", "102", "2017-01-01 09:00:00", "11", "40"),
    ("t03", "electronic", "52", "101", "102", "2017-01-01 10:00:00", "11", "30"),
    ("t04", "cash", "52", "101", "103", "2017-01-01 23:59:59", "12", "55"),
    ("t05", "electronic", "52", "102", "103", "2017-01-02 00:00:00", "13", "20"),
    ("t06", "cash", "52", "102", "101", "2017-01-02 08:00:00", "14", "150"),
    ("t07", "electronic", "52", "101", "103", "2017-02-01 00:10:00", "15", "120"),
    ("t08", "cash", "", "101", "103", "2017-01-02 09:00:00", "12", "45"),
    ("t09", "cash", "52", "", "103", "2017-01-02 10:00:00", "15", "80"),
    ("t10", "cash", "52", "101", "102", "2017-01-01 11:00:00", "1", "35"),
    ("t11", "electronic", "52", "101", "102", "2017-01-01 12:00:00", "16", "70"),
    ("t12", "cash", "52", "101", "102", "2017-01-01 13:00:00", "11", "0"),
    ("t13", "electronic", "52", "101", "", "2017-01-01 14:00:00", "11", "10"),
    ("t14", "cash", "52", "101", "102", "", "11", "10"),
    ("t15", "electronic", "52", "101", "102", "2017-01-01 10:00:00", "11", "30"),
    ("t16", "electronic", "52", "101", "102", "2017-01-01 15:00:00", "11", "-5"),
    ("t17", "electronic", "", "101", "103", "2017-01-02 11:00:00", "14", "100"),
]

DISTANCE_LINES = [
    "unused_0,unused_1,distance_m,origin,dest",
    "A,B,90000,101,102",
    "A,B,100000,101,102",
    "A,C,50000,101,103",
    "B,C,20000,102,103",
    "unused_0,unused_1,distance_m,origin,dest",
    "C,A,70000,103",
    "B,A,100000,102,101,x",
]


def render(values: dict[str, str], width: int) -> str:
    """A log line of ``width`` fields with the given fields set and 'x' elsewhere."""
    fields = ["x"] * width
    for name, value in values.items():
        fields[LOG_FIELDS[name]] = value
    return ",".join(fields)


def header_lines(width: int) -> list[str]:
    title = ["TOLLRATEVER"] + [f"F{i:03d}" for i in range(1, width)]
    rule = ["-----------"] + ["----"] * (width - 1)
    return [",".join(title), ",".join(rule)]


def trip_line(trip: tuple) -> str:
    _, channel, aux, entry, exit_, time, cls, toll = trip
    width = CASH_WIDTH if channel == "cash" else ELECTRONIC_WIDTH
    values = dict(
        rate_version="201701A",
        entry_aux=aux,
        entry_station=entry,
        exit_station=exit_,
        exit_time=time,
        vehicle_class=cls,
        toll=toll,
    )
    return render(values, width)


def log_rows(trips=TRIPS, extra: list[tuple[str, str]] = ()) -> list[tuple]:
    """exit_log_lines rows: two header lines per file, then the trips of that file, then ``extra`` (file, line)."""
    rows = []
    by_file = {CASH_FILE: [], ELECTRONIC_FILE: []}
    for trip in trips:
        by_file[CASH_FILE if trip[1] == "cash" else ELECTRONIC_FILE].append(trip_line(trip))
    for file_name, line in extra:
        by_file[file_name].append(line)
    line_id = 0
    for file_name, lines in by_file.items():
        width = CASH_WIDTH if file_name == CASH_FILE else ELECTRONIC_WIDTH
        for line_no, line in enumerate(header_lines(width) + lines, start=1):
            line_id += 1
            rows.append((line_id, file_name, line_no, LOADED, line))
    return rows


LOG_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, loaded_at TIMESTAMP_NTZ, line STRING"
DISTANCE_SCHEMA = "line_no BIGINT, line STRING"


def log_frame(spark: SparkSession, trips=TRIPS, extra=()) -> DataFrame:
    return spark.createDataFrame(log_rows(trips, extra), LOG_SCHEMA)


def distance_frame(spark: SparkSession, lines=DISTANCE_LINES) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], DISTANCE_SCHEMA)


def write_tables(spark: SparkSession, root: str, trips=TRIPS, extra=(), distance_lines=DISTANCE_LINES) -> str:
    """Write the fixture tables as Parquet under ``root`` in the layout the query functions read."""
    log_frame(spark, trips, extra).write.parquet(f"{root}/exit_log_lines.parquet")
    distance_frame(spark, distance_lines).write.parquet(f"{root}/distance_lines.parquet")
    return root


def _rows(text: str, n_values: int) -> list[tuple]:
    out = []
    for item in text.split(";"):
        parts = item.split()
        key, values = parts[: len(parts) - n_values], parts[len(parts) - n_values :]
        out.append(tuple(key) + tuple(float(v) for v in values))
    return out


# Results worked out by hand for TRIPS and DISTANCE_LINES, default tariff, c = 0.25.
EXPECTED = {
    "cash_daily_by_weight": _rows("2017-01-01 11 100; 2017-01-01 12 55; 2017-01-02 12 45; 2017-01-02 14 150", 1),
    "cash_monthly_by_weight": _rows("2017-01 11 100; 2017-01 12 100; 2017-01 14 150", 1),
    "cash_daily_by_class": _rows("2017-01-01 11 100; 2017-01-01 12 50; 2017-01-02 14 -0.0018; 2017-01-02 15 -0.002", 1),
    "cash_monthly_by_class": _rows("2017-01 11 100; 2017-01 12 100; 2017-01 14 -0.0018", 1),
    "electronic_daily_by_weight": _rows(
        "2017-01-01 11 60; 2017-01-01 16 70; 2017-01-02 13 20; 2017-01-02 14 100; 2017-02-01 15 120", 1
    ),
    "electronic_monthly_by_weight": _rows("2017-01 11 60; 2017-01 13 20; 2017-01 14 100; 2017-01 16 70; 2017-02 15 120", 1),
    "electronic_daily_by_class": _rows("2017-01-01 11 100; 2017-01-02 13 30; 2017-01-02 14 90; 2017-02-01 15 100", 1),
    "electronic_monthly_by_class": _rows("2017-01 11 100; 2017-01 13 30; 2017-01 14 90; 2017-02 15 100", 1),
    "all_daily_by_weight": _rows(
        "2017-01-01 11 160; 2017-01-01 12 55; 2017-01-01 16 70; 2017-01-02 12 45; 2017-01-02 13 20; "
        "2017-01-02 14 250; 2017-02-01 15 120",
        1,
    ),
    "all_monthly_by_weight": _rows(
        "2017-01 11 160; 2017-01 12 100; 2017-01 13 20; 2017-01 14 250; 2017-01 16 70; 2017-02 15 120", 1
    ),
    "all_daily_by_class": _rows(
        "2017-01-01 11 200; 2017-01-01 12 50; 2017-01-02 13 30; 2017-01-02 14 -0.0018; 2017-01-02 15 -0.002; "
        "2017-02-01 15 100",
        1,
    ),
    "all_monthly_by_class": _rows("2017-01 11 200; 2017-01 12 100; 2017-01 13 30; 2017-01 14 89.9982; 2017-02 15 100", 1),
    "retained_revenue": _rows(
        "2017-01-01 11 100; 2017-01-01 12 50; 2017-01-02 13 0; 2017-01-02 14 -0.0018; 2017-01-02 15 -0.002; "
        "2017-02-01 15 100",
        1,
    ),
    "potential_loss": _rows("2017-01-01 11 60 2; 2017-01-02 13 20 1", 2),
    "compare_pricing": _rows(
        "2017-01 11 160 200 40 4 0; 2017-01 12 100 100 0 2 0; 2017-01 13 20 30 10 1 0; "
        "2017-01 14 250 89.9982 -160.0018 2 1; 2017-02 15 120 100 -20 1 0",
        5,
    ),
}
