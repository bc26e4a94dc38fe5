"""Data quality of the exit logs and the distance file.

* every log line gets the first validation rule it fails, counted per file;
* unreadable lines are set aside with their reason instead of failing a load;
* repeated line texts are found within and across files;
* late landing lines are measured per exit day;
* the distance file is checked for pairs measured with different values and
  for pairs whose reverse direction is missing or differs.

Duplicate detection never shuffles line texts wholesale: lines are first
grouped by a 96-bit fingerprint, and only texts whose fingerprint repeats are
shuffled and compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import HEADER_MARKERS
from ..functions.timekeys import exit_timestamp, file_month, micros_between
from ..operators.filters import QUARANTINE_REASONS, line_reason
from ..session import settled_broadcast, sized_broadcast
from ..sources import tables
from ..sources.distances import build_distance_table, parse_distance_lines
from ..sources.exit_log import parse_log_lines, read_all_logs
from .sql_blocks import ALL_LOGS, DISTANCES, PARSED_LOGS, with_ctes

_DAY_MICROS = 24 * 3600 * 1_000_000
_HOUR_MICROS = 3600 * 1_000_000


def validated_lines(lines: DataFrame) -> DataFrame:
    """Every log line with the first validation rule it fails ('ok' when none)."""
    parsed = parse_log_lines(lines, keep_line=True)
    return parsed.withColumn("reason", line_reason(parsed))


def validation_counts(lines: DataFrame) -> DataFrame:
    """Lines per (file, reason); per file the counts add up to its lines."""
    return validated_lines(lines).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def line_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Exit log lines per file by the first validation rule they fail."""
    return validation_counts(tables.exit_log_lines(spark, root)).orderBy("file_name", "reason")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as trips (wrong width, missing or malformed fields), with the reason."""
    checked = validated_lines(lines)
    return checked.where(F.col("reason").isin(*QUARANTINE_REASONS)).select(
        "line_id", "file_name", "line_no", "reason", "line"
    )


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exit log lines set aside because they cannot be read as trips."""
    return quarantine(tables.exit_log_lines(spark, root))


def _fingerprint() -> F.Column:
    return F.struct(F.xxhash64(F.col("line")).alias("h1"), F.hash(F.col("line")).alias("h2"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Data line texts occurring twice or more: copies, distinct files and the first line_id.

    Step one counts fingerprints only (a few bytes per line, combined map-side);
    step two keeps the lines whose fingerprint repeats, by a broadcast semi-join
    when the repeated fingerprints are proven few, so the full text of unique
    lines is never shuffled; step three groups the kept lines by their exact
    text, so a fingerprint collision cannot merge different lines.
    """
    first_field = F.substring_index(F.col("line"), ",", 1)
    data = lines.where(~first_field.isin(*HEADER_MARKERS)).select(
        "line_id", "file_name", "line", _fingerprint().alias("fp")
    )
    repeated = data.groupBy("fp").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("fp")
    candidates = data.join(settled_broadcast(repeated), "fp", "left_semi")
    return (
        candidates.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Exit log data lines whose exact text occurs more than once, within or across files."""
    return repeated_lines(tables.exit_log_lines(spark, root))


def lateness(lines: DataFrame) -> DataFrame:
    """Per exit day: lines, lines landing over a day late, lines outside their file's month, largest delay."""
    logs = read_all_logs(lines)
    exit_ts = exit_timestamp(F.col("exit_time"))
    timed = logs.withColumn("exit_ts", exit_ts).where(F.col("exit_ts").isNotNull())
    delay = micros_between(F.col("exit_ts"), F.col("loaded_at"))
    exit_month = F.date_format(F.col("exit_ts"), "yyyy-MM")
    return timed.groupBy(F.substring(F.col("exit_time"), 1, 10).alias("exit_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > _DAY_MICROS).alias("late_lines"),
        F.count_if(~F.coalesce(exit_month == file_month(F.col("file_name")), F.lit(False))).alias(
            "out_of_month_lines"
        ),
        (F.max(delay).cast("double") / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"),
    )


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How late exit log lines land relative to their exit time, per exit day."""
    return lateness(tables.exit_log_lines(spark, root)).orderBy("exit_day")


def conflicting_distances(lines: DataFrame) -> DataFrame:
    """Directed pairs measured with two or more distinct distances, and the distance that wins."""
    measured = parse_distance_lines(lines)
    return (
        measured.groupBy("origin", "dest")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("distance_m").alias("distinct_values"),
            F.min("distance_m").alias("min_m"),
            F.max("distance_m").alias("max_m"),
            F.max_by("distance_m", "line_no").alias("kept_m"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def distance_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Directed station pairs given more than one distinct distance, and which one wins."""
    return conflicting_distances(tables.distance_lines(spark, root)).orderBy("origin", "dest")


def asymmetric_pairs(distances: DataFrame) -> DataFrame:
    """Pairs (origin <> dest) whose reverse pair is absent or has a different distance."""
    pairs = distances.where(F.col("origin") != F.col("dest"))
    reverse = distances.select(
        F.col("dest").alias("origin"), F.col("origin").alias("dest"), F.col("distance_m").alias("reverse_m")
    )
    joined = pairs.join(sized_broadcast(reverse), ["origin", "dest"], "left")
    return joined.where(F.col("reverse_m").isNull() | (F.col("reverse_m") != F.col("distance_m"))).select(
        "origin", "dest", "distance_m", "reverse_m"
    )


def asymmetric_routes(spark: SparkSession, root: str) -> DataFrame:
    """Directed station pairs whose reverse direction is missing or has a different distance."""
    table = build_distance_table(tables.distance_lines(spark, root))
    return asymmetric_pairs(table).orderBy("origin", "dest")


_REASON_SQL = PARSED_LOGS + """,
reasoned AS (
  SELECT *, CASE
    WHEN rate_version IN ('TOLLRATEVER', '-----------') THEN 'header'
    WHEN width NOT IN (83, 100) THEN 'width'
    WHEN NOT (length(entry_aux) > 0 AND length(entry_station) > 0 AND length(exit_station) > 0
              AND length(exit_time) > 0 AND length(toll) > 0) THEN 'missing'
    WHEN NOT (regexp_full_match(toll, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR toll = 'NaN')
         OR length(exit_time) < 10 OR NOT regexp_full_match(vehicle_class, '[+-]?[0-9]+')
         OR TRY_CAST(vehicle_class AS INTEGER) IS NULL THEN 'malformed'
    WHEN NOT (TRY_CAST(toll AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(toll AS DOUBLE))) THEN 'unpaid'
    WHEN TRY_CAST(vehicle_class AS INTEGER) NOT BETWEEN 11 AND 15 THEN 'non_truck'
    ELSE 'ok' END AS reason
  FROM parsed_logs
)"""

# Reference SQL: lines per file and first failed rule.
LINE_VALIDATION_REPORT_SQL = with_ctes(_REASON_SQL) + """
SELECT file_name, reason, COUNT(*) AS lines FROM reasoned GROUP BY 1, 2"""

# Reference SQL: quarantined lines.
QUARANTINE_BAD_LINES_SQL = with_ctes(_REASON_SQL) + """
SELECT line_id, file_name, line_no, reason, line FROM reasoned WHERE reason IN ('width', 'missing', 'malformed')"""

# Reference SQL: repeated data line texts.
DUPLICATE_LINE_REPORT_SQL = """
SELECT line, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files, MIN(line_id) AS first_line_id
FROM exit_log_lines
WHERE split_part(line, ',', 1) NOT IN ('TOLLRATEVER', '-----------')
GROUP BY line HAVING COUNT(*) >= 2"""

# Reference SQL: lateness per exit day.
LATE_LINE_REPORT_SQL = with_ctes(ALL_LOGS) + """,
timed AS (
  SELECT *, TRY_STRPTIME(replace(substring(exit_time, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS exit_ts
  FROM logs WHERE regexp_matches(exit_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT substring(exit_time, 1, 10) AS exit_day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exit_ts) > 86400000000) AS late_lines,
       COUNT(*) FILTER (WHERE strftime(exit_ts, '%Y%m') <> regexp_extract(file_name, '([0-9]{6})[^0-9]*$', 1)) AS out_of_month_lines,
       MAX(epoch_us(loaded_at) - epoch_us(exit_ts)) / 3600000000.0 AS max_delay_hours
FROM timed WHERE exit_ts IS NOT NULL GROUP BY 1"""

_MEASURED = """
measured AS (
  SELECT line_no, f[4] AS origin, f[5] AS dest, TRY_CAST(f[3] AS DOUBLE) AS distance_m
  FROM (SELECT line_no, string_split(rtrim(line, ','), ',') AS f FROM distance_lines
        WHERE line NOT IN (SELECT line FROM distance_lines WHERE line_no = 1))
  WHERE len(f) = 5
)"""

# Reference SQL: pairs measured with different distances.
DISTANCE_CONFLICTS_SQL = with_ctes(_MEASURED) + """
SELECT origin, dest, COUNT(*) AS versions, COUNT(DISTINCT distance_m) AS distinct_values,
       MIN(distance_m) AS min_m, MAX(distance_m) AS max_m, arg_max(distance_m, line_no) AS kept_m
FROM measured GROUP BY 1, 2 HAVING COUNT(DISTINCT distance_m) >= 2"""

# Reference SQL: pairs whose reverse is missing or different.
ASYMMETRIC_ROUTES_SQL = with_ctes(DISTANCES) + """
SELECT a.origin, a.dest, a.distance_m, b.distance_m AS reverse_m
FROM distances a LEFT JOIN distances b ON b.origin = a.dest AND b.dest = a.origin
WHERE a.origin <> a.dest AND (b.distance_m IS NULL OR b.distance_m <> a.distance_m)"""
