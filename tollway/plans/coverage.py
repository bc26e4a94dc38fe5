"""What the exit logs cover: silent stretches of a station, and what each field holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import HEADER_MARKERS, LOG_WIDTHS, channel_of, non_empty, split_fields
from ..functions.timekeys import exit_timestamp, micros_between
from ..session import settled
from ..sources import tables
from ..sources.exit_log import is_header, read_all_logs
from .sql_blocks import ALL_LOGS, with_ctes

# A station without an exit for longer than this has a gap.
GAP_HOURS = 24
_HOUR_MICROS = 3_600_000_000.0
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def log_gaps(logs: DataFrame) -> DataFrame:
    """Stretches of more than a day without an exit, per channel and station, from parsed log lines.

    The log runs from its first to its last exit. Two exits on one day are never
    more than a day apart, so the first and last exit of each day are enough to
    find every gap, and a busy station costs no more than a quiet one.
    """
    timed = logs.where(non_empty(F.col("exit_station"))).select("channel", "exit_station", exit_timestamp(F.col("exit_time")).alias("at"))
    days = settled(
        timed.where(F.col("at").isNotNull())
        .groupBy("channel", "exit_station", F.to_date("at").alias("day"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("lines"))
    )
    start, end = days.agg(F.min("first"), F.max("last")).first()
    station = Window.partitionBy("channel", "exit_station")
    following = F.coalesce(F.lead("first").over(station.orderBy("day")), F.lit(end))
    stretches = days.select(
        "channel",
        "exit_station",
        F.sum("lines").over(station).alias("station_lines"),
        F.struct(F.col("last").alias("gap_start"), following.alias("gap_end")).alias("after"),
        F.when(F.row_number().over(station.orderBy("day")) == 1, F.struct(F.lit(start).cast("timestamp_ntz").alias("gap_start"), F.col("first").alias("gap_end"))).alias("before"),
    )
    each = stretches.select("channel", "exit_station", "station_lines", F.inline(F.filter(F.array("before", "after"), lambda s: s.isNotNull())))
    hours = micros_between(F.col("gap_start"), F.col("gap_end")) / _HOUR_MICROS
    return each.withColumn("gap_hours", hours).where(F.col("gap_hours") > GAP_HOURS).select(
        "channel", "exit_station", "gap_start", "gap_end", "gap_hours", "station_lines"
    )


def station_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Where a station's log is silent for over a day, so that missing uploads are not read as lost revenue."""
    return log_gaps(read_all_logs(tables.exit_log_lines(spark, root))).orderBy("channel", "exit_station", "gap_start")


def field_profile(lines: DataFrame) -> DataFrame:
    """Per channel and field position of raw log lines: its title, how often it is filled, its values and their range.

    Every value of every line is counted. Equal values are summed up within each
    task before they are dealt out, so a field with one frequent value moves few rows.
    """
    split = lines.select("line_id", channel_of(F.col("file_name")).alias("channel"), F.inline(F.array(F.struct(split_fields(F.col("line")).alias("fields")))))
    version = F.get("fields", F.lit(0))
    kept = split.where(F.size("fields").isin(*LOG_WIDTHS) & ~is_header(version))
    values = kept.select("channel", F.posexplode("fields").alias("position", "value")).where(non_empty(F.col("value")))
    counted = values.groupBy("channel", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("value").rlike(_NUMBER), F.col("value").try_cast("double"))
    found = counted.groupBy("channel", "position").agg(
        F.sum("n").alias("filled"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("minus_n"), "value")).alias("top"),
        F.sum(F.when(number.isNotNull(), F.col("n"))).alias("numbers"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
    )
    totals = kept.groupBy("channel").agg(F.count(F.lit(1)).alias("lines"), F.max(F.size("fields")).alias("width"))
    positions = totals.select("channel", "lines", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    titles = split.where(version == HEADER_MARKERS[0]).groupBy("channel").agg(F.min_by("fields", "line_id").alias("titles"))
    title = F.get("titles", F.col("position"))
    none = F.lit(0).cast("bigint")
    return positions.join(titles, "channel", "left").join(found, ["channel", "position"], "left").select(
        "channel",
        "position",
        F.when(non_empty(title), title).alias("field_name"),
        "lines",
        F.coalesce("filled", none).alias("filled"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.minus_n"), none).alias("top_lines"),
        F.coalesce("numbers", none).alias("numbers"),
        "min_number",
        "max_number",
    )


def profile_log_fields(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every exit log field, most of them undocumented, as the start of a data dictionary."""
    return field_profile(tables.exit_log_lines(spark, root)).orderBy("channel", "position")


# Reference SQL: each station's exits in order, with the log's first and last exit around them.
STATION_LOG_GAPS_SQL = with_ctes(ALL_LOGS) + """,
timed AS (
  SELECT channel, exit_station, TRY_CAST(replace(substring(exit_time, 1, 19), 'T', ' ') AS TIMESTAMP) AS moment FROM logs
  WHERE length(exit_station) > 0 AND regexp_matches(exit_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), exits AS (SELECT * FROM timed WHERE moment IS NOT NULL),
steps AS (
  SELECT channel, exit_station, moment AS gap_start, COALESCE(lead(moment) OVER w, (SELECT max(moment) FROM exits)) AS gap_end, COUNT(*) OVER (PARTITION BY channel, exit_station) AS station_lines
  FROM exits WINDOW w AS (PARTITION BY channel, exit_station ORDER BY moment)
  UNION ALL SELECT channel, exit_station, (SELECT min(moment) FROM exits), min(moment), COUNT(*) FROM exits GROUP BY 1, 2
)
SELECT channel, exit_station, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3600000000.0 AS gap_hours, station_lines
FROM steps WHERE gap_end - gap_start > INTERVAL 24 HOUR"""

# Reference SQL: every field of every line, unfolded.
PROFILE_LOG_FIELDS_SQL = """
WITH split AS (
  SELECT line_id, CASE WHEN file_name LIKE '%exlistcash%' THEN 'cash' ELSE 'electronic' END AS channel, string_split(rtrim(line, ','), ',') AS f FROM exit_log_lines
), kept AS (SELECT * FROM split WHERE len(f) IN (83, 100) AND f[1] NOT IN ('TOLLRATEVER', '-----------')),
titles AS (SELECT channel, arg_min(f, line_id) AS t FROM split WHERE f[1] = 'TOLLRATEVER' GROUP BY 1),
positions AS (SELECT channel, lines, unnest(range(w)) AS position FROM (SELECT channel, COUNT(*) AS lines, max(len(f)) AS w FROM kept GROUP BY 1)),
counted AS (
  SELECT channel, position, v, COUNT(*) AS n, CASE WHEN regexp_full_match(v, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS x
  FROM (SELECT channel, unnest(range(len(f))) AS position, unnest(f) AS v FROM kept) WHERE v <> '' GROUP BY 1, 2, 3
), found AS (
  SELECT channel, position, SUM(n) AS filled, COUNT(*) AS d, first(v ORDER BY n DESC, v) AS top, max(n) AS top_n, SUM(n) FILTER (WHERE x IS NOT NULL) AS numbers, min(x) AS lo, max(x) AS hi
  FROM counted GROUP BY 1, 2
)
SELECT p.channel, p.position, nullif(t[p.position + 1], '') AS field_name, lines, CAST(COALESCE(filled, 0) AS BIGINT) AS filled, COALESCE(d, 0) AS distinct_values, top AS top_value,
       COALESCE(top_n, 0) AS top_lines, CAST(COALESCE(numbers, 0) AS BIGINT) AS numbers, lo AS min_number, hi AS max_number
FROM positions p LEFT JOIN titles USING (channel) LEFT JOIN found f ON f.channel = p.channel AND f.position = p.position"""
