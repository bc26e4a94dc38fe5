"""A stored trip table that re-uploaded log files can be merged into, each trip counted once.

Two kept log lines with the same text are one trip, in whatever files they
stand. The table has one row per trip with how many lines each file has for it.
Merging a file replaces what was known of that file, so merging it twice
changes nothing and the order of merges does not matter.

The table is split by exit month. A merge writes new folders for the months it
touches and then a new version: a short list of the folders that make up the
table. Earlier versions stay readable, and a merge that is stopped halfway adds none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import is_reupload
from ..functions.money import exact_sum, toll_total, toll_units
from ..functions.timekeys import day_key, month_key
from ..operators.filters import paid_weight_trips
from ..session import checkpoint_dir, kept_table
from ..sinks.writers import folder_names, publish
from ..sources import tables
from ..sources.exit_log import read_all_logs
from .sql_blocks import ALL_LOGS, WEIGHT_TRIPS, with_ctes

TRIP = ["line", "exit_time", "vehicle_class", "toll"]
_TRIPS = "line string, exit_time string, vehicle_class string, toll double, uploads array<struct<file_name: string, lines: bigint>>"
_PARTS = "part string, folder string, files array<string>"


def _parts(spark: SparkSession, store: str, version: int) -> DataFrame:
    if not version:
        return spark.createDataFrame([], _PARTS)
    return spark.read.schema(_PARTS).parquet(f"{store}/versions/{version}")


def latest_version(spark: SparkSession, store: str) -> int:
    """The number of the store's newest version; 0 before the first merge."""
    return max(map(int, folder_names(spark, f"{store}/versions")), default=0)


def merged_trips(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The trips of a version, the newest by default: line, exit_time, vehicle_class, toll and uploads (file_name, lines)."""
    parts = _parts(spark, store, latest_version(spark, store) if version is None else version).collect()
    if not parts:
        return spark.createDataFrame([], _TRIPS)
    return spark.read.schema(_TRIPS).parquet(*[f"{p.folder}/part={p.part}" for p in parts])


def merge_logs(lines: DataFrame, store: str) -> int:
    """Merge whole log files, given as raw lines, into the trip table under ``store``; returns the new version."""
    spark = lines.sparkSession
    store = store.rstrip("/")
    kept = paid_weight_trips(read_all_logs(lines, keep_line=True)).withColumn("toll", F.col("toll_value"))
    new = kept_table(kept.groupBy(*TRIP, "file_name").agg(F.count(F.lit(1)).alias("lines")), "new-trips")
    # File names and months are few: they name the folders to rewrite.
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    # A short digest of the month is a safe folder name whatever an exit time holds.
    part = F.substring(F.md5(month_key(F.col("exit_time"))), 1, 8).alias("part")
    months = {r.part for r in new.select(part).distinct().collect()}
    version = latest_version(spark, store)
    before = _parts(spark, store, version).collect()
    touched = [p for p in before if p.part in months or set(p.files) & set(names)]
    trips = new
    if touched:
        old = spark.read.schema(_TRIPS).parquet(*[f"{p.folder}/part={p.part}" for p in touched])
        others = old.select(*TRIP, F.inline("uploads")).where(~F.col("file_name").isin(names))
        trips = new.unionByName(others)
    folder = f"{store}/trips/{uuid.uuid4().hex}"
    merged = trips.groupBy(*TRIP).agg(F.sort_array(F.collect_list(F.struct("file_name", "lines"))).alias("uploads"))
    merged.withColumn("part", part).write.partitionBy("part").parquet(folder)
    written = spark.read.schema(f"{_TRIPS}, part string").parquet(folder)
    files = written.select("part", F.explode("uploads.file_name").alias("file")).distinct().groupBy("part").agg(F.collect_list("file").alias("files"))
    same = [p for p in before if p not in touched]
    listed = files.select("part", F.lit(folder).alias("folder"), "files").unionByName(spark.createDataFrame(same, _PARTS))
    publish(spark, f"{store}/versions/{version + 1}", lambda path: listed.coalesce(1).write.parquet(path))
    return version + 1


def restated_revenue(trips: DataFrame) -> DataFrame:
    """Recorded toll per day and class as first reported and with every merged trip counted once."""

    def lines_of(uploads) -> F.Column:
        return F.aggregate(uploads, F.lit(0).cast("bigint"), lambda total, u: total + u["lines"])

    first = lines_of(F.filter("uploads", lambda u: ~is_reupload(u["file_name"])))
    counted = trips.select(
        day_key(F.col("exit_time")).alias("period"), "vehicle_class", toll_units(F.col("toll")).alias("units"), first.alias("first"), lines_of(F.col("uploads")).alias("lines")
    )
    return counted.groupBy("period", "vehicle_class").agg(
        toll_total(exact_sum(F.col("units") * F.col("first"))).alias("reported_toll"),
        toll_total(exact_sum("units")).alias("restated_toll"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("first") == 0).alias("added_trips"),
        (F.sum("lines") - F.count(F.lit(1))).alias("surplus_lines"),
    )


def merge_reuploaded_logs(spark: SparkSession, root: str) -> DataFrame:
    """Daily recorded revenue per class after all re-uploaded files are merged into the trips of the first uploads."""
    lines = tables.exit_log_lines(spark, root)
    store = f"{checkpoint_dir(spark)}/trip-store-{uuid.uuid4().hex}"
    merge_logs(lines.where(~is_reupload(F.col("file_name"))), store)
    merge_logs(lines.where(is_reupload(F.col("file_name"))), store)
    return restated_revenue(merged_trips(spark, store)).orderBy("period", "vehicle_class")


# Reference SQL: tolls as first uploaded and with equal lines counted once.
MERGE_REUPLOADED_LOGS_SQL = with_ctes(ALL_LOGS, WEIGHT_TRIPS) + """,
trips AS (
  SELECT line, substring(any_value(exit_time), 1, 10) AS period, any_value(vehicle_class) AS vehicle_class,
         any_value(toll_value) AS toll, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE file_name NOT LIKE '%exlistcashre%' AND file_name NOT LIKE '%exlistelecre%') AS first
  FROM weight_trips GROUP BY line
)
SELECT period, vehicle_class, SUM(toll * first) AS reported_toll, SUM(toll) AS restated_toll, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE first = 0) AS added_trips, CAST(SUM(n - 1) AS BIGINT) AS surplus_lines
FROM trips GROUP BY 1, 2"""
