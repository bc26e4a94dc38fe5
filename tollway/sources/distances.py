"""Reading the station distance file.

A distance line is ``origin_name,dest_name,distance_m,origin_code,dest_code``.
Only 5-field lines count, and every copy of the first line (the header) is
dropped wherever it occurs. A pair measured more than once keeps the line with
the greatest line number, the newest measurement. Pairs are directed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import DISTANCE_FIELDS, DISTANCE_WIDTH, as_double, field, split_fields
from ..session import sized_broadcast

# Path lengths are counted in this many units per metre.
PATH_UNIT = 10_000
LONGEST_EDGE_M = 1e9


def parse_distance_lines(lines: DataFrame) -> DataFrame:
    """Measured pairs, one row per kept line: line_no, origin, dest, distance_m.

    Header copies are found by joining against line 1, so the header text
    never passes through the driver.
    """
    header = lines.where(F.col("line_no") == 1).select("line").distinct()
    body = lines.join(sized_broadcast(header), "line", "left_anti")
    split = body.select("line_no", F.inline(F.array(F.struct(split_fields(F.col("line")).alias("_fields")))))
    fields = F.col("_fields")
    return split.where(F.size(fields) == DISTANCE_WIDTH).select(
        "line_no",
        field(fields, DISTANCE_FIELDS["origin"]).alias("origin"),
        field(fields, DISTANCE_FIELDS["dest"]).alias("dest"),
        as_double(field(fields, DISTANCE_FIELDS["distance_m"])).alias("distance_m"),
    )


def build_distance_table(lines: DataFrame) -> DataFrame:
    """One distance per directed pair, the line with the greatest line_no winning."""
    measured = parse_distance_lines(lines)
    return measured.groupBy("origin", "dest").agg(F.max_by("distance_m", "line_no").alias("distance_m"))


def distance_edges(lines: DataFrame) -> DataFrame:
    """Directed edges of the road network: the distance table without self pairs.

    Adds ``path_units``, the distance in whole tenths of a millimetre, so that path
    lengths can be summed without rounding. A pair whose distance is no number
    from 0 to ``LONGEST_EDGE_M`` is no road and gives no edge.
    """
    table = build_distance_table(lines).where((F.col("origin") != F.col("dest")) & F.col("distance_m").between(0, LONGEST_EDGE_M))
    return table.withColumn("path_units", F.rint(F.col("distance_m") * F.lit(float(PATH_UNIT))).cast("long"))
