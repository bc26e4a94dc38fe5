"""Repricing trips by class rate times route distance.

The distance lookup is an exact, directed match of (entry station, exit
station) on untrimmed codes; the reverse pair is never tried. A trip whose
route has no distance keeps a sentinel of -1 m by default, which adds
``-rate / 1000`` yuan to its group, or can be dropped.

The distance table has one row per directed station pair, so it grows with the
square of the station count, not with the trips. It is broadcast when its row
count is proven small and joined by shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import fee_double, fee_units, metre_units, over_tolerance
from ..session import sized_broadcast
from ..sources.tariffs import DEFAULT_RATES, rate_of, rate_units_column

SENTINEL = "sentinel"
DROP = "drop"
MISSING_METRES = -1.0


def attach_distance(trips: DataFrame, distances: DataFrame, missing: str = SENTINEL) -> DataFrame:
    """Add ``distance_m`` and ``matched`` by an exact (entry, exit) lookup.

    ``missing='sentinel'`` keeps unmatched trips at -1 m; ``'drop'`` removes them.
    """
    if missing not in (SENTINEL, DROP):
        raise ValueError(f"missing must be {SENTINEL!r} or {DROP!r}, not {missing!r}")
    table = distances.select(
        F.col("origin").alias("entry_station"),
        F.col("dest").alias("exit_station"),
        F.col("distance_m").alias("_metres"),
    )
    how = "inner" if missing == DROP else "left"
    joined = trips.join(sized_broadcast(table), ["entry_station", "exit_station"], how)
    return joined.withColumns(
        {
            "matched": F.col("_metres").isNotNull(),
            "distance_m": F.coalesce(F.col("_metres"), F.lit(MISSING_METRES)),
        }
    ).drop("_metres")


def price_trips(trips: DataFrame, rates: Mapping[int, float] = DEFAULT_RATES) -> DataFrame:
    """Add ``rate``, ``fee`` (double) and ``fee_units`` (exact 1e-8 yuan) for trips with a distance."""
    code = F.col("class_code")
    rate_units = rate_units_column(code, rates)
    return trips.withColumns(
        {
            "rate": rate_of(code, rates),
            "fee_units": fee_units(rate_units, metre_units(F.col("distance_m"))),
        }
    ).withColumn("fee", fee_double(F.col("rate"), F.col("distance_m")))


def flag_over_tolerance(trips: DataFrame, tolerance: float) -> DataFrame:
    """Add ``over_tolerance``: the class fee exceeds the toll by more than ``tolerance``."""
    return trips.withColumn("over_tolerance", over_tolerance(F.col("fee"), F.col("toll_value"), tolerance))


def repriced_trips(
    trips: DataFrame,
    distances: DataFrame,
    rates: Mapping[int, float] = DEFAULT_RATES,
    missing: str = SENTINEL,
) -> DataFrame:
    """Distance lookup followed by class pricing."""
    return price_trips(attach_distance(trips, distances, missing), rates)
