"""Trip filters and typed trip columns.

The report families keep different rows, and each keeps them on purpose:

* weight-priced reports keep any class text of two or more characters
  (``16``, ``21`` and ``011`` included) and test the entry station (field 4);
* class-priced reports keep integer classes 11-15; some of them test the
  short code in field 3 instead of the entry station, which changes the rows.

The guard field is therefore a parameter and never folded into one shared filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import (
    HEADER_MARKERS,
    LOG_WIDTHS,
    as_double,
    is_decimal_text,
    non_empty,
    positive,
    strict_int,
)
from ..functions.money import toll_units
from ..sources.tariffs import TRUCK_CLASSES

ENTRY_AUX = "entry_aux"
ENTRY_STATION = "entry_station"
GUARDS = (ENTRY_AUX, ENTRY_STATION)


def with_values(trips: DataFrame) -> DataFrame:
    """Add typed columns: ``toll_value`` (double), ``toll_units`` (1e-4 yuan) and ``class_code`` (int)."""
    toll = as_double(F.col("toll"))
    return trips.withColumns(
        {"toll_value": toll, "toll_units": toll_units(toll), "class_code": strict_int(F.col("vehicle_class"))}
    )


def required_fields(entry_guard: str) -> Column:
    """Fields that must be non-empty: the guard, exit station, exit time and toll."""
    if entry_guard not in GUARDS:
        raise ValueError(f"entry_guard must be one of {GUARDS}, not {entry_guard!r}")
    return (
        non_empty(F.col(entry_guard))
        & non_empty(F.col("exit_station"))
        & non_empty(F.col("exit_time"))
        & non_empty(F.col("toll"))
    )


def paid_trips(trips: DataFrame, entry_guard: str) -> DataFrame:
    """Trips with the required fields present and a positive, non-NaN toll, with typed columns."""
    typed = with_values(trips.where(required_fields(entry_guard)))
    return typed.where(positive(F.col("toll_value")))


def truck_trips(trips: DataFrame) -> DataFrame:
    """Trips of integer truck classes 11-15 (``011`` reads as 11)."""
    return trips.where(F.col("class_code").between(TRUCK_CLASSES[0], TRUCK_CLASSES[-1]))


def multichar_class_trips(trips: DataFrame) -> DataFrame:
    """Trips whose class text has two or more characters, as weight-priced reports keep them."""
    return trips.where(F.length(F.col("vehicle_class")) >= 2)


def paid_truck_trips(trips: DataFrame, entry_guard: str) -> DataFrame:
    """Valid paid trips of truck classes: the rows every class-priced report starts from."""
    return truck_trips(paid_trips(trips, entry_guard))


def paid_weight_trips(trips: DataFrame) -> DataFrame:
    """Valid paid trips with a class of two or more characters: the rows of weight-priced reports."""
    return multichar_class_trips(paid_trips(trips, ENTRY_STATION))


# Reasons a log line is not a usable trip, in the order they are tested.
REASONS = ("header", "width", "missing", "malformed", "unpaid", "non_truck", "ok")
QUARANTINE_REASONS = ("width", "missing", "malformed")


def line_reason(parsed: DataFrame) -> Column:
    """The first rule a parsed log line fails, or 'ok'.

    header: field 0 is a header marker; width: not 83 or 100 fields; missing:
    field 3, 4, 14, 16 or 23 empty; malformed: toll neither a decimal number nor
    'NaN', exit time under 10 characters, or class not an integer; unpaid: toll
    not above zero; non_truck: class outside 11-15.
    """
    toll = F.col("toll")
    missing = ~(
        non_empty(F.col("entry_aux"))
        & non_empty(F.col("entry_station"))
        & non_empty(F.col("exit_station"))
        & non_empty(F.col("exit_time"))
        & non_empty(toll)
    )
    code = strict_int(F.col("vehicle_class"))
    malformed = (
        ~(is_decimal_text(toll) | (toll == "NaN")) | (F.length(F.col("exit_time")) < 10) | code.isNull()
    )
    unpaid = ~positive(as_double(toll))
    non_truck = ~code.between(TRUCK_CLASSES[0], TRUCK_CLASSES[-1])
    return (
        F.when(F.coalesce(F.col("rate_version").isin(*HEADER_MARKERS), F.lit(False)), "header")
        .when(~F.col("width").isin(*LOG_WIDTHS), "width")
        .when(F.coalesce(missing, F.lit(True)), "missing")
        .when(malformed, "malformed")
        .when(unpaid, "unpaid")
        .when(non_truck, "non_truck")
        .otherwise("ok")
    )
