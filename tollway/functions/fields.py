"""Column expressions that read fields out of raw comma-separated lines.

Log and distance lines carry no quoting rules: a comma inside quotes still
separates two fields. Trailing empty fields are dropped before the width is
measured, so a full-width line whose last field is empty counts as one field
short. These expressions reproduce exactly that reading with built-in Spark
functions, so every step stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0-based positions of the exit log fields that the reports read.
LOG_FIELDS = {
    "rate_version": 0,
    "entry_aux": 3,
    "entry_station": 4,
    "exit_station": 14,
    "exit_time": 16,
    "vehicle_class": 20,
    "toll": 23,
}

# Field counts of the two log layouts: cash logs have 83 fields, electronic logs 100.
CASH_WIDTH = 83
ELECTRONIC_WIDTH = 100
LOG_WIDTHS = (CASH_WIDTH, ELECTRONIC_WIDTH)

# First field of the two header lines of a log file: the column title row and a rule of 11 dashes.
HEADER_MARKERS = ("TOLLRATEVER", "-----------")

# File name parts that name the payment channel of a log file.
CASH_FILE_TAG = "exlistcash"
ELECTRONIC_FILE_TAG = "exlistelec"
# File name parts of logs that were uploaded again.
REUPLOAD_TAGS = ("exlistcashre", "exlistelecre")

# 0-based positions in a distance line: origin name, destination name, metres, origin code, destination code.
DISTANCE_FIELDS = {"distance_m": 2, "origin": 3, "dest": 4}
DISTANCE_WIDTH = 5

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column) -> Column:
    """Split a line on every comma after dropping trailing empty fields.

    This is the reading of ``String.split(",")`` on the JVM: quotes mean nothing
    and trailing empty strings are removed, while leading and inner empty
    fields stay.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def channel_of(file_name: Column) -> Column:
    """'cash' for files whose name holds the cash tag, else 'electronic'."""
    return F.when(file_name.contains(CASH_FILE_TAG), F.lit("cash")).otherwise(F.lit("electronic"))


def is_reupload(file_name: Column) -> Column:
    """True for the name of a log file that was uploaded again."""
    cash, electronic = (file_name.contains(tag) for tag in REUPLOAD_TAGS)
    return cash | electronic


def strict_int(text: Column) -> Column:
    """Integer value of text made only of an optional sign and digits, else null.

    Spark's cast trims spaces; the logs' integer rule does not, so ``' 11'`` is
    rejected while ``'011'`` reads as 11.
    """
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def is_decimal_text(text: Column) -> Column:
    """True for plain decimal numbers such as ``12``, ``-3.5`` or ``.25``."""
    return text.rlike(_DECIMAL_TEXT)


def as_double(text: Column) -> Column:
    """Text read as a double; null when it is not a number. ``NaN`` reads as NaN."""
    return text.try_cast("double")


def positive(value: Column) -> Column:
    """True for numbers above zero. NaN is not positive (Spark orders NaN above all numbers)."""
    return (value > 0) & ~F.isnan(value)


def non_empty(text: Column) -> Column:
    """True when a raw field holds at least one character; a space counts."""
    return F.length(text) > 0
