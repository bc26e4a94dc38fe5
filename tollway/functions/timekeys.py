"""Period keys and time parsing for exit times.

Reports group by a prefix of the raw exit time text: the first 10 characters
are the day, the first 7 the month. Nothing is parsed, so a malformed time
still yields a key. Analyses that need real time values parse the text
strictly and give null for anything that is not a valid wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = "day"
MONTH = "month"
_PREFIX = {DAY: 10, MONTH: 7}

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]"


def period_key(exit_time: Column, grain: str) -> Column:
    """The day (10 characters) or month (7 characters) prefix of an exit time."""
    if grain not in _PREFIX:
        raise ValueError(f"grain must be one of {sorted(_PREFIX)}, not {grain!r}")
    return F.substring(exit_time, 1, _PREFIX[grain])


def day_key(exit_time: Column) -> Column:
    return period_key(exit_time, DAY)


def month_key(exit_time: Column) -> Column:
    return period_key(exit_time, MONTH)


def period_date(period: Column) -> Column:
    """A ``yyyy-MM-dd`` period as a DATE; null when it is not a valid calendar day."""
    parts = [F.substring(period, 1, 4), F.substring(period, 6, 2), F.substring(period, 9, 2)]
    made = F.try_make_timestamp_ntz(*[p.try_cast("int") for p in parts], F.lit(0), F.lit(0), F.lit(0))
    return F.when(period.rlike(_DATE_TEXT), made.cast("date"))


def exit_timestamp(exit_time: Column) -> Column:
    """Exit time text starting ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) as TIMESTAMP_NTZ, else null."""
    def part(pos: int, n: int) -> Column:
        return F.substring(exit_time, pos, n).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(exit_time.rlike(_TIME_TEXT), made)


def exit_hour(exit_time: Column) -> Column:
    """Hour of day 0-23 from characters 12-13 when character 11 is a space or 'T', else null."""
    sep = F.substring(exit_time, 11, 1)
    digits = F.substring(exit_time, 12, 2)
    hour = F.when(digits.rlike(r"^[0-9]{2}$"), digits.try_cast("int"))
    return F.when(sep.isin(" ", "T") & (hour <= 23), hour)


def hour_bucket_text(exit_time: Column) -> Column:
    """First 13 characters of an exit time with 'T' written as a space: ``yyyy-MM-dd HH``."""
    return F.translate(F.substring(exit_time, 1, 13), "T", " ")


def file_month(file_name: Column) -> Column:
    """The ``yyyy-MM`` month named by the last six digits in a log file name, e.g. ``...201701.csv``."""
    digits = F.regexp_extract(file_name, r"([0-9]{6})[^0-9]*$", 1)
    return F.when(digits != "", F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2)))


def hour_start(moment: Column) -> Column:
    """The full hour of a TIMESTAMP_NTZ value, from its wall-clock parts, whatever the session time zone."""
    return F.make_timestamp_ntz(F.year(moment), F.month(moment), F.day(moment), F.hour(moment), F.lit(0), F.lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` for TIMESTAMP_NTZ values."""
    return F.timestamp_diff("MICROSECOND", start, end)
