"""Repeatable money arithmetic for tolls and class fees.

Summing doubles gives totals that depend on partition order. Tolls and fees are
therefore counted in small units, so that ordinary amounts are whole numbers,
and summed with :func:`exact_sum`, which adds whole numbers exactly on any
cluster layout. Amounts that are no whole number of units, or too large for
one, keep their value and are added as doubles.

* tolls are counted in 1e-4 yuan (``TOLL_UNIT``);
* rates are counted in 1e-4 yuan per km (``RATE_UNIT``);
* distances are counted in decimetres (``METRE_UNIT``);
* a fee ``rate x metres / 1000`` is then counted in 1e-8 yuan (``FEE_UNIT``).

The tolerance test ``fee > toll x (1 + c)`` is evaluated in doubles, in the
order the pricing rule states it, so the same trips are flagged as under plain
double arithmetic (``100 x 1.15`` is just under 115).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLL_UNIT = 10_000
RATE_UNIT = 10_000
METRE_UNIT = 10
FEE_UNIT = 100_000_000  # RATE_UNIT * METRE_UNIT * 1000 metres per km


# A product this close to a whole number differs from it only by the rounding of doubles.
_ROUNDING = 1e-14


def in_units(value: Column, per_one: int) -> Column:
    """``value`` times ``per_one`` as a double: a whole number where the value has few enough decimals."""
    units = value * F.lit(float(per_one))
    whole = F.rint(units)
    return F.when(F.abs(units - whole) <= F.abs(units) * _ROUNDING, whole).otherwise(units)


def toll_units(toll: Column) -> Column:
    """A toll in yuan, counted in 1e-4 yuan."""
    return in_units(toll, TOLL_UNIT)


def metre_units(metres: Column) -> Column:
    """A distance in metres, counted in decimetres."""
    return in_units(metres, METRE_UNIT)


def fee_units(rate_units: Column, metres_units: Column) -> Column:
    """Class fee ``rate x metres / 1000``, counted in 1e-8 yuan."""
    return rate_units * metres_units


def fee_double(rate: Column, metres: Column) -> Column:
    """Class fee in yuan as a double: ``rate x (metres / 1000)``."""
    return rate * (metres / F.lit(1000.0))


def over_tolerance(fee: Column, toll: Column, tolerance: Column | float) -> Column:
    """True when a fee exceeds the recorded toll by more than the tolerance; a tie is not over."""
    c = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    return fee > toll * (F.lit(1.0) + c)


def toll_total(units: Column) -> Column:
    """A sum of toll units back in yuan."""
    return units.cast("double") / F.lit(float(TOLL_UNIT))


def fee_total(units: Column) -> Column:
    """A sum of fee units back in yuan."""
    return units.cast("double") / F.lit(float(FEE_UNIT))


def rate_units_of(rate: float) -> float:
    """A per-km rate, counted in 1e-4 yuan."""
    units = rate * RATE_UNIT
    return float(round(units)) if abs(units - round(units)) <= abs(units) * _ROUNDING else units


# Whole amounts are summed in two long halves split at this bit.
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1
_LARGEST_WHOLE = float(1 << 62)


def exact_sum(units: Column | str) -> Column:
    """Aggregate sum of a unit column as a double: exact for whole numbers, plain double addition for the rest.

    A fee of a few thousand yuan is already 1e11 units, so one long sum over a
    busy month of a large network could overflow. Each whole value is split into
    ``value >> 20`` and ``value & (2^20 - 1)`` (floor division and remainder,
    negatives included); both are summed as longs, which stays exact for groups
    of up to about 8e12 rows, and the halves are recombined in decimal. The
    sums keep the fast, partial-then-final hash aggregate.
    """
    value = (F.col(units) if isinstance(units, str) else units).cast("double")
    is_whole = (F.abs(value) < _LARGEST_WHOLE) & (F.rint(value) == value)
    whole = F.when(is_whole, value.try_cast("long")).otherwise(F.when(value.isNotNull(), F.lit(0).cast("long")))
    high = F.sum(F.shiftright(whole, _LOW_BITS)).cast("decimal(38,0)")
    low = F.sum(whole.bitwiseAND(F.lit(_LOW_MASK))).cast("decimal(38,0)")
    rest = F.sum(F.when(~is_whole, value))
    return (high * F.lit(1 << _LOW_BITS).cast("decimal(38,0)") + low).cast("double") + F.coalesce(rest, F.lit(0.0))
