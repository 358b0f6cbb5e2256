"""Numeric column expressions for scoring that are independent of Spark's floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    datediff,
    exp,
    floor,
    greatest,
    isnan,
    lit,
    log10,
    rint,
    signum,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _decimal_exponent(value: Column) -> Column:
    return floor(log10(greatest(F.abs(value), lit(1e-299))))


def nine_digit_key(value: Column | str) -> Column:
    """Return a sort key that is monotonic in ``value`` and equal for values that match to nine significant digits.

    Mathematically equal floating-point sums can differ in their last bits between runs. Ordering by this key, then by
    an id, gives a deterministic ranking regardless of partitioning.
    """
    value = _to_column(value)
    exponent = _decimal_exponent(value)
    return signum(value) * (
        (exponent + 300.0) * 9e8 + rint(F.abs(value) * F.pow(10.0, 8.0 - exponent))
    )


def round_nine_digits(value: Column | str) -> Column:
    """Round ``value`` to nine significant digits."""
    value = _to_column(value)
    scale = F.pow(10.0, 8.0 - _decimal_exponent(value))
    return rint(value * scale) / scale


def display_score(value: Column | str) -> Column:
    """Round a score for responses: remove floating-point noise, then round half to even at four decimals."""
    return bround(round_nine_digits(value), 4)


def ranking_order(score: Column | str, *tie_breakers: Column | str) -> list[Column]:
    """Return the standard ranking order: score descending (nine significant digits), then tie-breakers ascending."""
    return [nine_digit_key(score).desc(), *map(_to_column, tie_breakers)]


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide safely, returning 0 if the denominator is zero or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), _to_column(value))


def time_decay(as_of: Column, decay_days: float) -> Column:
    """Return the decay weight of a purchase on ``t_dat``: 1 at ``as_of``, divided by e every ``decay_days``."""
    return exp(-datediff(as_of, "t_dat") / float(decay_days))
