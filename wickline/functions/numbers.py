"""Validation, parsing and rounding of floating-point numbers."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARACTERS = r"\A[-+.0-9eE]*+\z"
_DECIMAL_OR_SPECIAL = r"\A(?:[-+.0-9eE]++|NaN|Infinity)*+\z"

# Multiplier that splits a double into high and low parts whose products with 100 are exact
# (Dekker, "A floating-point technique for extending the available precision", 1971).
_SPLITTER = 2.0**27 + 1
_LARGEST_EXACT_INTEGER = 2.0**53


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN, which Spark sorts above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def has_decimal_notation(
    columns: Iterable[Column], allow_non_finite: bool = False
) -> Column:
    """Check that all string columns use decimal notation; return null if any of them is null.

    A cast to double checks the syntax but also accepts ``1f``, ``0x1p3`` and ``inf``. This
    rejects those with one regex match per row rather than one per column.
    """
    return F.concat(*columns).rlike(
        _DECIMAL_OR_SPECIAL if allow_non_finite else _DECIMAL_CHARACTERS
    )


def clip(value: Column, bound: float) -> Column:
    """Clip the value to ``[-bound, bound]``."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic, which stays exact for counts beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_to_cents(value: Column | str) -> Column:
    """Round the exact binary value to two decimals, with ties to even, as Python does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and round 2.675 to
    2.68, although the double lies below the midpoint. Here the rounding error of ``value * 100``
    is recovered exactly, and breaks the tie whenever the product lands on a midpoint.
    """
    value = F.col(value) if isinstance(value, str) else value
    scaled = value * 100.0
    split_product = value * _SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * 100.0 - scaled) + (value - high_part) * 100.0
    nearest = F.rint(scaled)
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (error != 0.0)
    cents = F.when(is_false_tie, scaled + F.signum(error) * 0.5).otherwise(nearest)
    return F.when(F.abs(scaled) < _LARGEST_EXACT_INTEGER, cents / 100.0).otherwise(
        value
    )
