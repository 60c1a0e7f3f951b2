"""Numeric expressions that handle nulls, NaN and extreme values."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double at or above this magnitude is an integer.
_DOUBLE_INTEGER_THRESHOLD = float(2**52)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_finite(value: Column) -> Column:
    """Check that a value is finite. A range filter excludes NaN, which Spark sorts highest, and pushes down to Parquet."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def floor_double(value: Column) -> Column:
    """Return the floor of ``value`` as a double to avoid bigint overflow."""
    return F.when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def decimal_units(value: Column, decimals: int) -> Column:
    """Scale ``value`` by ``10**decimals`` and round half up to a whole number."""
    return floor_double(value * float(10**decimals) + 0.5)


def round_half_up(value: Column, decimals: int) -> Column:
    return decimal_units(value, decimals) / float(10**decimals)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two integers rounded to ``decimals`` places, or null for a zero denominator.

    The rounding offset is added before dividing, so ties such as 1.005 round up despite being inexact as doubles.
    """
    scale = float(10**decimals)
    return (
        floor_double(
            F.try_divide(numerator * (2 * scale) + denominator, denominator * 2.0)
        )
        / scale
    )


def bin_index(value: Column, width: Column) -> Column:
    """Return the zero-based histogram bin index of ``value``, or null if ``width`` is zero."""
    return F.floor(F.try_divide(value, width))


def quantile_bucket(value: Column, boundaries: Iterable[Column]) -> Column:
    """Count the boundaries strictly below ``value``, so a value on a boundary falls in the lower bucket."""
    return sum(((boundary < value).cast("int") for boundary in boundaries), F.lit(0))


def uniform_hash(seed: int, *key_cols: Column | str) -> Column:
    """Hash ``seed`` and ``key_cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
