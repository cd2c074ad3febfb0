"""Numeric helpers. Throughout the library, missing values are represented as null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences beyond this decimal place are floating-point noise.
DECIMALS = 9
NEGLIGIBLE = 10.0**-DECIMALS

_DECIMAL_TEXT = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for any other input."""
    return F.when(text.rlike(_DECIMAL_TEXT), finite_or_null(text.try_cast("double")))


def round_off_noise(value: Column, decimals: int = DECIMALS) -> Column:
    """Round off floating-point summation error before a comparison.

    Uses floating-point arithmetic because Spark's ``round`` allocates a decimal per value. Values
    too large to represent at this precision are returned unchanged.
    """
    scale = 10.0**decimals
    return F.when(
        F.abs(value) < 2.0**53 / scale, F.rint(value * scale) / scale
    ).otherwise(value)


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values, such as the floating-point result of sin(pi), with exactly zero."""
    return F.when(F.abs(value) < NEGLIGIBLE, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def argmax_with_tolerance(values: Column, tolerance: float) -> Column:
    """Return the zero-based index of the first array element within ``tolerance`` of the maximum."""
    is_near_max = F.transform(
        values, lambda value: value >= F.array_max(values) - tolerance
    )
    return (F.array_position(is_near_max, True) - 1).cast("int")


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping, returning null if absent. Values may be literals or columns."""
    result = F.when(F.lit(False), None)
    for candidate, value in mapping.items():
        result = result.when(key == candidate, value)
    return result
