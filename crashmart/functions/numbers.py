"""Strict number parsing and exact arithmetic on ratios of counts, with no floating-point intermediates.

Counts can reach 10^12 and their products 10^24, so the arithmetic uses 38-digit decimals.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    lit,
    nullif,
    substring_index,
    when,
)

_WIDE_DECIMAL_TYPE = "decimal(38,0)"
_DIGIT_GROUP_BASE = 10**12
_NUM_DIGIT_GROUPS = 5


def parse_integer(text: Column, pattern: str, data_type: str) -> Column:
    """Parse the integer part of text that fully matches ``pattern``. Return null on mismatch or overflow."""
    return when(
        text.rlike(rf"\A(?:{pattern})\z"),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def multiply_counts(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow."""
    return left.cast(_WIDE_DECIMAL_TYPE) * right


def fraction_at_least(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Check whether a ratio of counts is at least ``threshold``, treated as an exact decimal: 3/5 >= 0.6."""
    exact_threshold = Fraction(str(threshold))
    return (
        numerator.cast(_WIDE_DECIMAL_TYPE) * exact_threshold.denominator
        >= denominator.cast(_WIDE_DECIMAL_TYPE) * exact_threshold.numerator
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key from the fraction's first 60 decimal places, computed by long division.

    This distinguishes any two fractions in [0, 1] whose denominators are below 10^26.
    """
    remainder = numerator.cast(_WIDE_DECIMAL_TYPE)
    divisor = denominator.cast(_WIDE_DECIMAL_TYPE)
    digit_groups = []
    for _ in range(_NUM_DIGIT_GROUPS):
        shifted = remainder * _DIGIT_GROUP_BASE
        digit_groups.append(call_function("div", shifted, divisor))
        remainder = shifted % divisor
    return array(*digit_groups)


def rate_per(count: Column, base: Column, multiplier: int) -> Column:
    """Compute ``count`` per ``multiplier`` units of ``base``, rounded half away from zero to two decimal places.

    The rate is null where the base is null or 0.
    """
    return F.round(
        _truncated_divide(
            count.cast(_WIDE_DECIMAL_TYPE) * multiplier, nullif(base, lit(0)), 3
        ),
        2,
    ).cast("decimal(24,2)")


def round_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round a positive fraction to ``scale`` decimal places and return a double. Only exact ties round to even."""
    is_inexact = (
        numerator.cast(_WIDE_DECIMAL_TYPE) * 10 ** (scale + 1)
    ) % denominator != 0
    sticky_digit = when(is_inexact, Decimal(1).scaleb(-scale - 2)).otherwise(0)
    return bround(
        _truncated_divide(numerator, denominator, scale + 1) + sticky_digit, scale
    ).cast("double")


def _truncated_divide(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the quotient truncated to ``scale`` decimal places. Plain decimal division would round it instead."""
    scaled_numerator = numerator.cast(_WIDE_DECIMAL_TYPE) * 10**scale
    scaled_quotient = (
        (scaled_numerator - scaled_numerator % denominator) / denominator
    ).cast("decimal(26,0)")
    return scaled_quotient * Decimal(1).scaleb(-scale)
