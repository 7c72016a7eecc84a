"""Rounding helpers, and sums and means that are deterministic regardless of partitioning.

Floating-point sums vary in their last bits with the order of addition, which is enough to change a
rounded mean and therefore a budget recommendation. To avoid this, two-decimal values are summed as
64-bit integer cents (hundredths), which is exact for totals up to 9.2e16.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from adyield.functions.columns import ColumnLike, as_column


def round_cents(value: Column) -> Column:
    """Round to two decimals in floating point: multiply by 100, round half to even, divide by 100.

    ``round`` and ``bround`` use the decimal representation of a double, so they break some ties
    differently. Adding zero normalises ``-0.0`` to ``0.0``.
    """
    return rint(value * 100) / 100 + 0.0


def or_one(divisor: ColumnLike) -> Column:
    """Replace 0 with 1 in ``divisor`` to avoid division by zero."""
    divisor = as_column(divisor)
    return when(divisor == 0, 1).otherwise(divisor)


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < inf, value)


def cents(amount: ColumnLike) -> Column:
    """Convert a two-decimal value to integer cents (hundredths)."""
    return rint(as_column(amount) * 100).cast("long")


def widen_integer(count: ColumnLike) -> Column:
    """Cast an integer to ``decimal(19,0)`` so that the product of two cannot overflow."""
    return as_column(count).cast("decimal(19,0)")


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half to even. Return null if the denominator is 0.

    The even part of the quotient is computed with integer arithmetic, so only a remainder smaller
    than two is computed in floating point.
    """
    modulus = when(denominator != 0, denominator * 2)
    even_part = call_function("div", numerator, modulus) * 2
    return even_part + rint(numerator % modulus / denominator).cast("long")


def total(count: ColumnLike) -> Column:
    """Sum a count column, returning 0 if there are no values."""
    return coalesce(F.sum(count), lit(0))


def total_cents(amount: ColumnLike) -> Column:
    """Sum a two-decimal column as integer cents, returning 0 if there are no values."""
    return total(cents(amount))


def total_money(amount: ColumnLike) -> Column:
    """Sum a two-decimal column, exact to the cent, returning 0 if there are no values."""
    return total_cents(amount) / 100


def exact_mean(column: ColumnLike) -> Column:
    """Compute the unrounded mean of a two-decimal column, or null if there are no values."""
    return try_divide(F.sum(cents(column)), F.count(column) * 100)


def mean_of_units(units: Column, decimals: int = 2) -> Column:
    """Average fixed-point integers of scale ``decimals``, rounding half to even to two decimals."""
    return divide_half_even(F.sum(units), F.count(units) * 10 ** (decimals - 2)) / 100


def rounded_mean(column: ColumnLike) -> Column:
    """Compute the mean of a two-decimal column, rounded half to even to two decimals."""
    return mean_of_units(cents(column))


def mean_of_unchecked(column: Column, decimals: int = 2) -> Column:
    """Compute :func:`rounded_mean` for an unvalidated score with ``decimals`` decimal places.

    Groups with an absolute value of a million or more are averaged in floating point, so that
    outliers cannot cause an integer overflow.
    """
    is_outlier = F.abs(column) >= 1e6
    exact = mean_of_units(
        when(~is_outlier, rint(column * 10**decimals).cast("long")), decimals
    )
    return when(bool_or(is_outlier), round_cents(avg(column))).otherwise(exact)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
