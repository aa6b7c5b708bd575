"""Exact arithmetic whose results do not depend on floating-point rounding or row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    floor,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"


def decimal_literal(value: float) -> Column:
    """Convert a constant such as 30.44 to a decimal literal with exactly the digits written."""
    return lit(Decimal(str(value)))


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide as decimals and round to ``scale`` places, ties away from zero by default. A zero divisor gives null.

    The operands are cast to a lower precision first because Spark keeps only six decimal places when dividing
    high-precision sums, which would cause double-rounding errors for results just below a tie.
    """
    quotient = try_divide(
        numerator.cast("decimal(22,4)"), denominator.cast("decimal(18,2)")
    )
    return (bround if half_even else F.round)(quotient, scale).cast(
        f"decimal(18,{scale})"
    )


def rounded_sample_std(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the sample standard deviation of integers, rounded half up to two places, or null if ``count`` < 2.

    Rounding is based on ``floor(200 * std)``, which can be computed as an integer square root.
    """
    variance_numerator = (count * sum_of_squares - total * total).cast("decimal(24,0)")
    scaled_variance = call_function(
        "div", variance_numerator * 200**2, count * (count - 1)
    )
    hundredths = floor((floor(sqrt(scaled_variance)) + 1) / 2)
    return when(count > 1, hundredths * decimal_literal(0.01)).cast(MONEY)


def interpolate(low: Column, high: Column, step: Column, n_steps: int) -> Column:
    """Interpolate linearly from ``low`` to ``high`` at the fraction ``step / n_steps``, returning a double.

    Values that fit ``decimal(22,6)``, such as monetary amounts, use decimal arithmetic. A quantile or outlier
    threshold that is mathematically equal to an observed value therefore also compares equal to it.
    """
    low_decimal = low.try_cast("decimal(22,6)")
    high_decimal = high.try_cast("decimal(22,6)")
    fits_decimal = (low_decimal.cast("double") == low) & (
        high_decimal.cast("double") == high
    )
    delta = (
        (high_decimal - low_decimal)
        * step.cast("decimal(4,0)")
        / decimal_literal(n_steps)
    )
    return when(fits_decimal, (low_decimal + delta).cast("double")).otherwise(
        low + (high - low) * (step / n_steps)
    )


def grid_index(fraction: Column, n_steps: int) -> Column:
    """Return the largest integer ``k`` such that ``fraction >= k / n_steps`` in double precision.

    Flooring the product is not enough: 0.29 * 100 is 28.999999999999996.
    """
    nearest = rint(fraction * n_steps)
    return (nearest - (nearest / n_steps > fraction).cast("int")).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
