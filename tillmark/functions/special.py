"""Special functions and tail probabilities that Spark SQL does not provide."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sequence,
    sqrt,
    when,
)


def fold_right(
    n_terms: int | Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Evaluate a nested series or continued fraction from term ``n_terms`` down to term 1."""
    return aggregate(sequence(lit(n_terms), lit(1), lit(-1)), initial, merge)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(x: Column) -> Column:
    """Compute ``ln(1 + e^x)`` without overflow."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def log_gamma(x: Column) -> Column:
    """Compute ``ln Gamma(x)`` for x > 0 to about 1e-12, using Stirling's series at ``x + 8`` and the recurrence."""
    z = x + 8.0
    inverse_square = 1.0 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    # Rising factorial x (x + 1) ... (x + 7), with factors paired from the outside in.
    outer = x * (x + 7.0)
    rising_factorial = outer * (outer + 6.0) * (outer + 10.0) * (outer + 12.0)
    return (
        (z - 0.5) * ln(z)
        - z
        + 0.5 * math.log(2 * math.pi)
        + series
        - ln(rising_factorial)
    )


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0``, by power series below 2, else by continued fraction."""
    x_squared = x * x
    gaussian = exp(-x_squared) / math.sqrt(math.pi)
    series = fold_right(40, lit(1.0), lambda acc, k: 1.0 + acc * x_squared / (k + 0.5))
    continued_fraction = fold_right(80, x, lambda acc, k: x + k / (2.0 * acc))
    return when(x < 2.0, 1.0 - 2.0 * x * gaussian * series).otherwise(
        gaussian / continued_fraction
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return when(z <= 0, 1.0).otherwise(erfc(z / math.sqrt(2)))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability as a finite sum for integer ``dof``, or 1 if ``dof`` is 0."""
    x = statistic / 2.0

    def add_term(acc: Column, k: Column) -> Column:
        power = dof / 2.0 - k
        return acc + exp(power * ln(x) - x - log_gamma(power + 1.0))

    even_part = when(
        dof >= 2, fold_right(floor(dof / 2), lit(0.0), add_term)
    ).otherwise(0.0)
    odd_part = when(dof % 2 == 1, erfc(sqrt(x))).otherwise(0.0)
    return when((dof == 0) | (statistic <= 0), 1.0).when(
        statistic > 0, least(even_part + odd_part, lit(1.0))
    )


def kolmogorov_tail(x: Column) -> Column:
    """Return the asymptotic Kolmogorov upper-tail probability, using the series that converges faster at ``x``."""
    x_squared = x * x
    cdf_sum = fold_right(
        6,
        lit(0.0),
        lambda acc, k: acc + exp(-((2 * k - 1) ** 2) * (math.pi**2 / 8) / x_squared),
    )
    tail_sum = fold_right(
        6, lit(0.0), lambda acc, k: exp(-2.0 * k * k * x_squared) - acc
    )
    return (
        when(x < 0.1, 1.0)
        .when(x < 1.0, 1.0 - math.sqrt(2 * math.pi) / x * cdf_sum)
        .otherwise(2.0 * tail_sum)
    )
