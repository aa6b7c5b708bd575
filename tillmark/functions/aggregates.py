"""Aggregate expressions with consistent edge-case handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def total(amount: str | Column, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally over rows matching ``where``. Return 0 instead of null if there are no values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def rate(flag: str | Column) -> Column:
    """Return the fraction of rows where ``flag`` is true, ignoring nulls."""
    return avg((col(flag) if isinstance(flag, str) else flag).cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant across those pairs.

    For a constant column, Spark's ``corr`` fails in ANSI mode or returns floating-point noise.
    """
    x, y = when(y.isNotNull(), x.cast("double")), when(x.isNotNull(), y.cast("double"))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance,
        clamp(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), -1.0, 1.0),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))
