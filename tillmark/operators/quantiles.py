"""Distributed exact quantiles that never collect a group's values into one task.

Spark's ``percentile`` holds every distinct value of a group in one task. These operators instead compute
cumulative value counts across the cluster and keep only the values adjacent to a quantile.
Quantiles are linearly interpolated at position ``(n - 1) * q``, computed with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, transform, when

from tillmark.functions.bands import bucketise, inner_bin_edges
from tillmark.functions.exact import interpolate
from tillmark.operators.ordering import with_running_totals
from tillmark.operators.reshape import with_group_summary, melt


def cumulative_value_counts(
    frame: DataFrame,
    value: str,
    by: Sequence[str] = (),
    samples: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count each distinct non-null ``value`` per group, with running totals in ascending value order.

    ``samples`` maps names to conditions that are counted separately; by default all rows are counted as ``n``.
    """
    samples = samples or {"n": lit(True)}
    value_counts = (
        frame.where(col(value).isNotNull())
        .groupBy(*by, col(value).cast("double").alias("value"))
        .agg(*(count_if(condition).alias(name) for name, condition in samples.items()))
    )
    return with_running_totals(value_counts, by, ["value"], list(samples))


def _is_quantile_boundary(parts: int, sample: str) -> str:
    """Build a SQL predicate that selects at most two ``cumulative_value_counts`` rows per quantile.

    A value occupies positions cum - n to cum - 1. It is needed if a quantile falls on one of them or on
    the preceding position, so it is enough to test the first quantile at or after that position.
    """
    last_index = f"greatest(total_{sample} - 1, 1)"
    next_level = f"(greatest(cum_{sample} - {sample} - 1, 0) * {parts} + {last_index} - 1) div {last_index}"
    return f"{sample} > 0 and ({next_level}) * {last_index} div {parts} < cum_{sample}"


def quantile_grid(parts: int, sample: str = "n") -> Column:
    """Aggregate ``cumulative_value_counts`` rows into a sample's quantiles at 0, 1/parts, ..., 1; null if empty."""
    boundaries = f"collect_list(if({_is_quantile_boundary(parts, sample)}, struct(cum_{sample} as upto, value), null))"
    scaled_position = f"level * (max(total_{sample}) - 1)"
    neighbours = expr(f"""transform(sequence(0, {parts}), level -> struct(
            array_min(filter({boundaries}, mark -> mark.upto > {scaled_position} div {parts})).value as low,
            array_min(filter({boundaries}, mark -> mark.upto > ({scaled_position} + {parts - 1}) div {parts})).value as high,
            {scaled_position} % {parts} as steps))""")
    grid = transform(
        neighbours,
        lambda pair: interpolate(pair["low"], pair["high"], pair["steps"], parts),
    )
    return when(F.max(f"total_{sample}") > 0, grid)


def exact_quantiles(
    frame: DataFrame, value: str, parts: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values`` and the array of ``quantiles`` at 0, 1/parts, ..., 1 for each group."""
    return (
        cumulative_value_counts(frame, value, by)
        .where(_is_quantile_boundary(parts, "n"))
        .groupBy(*by)
        .agg(
            F.max("total_n").alias("n_values"), quantile_grid(parts).alias("quantiles")
        )
    )


def column_quantiles(
    frame: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Return each column's quantiles at 0, 1/parts, ..., 1. Columns with no non-null values are omitted."""
    grids = exact_quantiles(melt(frame, columns), "value", parts, ["feature"])
    return {row.feature: row.quantiles for row in grids.collect()}


def column_quantiles_per_sample(
    frame: DataFrame,
    columns: Sequence[str],
    parts: int,
    samples: Mapping[str, Column],
    id_columns: Sequence[str],
) -> dict[str, dict[str, list[float]]]:
    """Compute ``column_quantiles`` in one pass for overlapping ``samples``, given as conditions on ``id_columns``."""
    grids = (
        cumulative_value_counts(
            melt(frame, columns, id_columns), "value", ["feature"], samples
        )
        .where(
            " or ".join(f"({_is_quantile_boundary(parts, name)})" for name in samples)
        )
        .groupBy("feature")
        .agg(*(quantile_grid(parts, name).alias(name) for name in samples))
        .collect()
    )
    return {
        name: {row.feature: row[name] for row in grids if row[name] is not None}
        for name in samples
    }


def column_medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median. Columns with no non-null values are omitted."""
    return {name: grid[1] for name, grid in column_quantiles(frame, columns, 2).items()}


def with_quantile_bin(
    frame: DataFrame,
    value: str,
    n_bins: int,
    bin_column: str,
    by: Sequence[str] = (),
    merge_tied_edges: bool = True,
) -> DataFrame:
    """Add each row's 0-based, right-closed quantile bin within its group. Equal values share a bin.

    Merging tied edges produces fewer bins; keeping them leaves gaps in the numbering.
    ``frame`` is read twice, so materialise it if it is expensive to compute.
    """
    quantiles = col("quantiles")
    edges = (
        inner_bin_edges(quantiles)
        if merge_tied_edges
        else F.slice(quantiles, 2, n_bins - 1)
    )
    group_edges = exact_quantiles(frame, value, n_bins, by).select(
        *by, edges.alias("_edges")
    )
    bin_no = bucketise(col(value).cast("double"), col("_edges"), n_bins - 1)
    return (
        with_group_summary(frame, group_edges, by)
        .withColumn(bin_column, bin_no)
        .drop("_edges")
    )
