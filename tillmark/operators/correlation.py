"""Pearson correlations between features and with the churn label, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillmark.functions.aggregates import clamp, pearson
from tillmark.operators.reshape import with_group_summary, melt, with_missing_features

_SUMS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_EXTREMES = ("min_a", "min_b", "max_a", "max_b")


def target_correlations(
    labelled_df: DataFrame, columns: Sequence[str], review_threshold: float = 0.5
) -> DataFrame:
    """Compute each column's correlation with ``is_churned``, flagging strong ones as possible target leakage."""
    report_df = (
        melt(labelled_df, columns, ["is_churned"])
        .groupBy("feature")
        .agg(
            count("value").alias("n_pairs"),
            pearson(col("value"), col("is_churned")).alias("corr_with_target"),
        )
    )
    is_flagged = (F.abs("corr_with_target") >= review_threshold).eqNullSafe(True)
    return (
        with_missing_features(report_df, columns)
        .fillna({"n_pairs": 0})
        .withColumn("flagged_for_review", is_flagged)
    )


def _pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute square matrices of counts, sums, minima and maxima over the pairwise-complete rows of one batch."""
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    filled = np.where(not_null, values, 0.0)
    sums = filled.T @ weights
    squares = (filled * filled).T @ weights
    mins = np.column_stack(
        [np.fmin.reduce(values[mask], axis=0, initial=np.inf) for mask in not_null.T]
    )
    maxs = np.column_stack(
        [np.fmax.reduce(values[mask], axis=0, initial=-np.inf) for mask in not_null.T]
    )
    matrices = (
        weights.T @ weights,
        sums,
        sums.T,
        squares,
        squares.T,
        filled.T @ filled,
        mins,
        mins.T,
        maxs,
        maxs.T,
    )
    return dict(zip(_SUMS + _EXTREMES, matrices))


def pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    redundancy_threshold: float = 0.9,
) -> DataFrame:
    """Return one correlation per column pair, null if either is constant. The earlier column is ``feature_a``.

    Hundreds of ``corr`` aggregates exceed Spark's codegen limits, so each batch is pre-aggregated with matrix
    products and Spark sums the partial results. Columns are mean-centred first for numerical stability.
    """
    names, (a_indices, b_indices) = np.array(columns), np.triu_indices(len(columns), 1)

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, group_pdf in (
                batch.groupby(list(by), dropna=False) if by else [((), batch)]
            ):
                sums = _pair_sums(group_pdf[names].to_numpy(float))
                pairs = {"feature_a": names[a_indices], "feature_b": names[b_indices]}
                yield pd.DataFrame(
                    dict(zip(by, group))
                    | pairs
                    | {key: sums[key][a_indices, b_indices] for key in sums}
                )

    means_df = df.groupBy(*by).agg(
        *(expr(f"avg(double({name})) as mean_{name}") for name in columns)
    )
    centred_df = with_group_summary(df, means_df, by).selectExpr(
        *by, *(f"double({name}) - mean_{name} as {name}" for name in columns)
    )
    schema = [f"{name} {dtype}" for name, dtype in df.select(*by).dtypes]
    schema += [
        "feature_a string",
        "feature_b string",
        *(f"{name} double" for name in _SUMS + _EXTREMES),
    ]
    coefficient = expr(
        """if(varies, try_divide(sum_ab - sum_a * sum_b / n,
                                 sqrt(abs((sum_aa - sum_a * sum_a / n) * (sum_bb - sum_b * sum_b / n)))), null)"""
    )
    return (
        centred_df.mapInPandas(aggregate_batches, ", ".join(schema))
        .groupBy(*by, "feature_a", "feature_b")
        .agg(
            *(F.sum(name).alias(name) for name in _SUMS),
            expr("min(min_a) < max(max_a) and min(min_b) < max(max_b) as varies"),
        )
        .withColumn("correlation", clamp(coefficient, -1.0, 1.0))
        .selectExpr(
            *by, "feature_a", "feature_b", "bigint(n) as n_pairs", "correlation"
        )
        .withColumn(
            "is_redundant",
            (F.abs("correlation") >= redundancy_threshold).eqNullSafe(True),
        )
    )
