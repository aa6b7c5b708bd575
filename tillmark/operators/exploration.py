"""Univariate churn analysis: churn rates by feature and significance tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, get, lit, sqrt, when

from tillmark.functions.aggregates import rate
from tillmark.functions.special import chi_square_tail, normal_two_sided_tail
from tillmark.operators.quantiles import (
    cumulative_value_counts,
    quantile_grid,
    with_quantile_bin,
)
from tillmark.operators.reshape import with_group_summary, melt, with_missing_features
from tillmark.runtime import materialise

SIGNIFICANCE_LEVEL = 0.01

# Rates of smaller groups are mostly noise.
MIN_GROUP_SIZE = 15


def churn_rate_by_group(labelled: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``n_customers`` and ``churn_rate`` for each group."""
    return labelled.groupBy(*group_cols).agg(
        count("*").alias("n_customers"), rate("is_churned").alias("churn_rate")
    )


def churn_rate_by_quantile(
    labelled: DataFrame, columns: Sequence[str], bins: int = 5
) -> DataFrame:
    """Compute the churn rate per ``feature`` and quantile ``bucket``. Buckets are numbered from 1."""
    binned = with_quantile_bin(
        melt(labelled, columns, ["is_churned"]), "value", bins, "bin_no", ["feature"]
    )
    return churn_rate_by_group(binned, "feature", expr("string(bin_no + 1) as bucket"))


def churn_rate_by_category(
    labelled: DataFrame, column: str, top_n: int = 8, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the churn rate for a column's ``top_n`` most frequent categories, breaking ties by ascending name."""
    rates = churn_rate_by_group(
        labelled,
        lit(column).alias("feature"),
        col(column).cast("string").alias("bucket"),
    )
    return (
        rates.where(col("n_customers") >= min_size)
        .orderBy(desc("n_customers"), "bucket")
        .limit(top_n)
    )


def churn_rate_by_expression(
    labelled: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Compute the churn rate per value of each named expression."""
    melted = melt(
        labelled.withColumns(dict(expressions)),
        list(expressions),
        ["is_churned"],
        as_type="string",
    )
    return churn_rate_by_group(melted, "feature", col("value").alias("bucket"))


def mann_whitney(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney test per column, using the normal approximation with tie and continuity corrections.

    ``u_stat`` counts the pairs in which the retained customer has the larger value. It is computed from
    running totals over distinct values, which avoids a cross join.
    """
    classes = {"retained": ~col("is_churned"), "churned": col("is_churned")}
    summary = (
        cumulative_value_counts(
            melt(labelled, columns, ["is_churned"]), "value", ["feature"], classes
        )
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in classes),
            *(
                get(quantile_grid(2, name), 1).alias(f"median_{name}")
                for name in classes
            ),
            expr("sum(retained * (cum_churned - churned / 2d)) as u_stat"),
            expr("sum(power(retained + churned, 3) - (retained + churned)) as ties"),
            count("*").alias("n_distinct"),
        )
    )
    n_pairs = expr("double(n_retained) * n_churned")
    n = expr("double(n_retained + n_churned)")
    variance = n_pairs / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    z_score = (F.abs(col("u_stat") - n_pairs / 2) - 0.5) / sqrt(variance)
    return (
        with_missing_features(summary, columns)
        .fillna({"n_retained": 0, "n_churned": 0, "u_stat": 0.0})
        .withColumn("z_score", when((n_pairs > 0) & (col("n_distinct") > 1), z_score))
        .withColumn("p_value", normal_two_sided_tail(col("z_score")))
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)
        .drop("ties", "n_distinct")
    )


def chi_square(
    labelled: DataFrame, columns: Sequence[str], min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Run a chi-square test of independence between each column and churn, pooling rare values as 'Other'.

    Yates's continuity correction is applied when there is one degree of freedom.
    """
    category_counts = materialise(
        melt(labelled, columns, ["is_churned"], as_type="string")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"), count_if("is_churned").alias("churned"))
        .groupBy(
            "feature",
            when(col("n") < min_size, "Other")
            .otherwise(col("value"))
            .alias("category"),
        )
        .agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))
    )
    marginals = category_counts.groupBy("feature").agg(
        expr("int(count(*)) as categories_tested"),
        expr("int(if(sum(churned) in (0, sum(n)), 0, count(*) - 1)) as dof"),
        expr("sum(churned) / sum(n) as overall_rate"),
    )
    # A category's churned and retained cells have the same absolute residual, so one term covers both.
    residual = expr(
        "greatest(abs(churned - n * overall_rate) - if(dof = 1, 0.5d, 0d), 0d)"
    )
    chi2_term = when(
        col("dof") > 0,
        residual * residual / expr("n * overall_rate * (1 - overall_rate)"),
    ).otherwise(0.0)
    test_stats = (
        with_group_summary(category_counts, marginals, ["feature"])
        .groupBy("feature", "categories_tested", "dof")
        .agg(F.sum(chi2_term).alias("chi2"))
    )
    return (
        with_missing_features(test_stats, columns)
        .fillna(0)
        .withColumn("p_value", chi_square_tail(col("chi2"), col("dof")))
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )
