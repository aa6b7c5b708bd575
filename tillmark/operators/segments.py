"""Profile, name and compare customer segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    grouping,
    lit,
    map_from_entries,
    stddev_samp,
    struct,
    when,
)

from tillmark.functions.aggregates import total
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.reshape import with_group_summary, melt
from tillmark.runtime import collect_distinct_values, materialise

# Cluster IDs are arbitrary, so each name is assigned, in this order, to the remaining cluster with the
# highest (1) or lowest (-1) median of the feature.
NAMING_RULES = (
    ("Champions (loyal, high value)", "monetary_total", 1),
    ("New / Developing", "tenure_days", -1),
    ("Declining / Moderate value", "monetary_total", 1),
    ("Lost / One-time buyers", "monetary_total", 1),
)

MAX_CROSSTAB_COLUMNS = 1000


def profile_segments(
    df: DataFrame,
    segment_col: str,
    features: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Compute the size, ``metrics`` means, and feature median, mean and z-score per segment and feature.

    The z-score standardises a segment's mean across all segment means, weighting segments equally.
    """
    melted_df = melt(df.withColumns(dict(metrics)), features, [segment_col, *metrics])
    means_df = materialise(
        melted_df.groupBy(segment_col, "feature").agg(
            count("*").alias("n_customers"),
            *(avg(col(name).cast("double")).alias(name) for name in metrics),
            avg("value").alias("mean_value"),
        )
    )
    # Treat means as equal if they differ only by floating-point error from summation order.
    means_differ = expr(
        "max(mean_value) - min(mean_value) > 1e-13 * max(abs(mean_value))"
    )
    feature_stats_df = means_df.groupBy("feature").agg(
        avg("mean_value").alias("centre"),
        when(means_differ, stddev_samp("mean_value")).alias("spread"),
    )
    medians_df = exact_quantiles(melted_df, "value", 2, [segment_col, "feature"])
    return (
        with_group_summary(means_df, feature_stats_df, ["feature"])
        .join(medians_df, [segment_col, "feature"], "left")
        .selectExpr(
            segment_col,
            "feature",
            "n_customers",
            *metrics,
            "get(quantiles, 1) as median_value",
            "mean_value",
            "(mean_value - centre) / spread as z_score",
        )
    )


def name_clusters(medians: Mapping[int, Mapping[str, float]]) -> dict[int, str]:
    """Name up to four clusters from their feature medians, breaking ties by lowest cluster ID."""
    names: dict[int, str] = {}
    for name, feature, direction in NAMING_RULES[: len(medians)]:
        unnamed = [cluster for cluster in sorted(medians) if cluster not in names]
        names[
            max(unnamed, key=lambda cluster: direction * medians[cluster][feature])
        ] = name
    return names


def contingency_table(
    df: DataFrame, col_a: str, col_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_customers`` for each observed combination of two segment columns."""
    return df.groupBy(*by, col_a, col_b).agg(count("*").alias("n_customers"))


def with_empty_cells(counts_df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Fill a contingency table with zero counts for missing combinations of the observed values."""
    categories = collect_distinct_values(counts_df, col_b, MAX_CROSSTAB_COLUMNS)
    category_array = lit(categories).cast(f"array<{dict(counts_df.dtypes)[col_b]}>")
    return (
        counts_df.groupBy(col_a)
        .agg(
            map_from_entries(collect_list(struct(col_b, "n_customers"))).alias("sizes")
        )
        .withColumn(col_b, explode(category_array))
        .selectExpr(
            col_a, col_b, f"coalesce(try_element_at(sizes, {col_b}), 0) as n_customers"
        )
    )


def adjusted_rand_index(
    counts_df: DataFrame, col_a: str, col_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the adjusted Rand index from a contingency table. Identical segmentations score 1."""
    size = F.sum("n_customers").cast("decimal(18,0)")
    pairs_df = counts_df.groupingSets(
        [[*by, col_a, col_b], [*by, col_a], [*by, col_b], [*by]], *by, col_a, col_b
    ).agg(
        (2 * grouping(col_a) + grouping(col_b)).alias("level"),
        (size * (size - 1)).alias("pairs"),
    )
    pairs_ab, pairs_a, pairs_b, total_pairs = (
        total("pairs", col("level") == level).cast("double") for level in range(4)
    )
    expected = pairs_a * pairs_b / total_pairs
    is_trivial = (pairs_a == pairs_b) & ((pairs_a == 0) | (pairs_a == total_pairs))
    ari = when(is_trivial, 1.0).otherwise(
        (pairs_ab - expected) / ((pairs_a + pairs_b) / 2 - expected)
    )
    return pairs_df.groupBy(*by).agg(ari.alias("adjusted_rand"))


def agreement_table(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return the full contingency table of two segmentations, with their adjusted Rand index on every row."""
    counts_df = materialise(contingency_table(df, col_a, col_b))
    return with_group_summary(
        with_empty_cells(counts_df, col_a, col_b),
        adjusted_rand_index(counts_df, col_a, col_b),
    )
