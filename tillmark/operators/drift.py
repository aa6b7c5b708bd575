"""Drift between a reference population and a current one: stability indices and Kolmogorov-Smirnov tests.

The two sides travel in one frame, told apart by ``is_reference``, and all features or models are
measured in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    greatest,
    lit,
    ln,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from tillmark.functions.bands import (
    RISK_BANDS,
    drift_severity,
    bucketise,
    inner_bin_edges,
    risk_band,
)
from tillmark.functions.special import kolmogorov_tail
from tillmark.operators.quantiles import cumulative_value_counts, quantile_grid
from tillmark.operators.reshape import (
    aggregate_to_rows,
    with_group_summary,
    null_safe_left_join,
    melt,
    with_missing_features,
)
from tillmark.runtime import materialise

PSI_BINS = 10
DRIFT_SIGNIFICANCE = 0.05

# An empty bin counts as this share, which keeps the index finite.
MIN_SHARE = 0.0001

# The approximate screen describes each side by this many quantiles.
SKETCH_STEPS = 500


def both_sides(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The given columns of both populations, with ``is_reference``."""
    return reference.selectExpr(*columns, "true as is_reference").union(
        current.selectExpr(*columns, "false")
    )


def _sample_conditions() -> dict[str, Column]:
    return {"in_reference": col("is_reference"), "in_current": ~col("is_reference")}


def psi_term(reference_share: Column, current_share: Column) -> Column:
    """One bin's contribution to the population stability index; null if either share is."""
    before = greatest(reference_share, lit(MIN_SHARE))
    now = greatest(current_share, lit(MIN_SHARE))
    return when(
        (reference_share + current_share).isNotNull(), (now - before) * ln(now / before)
    )


def _with_psi(
    counted: DataFrame, summary: DataFrame, by: Sequence[str], bin_of_row: Column
) -> DataFrame:
    """Add ``psi`` and ``severity`` to a per-group summary that has ``n_reference`` and ``n_current``."""
    carried = [first(name).alias(name) for name in ("n_reference", "n_current")]
    term = psi_term(
        try_divide("in_reference", "n_reference"), try_divide("in_current", "n_current")
    )
    indices = (
        with_group_summary(counted, summary, by)
        .groupBy(*by, bin_of_row)
        .agg(*(F.sum(name).alias(name) for name in _sample_conditions()), *carried)
        .groupBy(*by)
        .agg(F.sum(term).alias("psi"))
    )
    return null_safe_left_join(summary, indices, by).withColumn(
        "severity", drift_severity(col("psi"))
    )


def _with_sample_indicators(sided: DataFrame) -> DataFrame:
    return sided.withColumns(
        {name: belongs.cast("int") for name, belongs in _sample_conditions().items()}
    )


def numeric_drift(sided: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group with values on both sides: the index over the reference's deciles, the exact KS test and means."""
    present = sided.where(col(value).isNotNull())
    gap = F.abs(
        try_divide("cum_in_reference", "total_in_reference")
        - try_divide("cum_in_current", "total_in_current")
    )
    summary = materialise(
        cumulative_value_counts(present, value, by, _sample_conditions())
        .groupBy(*by)
        .agg(
            F.sum("in_reference").alias("n_reference"),
            F.sum("in_current").alias("n_current"),
            inner_bin_edges(quantile_grid(PSI_BINS, "in_reference")).alias("edges"),
            F.max(gap).alias("ks_statistic"),
            expr(
                "try_divide(sum(value * in_reference), sum(in_reference)) as reference_mean"
            ),
            expr(
                "try_divide(sum(value * in_current), sum(in_current)) as current_mean"
            ),
        )
        .where("n_reference > 0 and n_current > 0")
    )
    bin_no = bucketise(col(value), col("edges"), PSI_BINS - 1)
    effective_size = expr("double(n_reference) * n_current / (n_reference + n_current)")
    return (
        _with_psi(_with_sample_indicators(present), summary, by, bin_no)
        .withColumn(
            "ks_p_value", kolmogorov_tail(col("ks_statistic") * sqrt(effective_size))
        )
        .select(
            *by,
            "n_reference",
            "n_current",
            "psi",
            "severity",
            "ks_statistic",
            "ks_p_value",
            (col("ks_p_value") < DRIFT_SIGNIFICANCE).alias("ks_drifted"),
            "reference_mean",
            "current_mean",
        )
    )


def numeric_feature_drift(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """``numeric_drift`` for each column. A column without values on one side has null results."""
    cells = melt(both_sides(reference, current, columns), columns, ["is_reference"])
    return with_missing_features(
        numeric_drift(cells, "value", ["feature"]), columns
    ).drop("n_reference", "n_current")


def categorical_feature_drift(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The index over every category that either side has, so one that appears or vanishes weighs heavily."""
    counted = materialise(
        melt(
            both_sides(reference, current, columns),
            columns,
            ["is_reference"],
            as_type="string",
        )
        .where("value is not null")
        .groupBy("feature", "value")
        .agg(
            *(
                count_if(belongs).alias(name)
                for name, belongs in _sample_conditions().items()
            )
        )
    )
    sizes = ["n_categories_reference", "n_categories_current"]
    summary = counted.groupBy("feature").agg(
        F.sum("in_reference").alias("n_reference"),
        F.sum("in_current").alias("n_current"),
        *(
            count_if(col(side) > 0).alias(name)
            for side, name in zip(_sample_conditions(), sizes)
        ),
    )
    report = _with_psi(counted, summary, ["feature"], col("value")).select(
        "feature", "psi", "severity", *sizes
    )
    return with_missing_features(report, columns).fillna(0, sizes)


def approximate_feature_drift(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """A drift screen from two scans and no sort: sketches give the bins and the KS gap, counting gives the index.

    Each side's distribution function is known to one step of its sketch, which bounds the KS error.
    """
    cells = melt(
        both_sides(reference, current, columns), columns, ["is_reference"]
    ).where("value is not null")
    levels = ", ".join(f"{step / SKETCH_STEPS}d" for step in range(1, SKETCH_STEPS + 1))
    ascending = Window.partitionBy("feature").orderBy("value")
    marks = (
        cells.groupBy("feature", "is_reference")
        .agg(
            count("*").alias("n"),
            expr(f"percentile_approx(value, array({levels}), 2000) as sketch"),
        )
        .select(
            "feature", "is_reference", "n", posexplode("sketch").alias("at", "value")
        )
        .withColumn("lead", F.sum(expr("if(is_reference, 1, -1)")).over(ascending))
    )
    step = col("at") + 1
    is_decile = (
        col("is_reference")
        & (step % (SKETCH_STEPS // PSI_BINS) == 0)
        & (step < SKETCH_STEPS)
    )
    has_both = F.min("is_reference") < F.max("is_reference")
    summary = materialise(
        marks.groupBy("feature").agg(
            expr("max(if(is_reference, n, 0)) as n_reference"),
            expr("max(if(is_reference, 0, n)) as n_current"),
            when(
                has_both, sort_array(collect_list(when(is_decile, col("value"))))
            ).alias("decile_edges"),
            when(has_both, F.max(F.abs("lead")) / SKETCH_STEPS).alias("ks_estimate"),
        )
    )
    bin_no = bucketise(col("value"), col("decile_edges"), PSI_BINS - 1)
    report = _with_psi(_with_sample_indicators(cells), summary, ["feature"], bin_no)
    return with_missing_features(
        report.select(
            "feature", "n_reference", "n_current", "decile_edges", "psi", "ks_estimate"
        ),
        columns,
    ).fillna(0, ["n_reference", "n_current"])


def risk_band_distribution(sided: DataFrame, by: Sequence[str]) -> DataFrame:
    """The size and percentage of every risk band of ``score`` on both sides, empty bands included."""
    rows = []
    for band in RISK_BANDS:
        before, now = (
            count_if(side & (risk_band(col("score")) == band))
            for side in _sample_conditions().values()
        )
        all_before, all_now = (count_if(side) for side in _sample_conditions().values())
        rows.append(
            {
                "risk_band": lit(band),
                "n_reference": before,
                "n_current": now,
                "reference_pct": try_divide(100.0 * before, all_before),
                "current_pct": try_divide(100.0 * now, all_now),
            }
        )
    return aggregate_to_rows(sided, rows, by)


def drift_status(report: DataFrame) -> DataFrame:
    """One row to alert on: the inputs that drifted and whether the predictions followed."""
    is_input = col("kind") != "prediction"
    is_prediction = col("kind") == "prediction"
    is_major = is_input & (col("severity") == "major")
    return report.agg(
        count_if(is_major).alias("n_major"),
        count_if(is_input & (col("severity") == "moderate")).alias("n_moderate"),
        sort_array(collect_list(when(is_major, col("feature")))).alias(
            "major_features"
        ),
        F.max(when(is_prediction, col("psi"))).alias("prediction_psi"),
        F.max(when(is_prediction, col("ks_drifted"))).alias("prediction_drifted"),
    )
