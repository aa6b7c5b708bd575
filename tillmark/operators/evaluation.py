"""Evaluation metrics for predicted churn probabilities.

Functions take rows with ``score`` and ``is_churned`` and evaluate each ``by`` group independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    struct,
    try_divide,
)

from tillmark.functions.aggregates import rate, total
from tillmark.functions.exact import grid_index, ratio_or_zero
from tillmark.operators.ordering import with_running_totals
from tillmark.operators.quantiles import with_quantile_bin
from tillmark.operators.reshape import aggregate_to_rows

DEFAULT_THRESHOLD = 0.5


def score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``churned`` and ``retained`` customers at each distinct score."""
    return scored.groupBy(*by, "score").agg(
        count_if("is_churned").alias("churned"),
        count_if(~col("is_churned")).alias("retained"),
    )


def _cumulative_score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        score_counts(scored, by), by, [desc("score")], ["churned", "retained"]
    )


def brier_score(probability: Column) -> Column:
    """Aggregate ``score_counts`` into the mean squared error of a probability."""
    squared_errors = (
        col("churned") * (1 - probability) ** 2 + col("retained") * probability**2
    )
    return F.sum(squared_errors) / expr("sum(churned + retained)")


def compute_metrics(
    scored: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and derived metrics at a threshold, plus ROC-AUC, average precision and Brier score.

    Tied scores count as half in the AUC. Average precision is a step-wise sum over recall, without the
    interpolation that inflates MLlib's area under the precision-recall curve.
    """
    is_flagged = col("score") >= threshold
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    concordant_pairs = expr("sum(retained * (cum_churned - churned / 2d))")
    weighted_precision_sum = expr(
        "sum(churned * (cum_churned / (cum_churned + cum_retained)))"
    )
    return (
        _cumulative_score_counts(scored, by)
        .groupBy(*by)
        .agg(
            total("churned", is_flagged).alias("tp"),
            total("retained", is_flagged).alias("fp"),
            total("churned", ~is_flagged).alias("fn"),
            total("retained", ~is_flagged).alias("tn"),
            try_divide(
                concordant_pairs, expr("double(sum(churned)) * sum(retained)")
            ).alias("roc_auc"),
            ratio_or_zero(weighted_precision_sum, F.sum("churned")).alias(
                "average_precision"
            ),
            brier_score(col("score")).alias("brier_score"),
        )
        .select(
            *by,
            tp,
            fp,
            fn,
            tn,
            ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
            *_precision_recall_f1(),
            "roc_auc",
            "average_precision",
            "brier_score",
        )
    )


def _precision_recall_f1() -> list[Column]:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return [
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    ]


def confusion_matrix(
    scored: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all four confusion matrix cells as counts and as percentages of the true class."""
    rows = []
    for actual in (False, True):
        in_class = col("is_churned") == actual
        for predicted in (False, True):
            cell_count = count_if(in_class & ((col("score") >= threshold) == predicted))
            rows.append(
                {
                    "is_churned": lit(actual),
                    "predicted_churn": lit(predicted),
                    "n_customers": cell_count,
                    "pct_of_class": try_divide(100.0 * cell_count, count_if(in_class)),
                }
            )
    return aggregate_to_rows(scored, rows, by)


def compute_roc_pr_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _cumulative_score_counts(scored, by).selectExpr(
        *by,
        "score as threshold",
        "cum_churned as tp",
        "cum_retained as fp",
        "try_divide(cum_churned, total_churned) as true_positive_rate",
        "try_divide(cum_retained, total_retained) as false_positive_rate",
        "cum_churned / (cum_churned + cum_retained) as precision_score",
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean score and observed churn rate per quantile bin. The two agree for well-calibrated scores."""
    return (
        with_quantile_bin(scored, "score", bins, "bin_no", by, merge_tied_edges=False)
        .groupBy(*by, "bin_no")
        .agg(
            count("*").alias("n_customers"),
            avg("score").alias("mean_score"),
            rate("is_churned").alias("churn_rate"),
        )
    )


def confusion_by_threshold(
    scored: DataFrame, by: Sequence[str], percents: Iterable[int]
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` at each ``threshold_pct``.

    Scores are floored to whole percents and aggregated once, so each threshold only reads a
    histogram of at most 101 bins.
    """
    score_histogram = (
        score_counts(scored.withColumn("score", grid_index(col("score"), 100)), by)
        .groupBy(*by)
        .agg(expr("collect_list(struct(score as percent, churned, retained)) as steps"))
    )
    cells = {
        "tp": (">=", "churned"),
        "fp": (">=", "retained"),
        "fn": ("<", "churned"),
        "tn": ("<", "retained"),
    }
    return score_histogram.withColumn(
        "threshold_pct", expr(f"explode(array({', '.join(map(str, percents))}))")
    ).selectExpr(
        *by,
        "threshold_pct",
        *(
            f"aggregate(steps, 0L, (n, step) -> n + if(step.percent {op} threshold_pct, step.{outcome}, 0)) as {name}"
            for name, (op, outcome) in cells.items()
        ),
    )


def threshold_performance(
    scored: DataFrame, by: Sequence[str], percents: Iterable[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the count and share of flagged customers, precision, recall and F1 at each threshold."""
    return confusion_by_threshold(scored, by, percents).select(
        *by,
        "threshold_pct",
        expr("tp + fp as n_flagged"),
        ratio_or_zero(expr("tp + fp"), expr("tp + fp + fn + tn")).alias(
            "flagged_share"
        ),
        *_precision_recall_f1(),
    )


def histogram(scores: DataFrame, by: Sequence[str], bins: int = 25) -> DataFrame:
    """Compute ``score`` counts and densities in equal-width bins over [0, 1], including empty bins. Needs no labels."""
    return (
        scores.groupBy(
            *by, least(grid_index(col("score"), bins), lit(bins - 1)).alias("bin_no")
        )
        .count()
        .groupBy(*by)
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, count))) as sizes"),
            F.sum("count").alias("n"),
        )
        .withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
        .withColumn("n_customers", expr("coalesce(try_element_at(sizes, bin_no), 0)"))
        .withColumns(
            {
                "lower_edge": col("bin_no") / bins,
                "density": bins * col("n_customers") / col("n"),
            }
        )
        .select(*by, "bin_no", "lower_edge", "n_customers", "density")
    )


def select_representative_customers(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the customers with the highest, lowest and most borderline ``score``, breaking ties by lowest id."""
    score = col("score")
    sort_keys = {
        "highest": -score,
        "lowest": score,
        "borderline": F.abs(score - DEFAULT_THRESHOLD),
    }
    rows = [
        {
            "case_name": lit(name),
            "best": F.min(struct(sort_key.alias("distance"), "customer_id", "score")),
        }
        for name, sort_key in sort_keys.items()
    ]
    cases = aggregate_to_rows(scores, rows, by).where("best is not null")
    return cases.select(*by, "case_name", "best.customer_id", "best.score")
