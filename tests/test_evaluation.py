"""Test metrics and costs against hand-computed values, and calibration against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import collect_by_key, fit_reference_logistic, run_sql
from tillmark.operators import costs, evaluation
from tillmark.plans.evaluation import isotonic_calibration, sigmoid_calibration
from tillmark.runtime import create_local_df


def scored(spark, labels, scores):
    return create_local_df(
        spark, zip(map(bool, labels), scores), "is_churned boolean, score double"
    )


@pytest.fixture(scope="module")
def logged(odd_data):
    """Return logged scores and churn labels, grouped by model."""
    query = """
        select distinct customer_id, model_name, score, not exists (
            from invoices i where i.customer_id = s.customer_id and invoice_type = 'SALE'
                              and invoice_ts >= '2011-06-10' and invoice_ts < '2011-12-10') as is_churned
        from churn_scores s where cutoff_date = '2011-06-09' and score is not null"""
    return run_sql(odd_data, query).to_pandas().groupby("model_name")


def test_metrics_match_hand_computed_values(spark):
    metrics = evaluation.compute_metrics(
        scored(spark, [1, 1, 0, 0], [0.9, 0.4, 0.6, 0.1]), []
    ).first()
    assert tuple(metrics) == pytest.approx(
        (1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.75, (1 + 2 / 3) / 2, 0.185)
    )


def test_undefined_ratios_are_zero_and_single_class_auc_is_null(spark):
    metrics = evaluation.compute_metrics(scored(spark, [0, 0], [0.1, 0.2]), []).first()
    assert (
        metrics.precision_score,
        metrics.recall_score,
        metrics.f1_score,
        metrics.average_precision,
    ) == (0, 0, 0, 0)
    assert metrics.roc_auc is None


def test_threshold_sweep_computes_confusion_counts_and_costs(spark):
    scores_df = scored(spark, [1, 0, 1, 0], [0.9, 0.8, 0.1, 0.2])
    actual = collect_by_key(
        costs.sweep_thresholds(scores_df, 200, [costs.Scenario("call", 5, 0.25)]),
        "threshold_pct",
    )
    assert actual[50][2:] == (1, 1, 1, 1, 10, 90)


def test_higher_contact_cost_never_lowers_optimal_threshold(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(500)
    scores_df = scored(spark, rng.random(500) < scores, scores)
    scenarios = [costs.Scenario(f"at {cost}", cost, 0.2) for cost in (1, 10, 20, 35)]
    actual = collect_by_key(
        costs.select_min_cost_thresholds(scores_df, 100, scenarios), "scenario"
    )
    thresholds = [actual[scenario.name].threshold_pct for scenario in scenarios]
    assert thresholds == sorted(thresholds) and thresholds[0] < thresholds[-1]
    assert costs.select_min_cost_thresholds(scores_df, None).count() == 0


def test_isotonic_calibration_matches_max_min_formula(
    spark, odd_data, logged, many_partitions
):
    actual = collect_by_key(
        isotonic_calibration(spark, odd_data), "model_name", "score"
    )
    for model, pdf in logged:
        counts_by_score = pdf.groupby("score").is_churned.agg(["sum", "size"])
        cum_churned, cum_total = (
            np.cumsum([0, *counts_by_score[name]]) for name in ("sum", "size")
        )
        for i, score in enumerate(counts_by_score.index, 1):
            rates = (cum_churned[i:] - cum_churned[:i, None]) / (
                cum_total[i:] - cum_total[:i, None]
            )
            assert actual.pop((model, score)).calibrated_probability == pytest.approx(
                rates.min(axis=1).max()
            )
    assert not actual


def test_sigmoid_calibration_converges_to_optimum(spark, odd_data, logged):
    actual = collect_by_key(sigmoid_calibration(spark, odd_data), "model_name")
    assert actual["flat"].slope == 0
    for model, pdf in logged:
        n_churned = pdf.is_churned.sum()
        n_retained = (~pdf.is_churned).sum()
        targets = np.where(
            pdf.is_churned, (n_churned + 1) / (n_churned + 2), 1 / (n_retained + 2)
        )
        slope, intercept = fit_reference_logistic(
            pdf.score.to_numpy(), targets, np.ones(len(pdf)), penalty=1e-7
        )
        assert (actual[model].slope, actual[model].intercept) == pytest.approx(
            (slope, intercept), abs=1e-6
        )
        calibrated = 1 / (1 + np.exp(-slope * pdf.score - intercept))
        assert actual[model].brier_calibrated == pytest.approx(
            ((calibrated - pdf.is_churned) ** 2).mean()
        )
