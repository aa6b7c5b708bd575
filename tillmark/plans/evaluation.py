"""Evaluation plans that compare the deployed models' logged scores with observed churn outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.models import calibrators
from tillmark.models.inputs import filter_train_rows
from tillmark.operators import costs, evaluation
from tillmark.operators.costs import SCENARIOS, Scenario
from tillmark.operators.labels import with_churn_label
from tillmark.plans.inputs import load_logged_scores, load_partner_snapshot
from tillmark.runtime import materialise
from tillmark.settings import DEFAULT_DEFINITION, FINAL_MODEL, ChurnDefinition
from tillmark.sources.tables import read_table

PER_MODEL = ["model_name"]


def _scores_with_outcomes(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition
) -> DataFrame:
    scores = load_logged_scores(spark, data_dir, definition.cutoff).drop("cutoff_date")
    return with_churn_label(
        scores, read_table(spark, data_dir, "invoices"), [definition]
    ).drop("customer_id")


def classification_metrics(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute each model's classification metrics at a 0.5 threshold, plus ranking and calibration metrics."""
    return evaluation.compute_metrics(
        _scores_with_outcomes(spark, data_dir, definition), PER_MODEL
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    threshold: float = evaluation.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion matrix at the given threshold."""
    return evaluation.confusion_matrix(
        _scores_with_outcomes(spark, data_dir, definition), PER_MODEL, threshold
    )


def roc_pr_curves(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, using every distinct score as a threshold."""
    return evaluation.compute_roc_pr_curves(
        _scores_with_outcomes(spark, data_dir, definition), PER_MODEL
    )


def reliability_curve(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compare each model's mean score with the observed churn rate in ten equal-frequency bins."""
    return evaluation.calibration_curve(
        materialise(_scores_with_outcomes(spark, data_dir, definition)), PER_MODEL
    )


def threshold_table(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute precision, recall and the share of customers flagged at thresholds from 5% to 95%."""
    return evaluation.threshold_performance(
        _scores_with_outcomes(spark, data_dir, definition), PER_MODEL
    )


def _cost_inputs(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition
) -> tuple[DataFrame, float | None]:
    scored = _scores_with_outcomes(spark, data_dir, definition).where(
        col("model_name") == FINAL_MODEL
    )
    return scored, costs.median_customer_value(
        filter_train_rows(load_partner_snapshot(spark, data_dir, definition.cutoff))
    )


def cost_sweep(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Compute the campaign cost for each contact threshold and offer scenario from the production model's scores."""
    return costs.sweep_thresholds(*_cost_inputs(spark, data_dir, definition), scenarios)


def optimal_thresholds(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Select the lowest-cost contact threshold for each offer scenario."""
    return costs.select_min_cost_thresholds(
        *_cost_inputs(spark, data_dir, definition), scenarios
    )


def _score_counts(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition
) -> DataFrame:
    return materialise(
        evaluation.score_counts(
            _scores_with_outcomes(spark, data_dir, definition), PER_MODEL
        )
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Calibrate each model's scores to observed churn rates with isotonic regression."""
    return calibrators.isotonic_report(
        _score_counts(spark, data_dir, definition), "model_name"
    )


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Apply sigmoid calibration to each model's scores and report the effect on its Brier score."""
    return calibrators.sigmoid_report(
        _score_counts(spark, data_dir, definition), "model_name"
    )


def representative_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three customers to explain from each scoring run: highest risk, lowest risk and closest to 0.5."""
    scores = read_table(spark, data_dir, "churn_scores").where("score is not null")
    return evaluation.select_representative_customers(
        scores, ["model_name", "cutoff_date"]
    )
