"""Monitor feature and prediction drift between the training and scoring populations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillmark.models.engineering import FeatureEngineer
from tillmark.models.inputs import (
    BOOLEAN_INPUTS,
    INPUT_NAMES,
    NUMERIC_INPUTS,
    filter_train_rows,
)
from tillmark.operators import drift
from tillmark.operators.cleaning import MISSING_FLAGS, clean_features
from tillmark.operators.evaluation import histogram
from tillmark.operators.reshape import union_by_name, with_missing_features
from tillmark.plans.inputs import (
    load_labelled_partner_features,
    load_logged_scores,
    load_partner_snapshot,
)
from tillmark.plans.training import ensure_final_model
from tillmark.runtime import run_concurrently_by_name, map_concurrently, materialise
from tillmark.settings import (
    COMPARISON_CUTOFF,
    DEFAULT_DEFINITION,
    FINAL_MODEL,
    TRAINING_CUTOFF,
    ChurnDefinition,
)
from tillmark.sources.schemas import MEASURES
from tillmark.sources.tables import require_tables
from tillmark.sources.warehouse import Warehouse

CATEGORICAL_INPUTS = ("country_name", *BOOLEAN_INPUTS)
CONTINUOUS_INPUTS = tuple(name for name in NUMERIC_INPUTS if name not in BOOLEAN_INPUTS)


def _load_snapshots(
    spark: SparkSession, data_dir: str, reference: date, current: date
) -> list[DataFrame]:
    return [
        filter_train_rows(load_partner_snapshot(spark, data_dir, reference)),
        load_partner_snapshot(spark, data_dir, current),
    ]


def _load_scoring_runs(
    spark: SparkSession, data_dir: str, reference: date, current: date
) -> DataFrame:
    run_dfs = (
        load_logged_scores(spark, data_dir, cutoff) for cutoff in (reference, current)
    )
    return drift.both_sides(*run_dfs, ["model_name", "score"])


def numeric_drift_report(
    spark: SparkSession,
    data_dir: str,
    reference: date = TRAINING_CUTOFF,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Report numeric feature drift between two snapshots using PSI and the Kolmogorov-Smirnov test."""
    return drift.numeric_feature_drift(
        *_load_snapshots(spark, data_dir, reference, current), MEASURES
    )


def approx_feature_drift(
    spark: SparkSession,
    data_dir: str,
    reference: date = TRAINING_CUTOFF,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Estimate numeric feature drift with sketches, for use when sorting distinct values is too expensive."""
    return drift.approximate_feature_drift(
        *_load_snapshots(spark, data_dir, reference, current), MEASURES
    )


def categorical_drift_report(
    spark: SparkSession,
    data_dir: str,
    reference: date = TRAINING_CUTOFF,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Report drift in the country features and missing purchase gap flags between two snapshots."""
    cleaned_dfs = map(
        clean_features, _load_snapshots(spark, data_dir, reference, current)
    )
    return drift.categorical_feature_drift(
        *cleaned_dfs, ("country_name", "is_uk", *MISSING_FLAGS)
    )


def prediction_drift(
    spark: SparkSession,
    data_dir: str,
    reference: date = TRAINING_CUTOFF,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Report drift in each deployed model's scores between two runs. No labels are required."""
    return drift.numeric_drift(
        materialise(_load_scoring_runs(spark, data_dir, reference, current)),
        "score",
        ["model_name"],
    )


def saved_model_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Score the training set and a snapshot with the saved final model to detect drift before scores are logged.

    The result has one row per risk band, with the overall drift metrics repeated on each row.
    """
    model = ensure_final_model(
        spark, data_dir, Warehouse(spark, warehouse_dir), definition
    )
    snapshot_df = load_partner_snapshot(spark, data_dir, current)
    combined_df = drift.both_sides(
        filter_train_rows(load_labelled_partner_features(spark, data_dir, definition)),
        snapshot_df,
        snapshot_df.columns,
    )
    predictions_df = model.transform(combined_df).withColumn(
        "model_name", lit(FINAL_MODEL)
    )
    scores_df = materialise(
        predictions_df.selectExpr(
            "model_name", "is_reference", "churn_probability as score"
        )
    )
    overall_drift_df = drift.numeric_drift(scores_df, "score", ["model_name"]).drop(
        "n_reference", "n_current"
    )
    return drift.risk_band_distribution(scores_df, ["model_name"]).join(
        overall_drift_df, "model_name", "left"
    )


def risk_band_shift(
    spark: SparkSession,
    data_dir: str,
    reference: date = TRAINING_CUTOFF,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Compare each model's low, medium and high risk shares in two runs to show how drift affects campaign targeting."""
    return drift.risk_band_distribution(
        _load_scoring_runs(spark, data_dir, reference, current), ["model_name"]
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each scoring run's probabilities with 25 equal-width bins."""
    return histogram(load_logged_scores(spark, data_dir), ["model_name", "cutoff_date"])


def _compute_drift_report(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition, current: date
) -> tuple[DataFrame, DataFrame]:
    """Return the drift report for all model inputs and the production model's scores, along with those scores."""
    require_tables(
        spark, data_dir, "partner_features", "partner_labels", "churn_scores"
    )
    train_df = filter_train_rows(
        load_labelled_partner_features(spark, data_dir, definition)
    )
    feature_model = FeatureEngineer().fit(train_df)
    snapshot_dfs = train_df, load_partner_snapshot(spark, data_dir, current)
    input_dfs = [
        feature_model.transform(df).select(*INPUT_NAMES) for df in snapshot_dfs
    ]
    runs_df = _load_scoring_runs(spark, data_dir, definition.cutoff, current).where(
        col("model_name") == FINAL_MODEL
    )
    predictions_df = runs_df.withColumn("feature", lit("churn_probability"))
    *feature_dfs, scores_df = map_concurrently(
        spark, materialise, [*input_dfs, predictions_df]
    )

    reports = run_concurrently_by_name(
        spark,
        numeric=lambda: drift.numeric_feature_drift(*feature_dfs, CONTINUOUS_INPUTS),
        categorical=lambda: drift.categorical_feature_drift(
            *feature_dfs, CATEGORICAL_INPUTS
        ),
        prediction=lambda: with_missing_features(
            drift.numeric_drift(scores_df, "score", ["feature"]), ["churn_probability"]
        ),
    )
    return (
        union_by_name(
            report_df.withColumn("kind", lit(kind))
            for kind, report_df in reports.items()
        ),
        scores_df,
    )


def drift_status(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Summarise drift in one row for alerting: the inputs with major drift, and whether the scores also drifted."""
    return drift.drift_status(
        _compute_drift_report(spark, data_dir, definition, current)[0]
    )


def drift_monitoring_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Compare a snapshot with the training set on all model inputs and scores, and publish the drift reports.

    The snapshot uses the score thresholds fitted on the training set, because refitting them would mask the drift.
    """
    report_df, scores_df = _compute_drift_report(spark, data_dir, definition, current)
    report_df = materialise(report_df)

    def get_sorted_report(kind: str, *detail_cols: str) -> DataFrame:
        filtered_df = report_df.where(col("kind") == kind).select(
            "feature", "psi", "severity", *detail_cols
        )
        return filtered_df.orderBy(desc("psi"), "feature")

    Warehouse(spark, warehouse_dir).publish(
        numeric_drift=get_sorted_report(
            "numeric",
            "ks_statistic",
            "ks_p_value",
            "ks_drifted",
            "reference_mean",
            "current_mean",
        ),
        categorical_drift=get_sorted_report(
            "categorical", "n_categories_reference", "n_categories_current"
        ),
        risk_band_shares=drift.risk_band_distribution(scores_df, []),
        drift_status=drift.drift_status(report_df),
    )
    return report_df.select(
        "feature", "kind", "psi", "severity", "ks_statistic", "ks_drifted"
    )
