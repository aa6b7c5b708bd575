"""Out-of-time validation of the churn model on the store's transaction history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillmark.functions.aggregates import rate
from tillmark.models.calibrated import fit_isotonic_model
from tillmark.models.inputs import N_FOLDS, TrainingData
from tillmark.operators.evaluation import compute_metrics
from tillmark.operators.reshape import with_group_summary, union_by_name
from tillmark.plans.snapshots import monthly_snapshot_backfill
from tillmark.runtime import create_local_df, map_concurrently, materialise
from tillmark.settings import (
    COMPARISON_CUTOFF,
    DEFAULT_DEFINITION,
    TRAINING_CUTOFF,
    ChurnDefinition,
)
from tillmark.sources.warehouse import Warehouse

BACKTEST_CUTOFFS = (date(2010, 12, 9), COMPARISON_CUTOFF, TRAINING_CUTOFF)

_PREDICTIONS = (
    "cutoff_date date, customer_id bigint, train_cutoff date, n_train bigint, recency_days int, "
    "is_churned boolean, churn_probability double"
)


def _predictions(
    snapshots_df: DataFrame, cutoff: date, train_cutoff: date
) -> DataFrame:
    """Score a snapshot with a model trained on an earlier one. Return no rows unless each fold can have both classes."""
    train_df, test_df = (
        snapshots_df.where(col("cutoff_date") == day) for day in (train_cutoff, cutoff)
    )
    if (
        min(
            train_df.selectExpr(
                "count_if(is_churned)", "count_if(not is_churned)"
            ).first()
        )
        < N_FOLDS
    ):
        return create_local_df(snapshots_df.sparkSession, [], _PREDICTIONS)
    training_data = TrainingData.prepare(train_df.withColumn("is_holdout", lit(False)))
    scored_df = training_data.end_to_end(fit_isotonic_model(training_data)).transform(
        test_df
    )
    return materialise(
        scored_df.select(
            "cutoff_date",
            "customer_id",
            lit(train_cutoff).alias("train_cutoff"),
            lit(training_data.n_train).cast("bigint").alias("n_train"),
            col("recency_days").cast("int"),
            "is_churned",
            "churn_probability",
        )
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Train a model on the data available at each cutoff and evaluate it on the following horizon.

    A random holdout covers the same season as the training set, so its metrics are optimistic. Here each model is
    trained on the snapshot one horizon before its cutoff, the latest with complete labels. ``definition`` provides
    the horizon and the lookback.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    train_cutoffs = {
        cutoff: cutoff - timedelta(days=definition.horizon_days) for cutoff in cutoffs
    }
    snapshot_dates = sorted({*train_cutoffs, *train_cutoffs.values()})
    snapshots_df = monthly_snapshot_backfill(
        spark, data_dir, warehouse.folder.location, definition, snapshot_dates
    )
    predictions_df = union_by_name(
        map_concurrently(
            spark, lambda pair: _predictions(snapshots_df, *pair), train_cutoffs.items()
        )
    )

    by = ["cutoff_date", "train_cutoff", "n_train"]
    calibration_df = predictions_df.groupBy(by).agg(
        avg("churn_probability").alias("mean_probability"),
        rate("is_churned").alias("observed_churn_rate"),
    )
    metrics_df = compute_metrics(
        predictions_df.withColumnRenamed("churn_probability", "score"), by
    )
    report_df = warehouse.publish(
        backtest_metrics=metrics_df.join(calibration_df, by)
    ).read("backtest_metrics")
    return with_group_summary(
        predictions_df,
        report_df.select("cutoff_date", "roc_auc", "average_precision", "brier_score"),
        by[:1],
    )
