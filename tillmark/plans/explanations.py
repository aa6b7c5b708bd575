"""Churn model explanations, precomputed in batch so that lookups never need to run a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from tillmark.functions.special import sigmoid
from tillmark.models import explain
from tillmark.models.boosting import fit_boosted
from tillmark.models.linear import fit_logistic
from tillmark.operators.evaluation import select_representative_customers
from tillmark.operators.labels import training_table
from tillmark.operators.reshape import with_group_summary
from tillmark.plans.training import ensure_final_model, training_data, tuned_settings
from tillmark.runtime import materialise, spread
from tillmark.settings import DEFAULT_DEFINITION, ChurnDefinition
from tillmark.sources.tables import read_tables
from tillmark.sources.warehouse import Warehouse


def explainability_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Compute the tuned model's feature attributions on the holdout set and rank features by global importance."""
    warehouse = Warehouse(spark, warehouse_dir)
    data = training_data(spark, data_dir, definition)
    model = fit_boosted(data, tuned_settings(warehouse))
    attributed = materialise(explain.with_attributions(data.holdout, model))
    attributed = attributed.withColumn("churn_probability", sigmoid(col("log_odds")))

    attributions = explain.explode_attributions(attributed)
    importance = materialise(explain.global_importance(attributions))
    cases = materialise(
        select_representative_customers(
            attributed.withColumnRenamed("churn_probability", "score"), []
        ).drop("score")
    )
    explanations = explain.build_explanations(
        attributed.join(broadcast(cases), "customer_id", "left_semi")
    )
    warehouse.publish(
        attributions=attributions,
        global_importance=importance.orderBy(desc("global_importance"), "input_name"),
        case_explanations=cases.join(explanations, "customer_id"),
    )
    return with_group_summary(
        attributions.drop("input_value"), importance, ["input_name"]
    )


def customer_explanations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Publish each labelled customer's final probability, top positive and negative drivers, and a text summary.

    Attributions come from the uncalibrated model, whose log-odds are a sum over trees.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    final_model = ensure_final_model(spark, data_dir, warehouse, definition)
    features, labels = read_tables(
        spark, data_dir, "partner_features", "partner_labels"
    )
    scored = final_model.transform(
        training_table(spread(features, "customer_id"), labels, definition)
    )
    attributed = explain.with_attributions(
        scored, warehouse.load_model("uncalibrated").stages[-1]
    )
    return warehouse.publish(
        customer_explanations=explain.build_explanations(attributed)
    ).read("customer_explanations")


def logistic_attributions(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute the logistic baseline's feature attributions on the holdout set for comparison with the tree model."""
    data = training_data(spark, data_dir, definition)
    return explain.linear_attributions(fit_logistic(data), data, data.holdout)
