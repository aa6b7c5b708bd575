"""Queries against published warehouse tables and models. In this module, ``data_dir`` is the warehouse directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.errors import MissingInputError
from tillmark.operators.evaluation import DEFAULT_THRESHOLD, compute_metrics
from tillmark.operators.reshape import union_by_name
from tillmark.operators.serving import look_up_customers
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.settings import DEFAULT_DEFINITION, ChurnDefinition
from tillmark.sources.warehouse import Warehouse


def customer_summary(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] = ()
) -> DataFrame:
    """Look up features, churn risk, value and segment for the given customers. Unknown IDs are ignored."""
    return look_up_customers(
        Warehouse(spark, data_dir).read("served_customers"), customer_ids
    )


def customer_reasons(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] = ()
) -> DataFrame:
    """Look up churn prediction explanations for the given customers. Unknown IDs are ignored."""
    return look_up_customers(
        Warehouse(spark, data_dir).read("customer_explanations"), customer_ids
    )


def read_published_table(
    spark: SparkSession, data_dir: str, table: str = "served_customers"
) -> DataFrame:
    """Read any table that a job has published, such as drift_status or uplift_auuc_ranking."""
    return Warehouse(spark, data_dir).read(table)


def saved_model_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Re-evaluate every saved model for a churn definition on the holdout set, so metrics are never stale."""
    warehouse = Warehouse(spark, warehouse_dir or data_dir)
    holdout = load_labelled_partner_features(spark, data_dir, definition).where(
        "is_holdout"
    )
    model_names = [
        name
        for name in warehouse.latest().models
        if warehouse.has_model(name, definition)
    ]
    predictions = {
        name: warehouse.load_model(name).transform(holdout) for name in model_names
    }
    score_dfs = [
        df.select(
            lit(name).alias("model_name"),
            "is_churned",
            col("churn_probability").alias("score"),
        )
        for name, df in predictions.items()
        if "churn_probability" in df.columns
    ]
    if not score_dfs:
        raise MissingInputError(
            f"no model of {definition} is published in {warehouse.folder.location}"
        )
    return compute_metrics(union_by_name(score_dfs), ["model_name"], threshold)
