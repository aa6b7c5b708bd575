"""Input table loaders shared by multiple plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.operators.labels import training_table
from tillmark.operators.trade import TRANSACTION_TABLES, TransactionTables
from tillmark.settings import (
    DEFAULT_DEFINITION,
    FINAL_MODEL,
    TRAINING_CUTOFF,
    ChurnDefinition,
)
from tillmark.sources.tables import read_table, read_tables


def load_transactions(spark: SparkSession, data_dir: str) -> TransactionTables:
    """Load the invoice, invoice line and product tables."""
    return TransactionTables(*read_tables(spark, data_dir, *TRANSACTION_TABLES))


def load_partner_snapshot(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Load the partner feature snapshot for a cutoff date."""
    return read_table(spark, data_dir, "partner_features").where(
        col("cutoff_date") == cutoff
    )


def load_labelled_partner_features(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Load the partner feature rows that have a label for the given churn definition."""
    return training_table(
        *read_tables(spark, data_dir, "partner_features", "partner_labels"), definition
    )


def load_logged_scores(spark: SparkSession, data_dir: str, *cutoffs: date) -> DataFrame:
    """Load deduplicated scores for the given cutoffs (default: all), dropping null scores from failed predictions."""
    scores = read_table(spark, data_dir, "churn_scores").where("score is not null")
    return (
        scores.where(col("cutoff_date").isin(*cutoffs)) if cutoffs else scores
    ).distinct()


def load_production_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Load each customer's ``churn_probability`` as scored by the production model."""
    scores = load_logged_scores(spark, data_dir, cutoff).where(
        col("model_name") == FINAL_MODEL
    )
    return scores.selectExpr("customer_id", "score as churn_probability")


def load_campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated campaign arms and outcomes, excluding customers lost to follow-up."""
    return (
        read_table(spark, data_dir, "campaign_outcomes")
        .where("observed_churn is not null")
        .distinct()
    )
