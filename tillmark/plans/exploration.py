"""Exploratory data analysis of the training table before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.operators import exploration
from tillmark.operators.reshape import union_by_name
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.runtime import materialise
from tillmark.settings import DEFAULT_DEFINITION, ChurnDefinition
from tillmark.sources.schemas import MEASURES

BINNED_MEASURES = ("tenure_days", "monetary_total", "distinct_products")


def churn_exploration_job(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute churn rates by tenure, spend and distinct product quintiles, and by country, recent spend and returns."""
    required_columns = (
        *BINNED_MEASURES,
        "country_name",
        "spend_ratio_90d",
        "return_invoices",
        "is_churned",
    )
    labelled = materialise(
        load_labelled_partner_features(spark, data_dir, definition).select(
            *required_columns
        )
    )
    segment_exprs = {
        "has_recent_spend": (col("spend_ratio_90d") > 0).eqNullSafe(True),
        "has_return": col("return_invoices") > 0,
        "all": lit("all"),
    }
    return union_by_name(
        [
            exploration.churn_rate_by_quantile(labelled, BINNED_MEASURES),
            exploration.churn_rate_by_category(labelled, "country_name"),
            exploration.churn_rate_by_expression(labelled, segment_exprs),
        ]
    )


def mann_whitney_by_churn(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compare each measure between churn classes with a Mann-Whitney U test, since the measures are long-tailed."""
    return exploration.mann_whitney(
        load_labelled_partner_features(spark, data_dir, definition), MEASURES
    )


def chi_square_by_churn(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Run chi-square tests of independence between churn and each of ``country_name`` and ``is_uk``."""
    return exploration.chi_square(
        load_labelled_partner_features(spark, data_dir, definition),
        ("country_name", "is_uk"),
    )
