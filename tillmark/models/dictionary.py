"""Data dictionary of model features, for interpreting coefficients and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.engineering import RATIO_FEATURES, SCORE_FEATURES
from tillmark.operators.cleaning import MISSING_FLAGS
from tillmark.runtime import create_local_df

# Feature name -> (family, description, expected direction of churn as the value increases).
FEATURE_DEFINITIONS = {
    "recency_days": ("rfm", "days from the last order to the cutoff", "more"),
    "frequency": ("rfm", "orders in all history", "less"),
    "monetary_total": ("rfm", "merchandise spend in all history", "less"),
    "monetary_avg_order": ("rfm", "spend per order", "less"),
    "tenure_days": ("cadence", "days from the first order to the cutoff", "less"),
    "active_days": ("cadence", "days with an order", "less"),
    "avg_interpurchase_days": (
        "cadence",
        "mean gap between days with an order",
        "more",
    ),
    "std_interpurchase_days": ("cadence", "sample deviation of those gaps", "more"),
    "purchase_rate_per_month": ("cadence", "orders per month of tenure", "less"),
    "total_items": ("basket", "units bought", "less"),
    "avg_items_per_order": ("basket", "units per order", "less"),
    "distinct_products": ("basket", "different stock codes bought", "less"),
    "avg_unit_price": ("basket", "spend per unit", "either"),
    "return_invoices": ("returns", "credit notes", "either"),
    "return_value": ("returns", "value of all credit note lines", "either"),
    "return_rate": ("returns", "credited value over spend, at most 1", "more"),
    "orders_last_30d": ("recent", "orders in the 30 days through the cutoff", "less"),
    "orders_last_90d": ("recent", "orders in the 90 days through the cutoff", "less"),
    "spend_last_90d": ("recent", "spend in the 90 days through the cutoff", "less"),
    "spend_ratio_90d": (
        "recent",
        "share of all spend that falls in those 90 days",
        "less",
    ),
    "return_rate_raw": ("returns", "credited value over spend, uncapped", "more"),
    "is_uk": ("geography", "whether the primary country is the home market", "either"),
    "avg_interpurchase_days_is_missing": (
        "cadence",
        "whether the customer ordered on one day only",
        "more",
    ),
    "std_interpurchase_days_is_missing": (
        "cadence",
        "whether the customer ordered on fewer than three days",
        "more",
    ),
    "spend_per_tenure_month": ("rfm", "spend per month of tenure", "less"),
    "orders_ratio_90d": (
        "recent",
        "share of all orders that fall in the last 90 days",
        "less",
    ),
    "products_per_order": ("basket", "different stock codes over orders", "either"),
    "purchase_regularity_cv": (
        "cadence",
        "deviation of the gaps over their mean",
        "more",
    ),
    "recency_score": (
        "score",
        "train quintile of recency, highest for the most recent",
        "less",
    ),
    "frequency_score": ("score", "train quintile of orders", "less"),
    "monetary_score": ("score", "train quintile of spend", "less"),
    "rfm_score": ("score", "sum of the three scores", "less"),
    "is_high_value": (
        "score",
        "whether spend reaches the top quartile of the train rows",
        "less",
    ),
    "country_name": (
        "geography",
        "the country that most of the customer's lines went to",
        "either",
    ),
}


def _describe_lineage(name: str) -> str:
    """Describe a feature's data source, to document why it cannot cause target leakage."""
    if name in (*SCORE_FEATURES, "is_high_value"):
        return "thresholds learned from train rows"
    if name in (*RATIO_FEATURES, *MISSING_FLAGS, "return_rate"):
        return "the customer's own feature row"
    return (
        "the customer table"
        if name in ("is_uk", "country_name")
        else "invoices through the cutoff"
    )


def feature_dictionary(spark: SparkSession) -> DataFrame:
    """Return the data dictionary, with one row per model feature."""
    return create_local_df(
        spark,
        [
            (name, *definition, _describe_lineage(name))
            for name, definition in FEATURE_DEFINITIONS.items()
        ],
        "feature string, family string, meaning string, expected_churn string, computed_from string",
    )
