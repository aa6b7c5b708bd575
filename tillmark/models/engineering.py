"""Feature engineering: four row-level ratios and five scores based on thresholds fitted on the training set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillmark.errors import DataError
from tillmark.functions.bands import bucketise
from tillmark.functions.exact import rounded_ratio
from tillmark.models.base import BaseModel, BaseEstimator
from tillmark.operators.cleaning import clean_features
from tillmark.operators.features import per_tenure_month
from tillmark.operators.quantiles import column_quantiles

RATIO_FEATURES = (
    "spend_per_tenure_month",
    "orders_ratio_90d",
    "products_per_order",
    "purchase_regularity_cv",
)
SCORE_FEATURES = ("recency_score", "frequency_score", "monetary_score", "rfm_score")
DERIVED_FEATURES = (*RATIO_FEATURES, *SCORE_FEATURES, "is_high_value")

_SCORED_MEASURES = ("recency_days", "frequency", "monetary_total")


def _ratios() -> dict[str, Column]:
    frequency = col("frequency")
    mean_interval = col("avg_interpurchase_days")
    interval_cv = rounded_ratio(
        col("std_interpurchase_days"), mean_interval, 3, half_even=True
    )
    return {
        "spend_per_tenure_month": per_tenure_month(
            col("monetary_total"), 2, half_even=True
        ),
        "orders_ratio_90d": rounded_ratio(
            col("orders_last_90d"), frequency, 4, half_even=True
        ),
        "products_per_order": rounded_ratio(
            col("distinct_products"), frequency, 3, half_even=True
        ),
        "purchase_regularity_cv": when(mean_interval > 0, interval_cv),
    }


class FeatureEngineerModel(BaseModel):
    """Cleans features and adds the ``DERIVED_FEATURES`` columns without adding or dropping rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        recency_bin, frequency_bin, monetary_bin = (
            self._bin(name) for name in _SCORED_MEASURES
        )
        scores = {
            "recency_score": len(self["edges"]["recency_days"]) - recency_bin + 1,
            "frequency_score": frequency_bin + 1,
            "monetary_score": monetary_bin + 1,
        }
        return (
            clean_features(dataset)
            .withColumns({**_ratios(), **scores})
            .withColumn("rfm_score", expr(" + ".join(scores)))
            .withColumn(
                "is_high_value",
                col("monetary_total").cast("double") >= self["high_value_from"],
            )
        )

    def _bin(self, measure: str) -> Column:
        edges = self["edges"][measure]
        return bucketise(
            col(measure).cast("double"), lit(edges).cast("array<double>"), len(edges)
        )


class FeatureEngineer(BaseEstimator):
    """Fits the quantile bin edges for the RFM scores and the high-value threshold (75th percentile of spend)."""

    def __init__(self, score_bins: int = 5):
        super().__init__()
        self.score_bins = score_bins

    def _fit(self, dataset: DataFrame) -> FeatureEngineerModel:
        n_bins = math.lcm(self.score_bins, 4)
        quantiles = column_quantiles(dataset, _SCORED_MEASURES, n_bins)
        if len(quantiles) < len(_SCORED_MEASURES):
            raise DataError("there are no train rows to learn score thresholds from")
        return FeatureEngineerModel(
            edges={
                name: sorted(set(values[:: n_bins // self.score_bins]))[1:-1]
                for name, values in quantiles.items()
            },
            high_value_from=quantiles["monetary_total"][n_bins * 3 // 4],
        )
