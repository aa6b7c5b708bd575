"""Uplift reports that measure how well deployed risk scores target customers who respond to a retention offer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import campaigns
from tillmark.plans.inputs import load_campaign_results, load_logged_scores
from tillmark.runtime import materialise
from tillmark.settings import TRAINING_CUTOFF

PER_MODEL = ["model_name"]


def _load_scored_campaign(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return load_logged_scores(spark, data_dir, cutoff).join(
        load_campaign_results(spark, data_dir), "customer_id"
    )


def qini_curve(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute each model's Qini curve: cumulative incremental customers retained, in descending score order."""
    return campaigns.qini_points(
        _load_scored_campaign(spark, data_dir, cutoff), PER_MODEL
    )


def auuc_ranking(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Rank models by the area between their Qini curve and the random targeting baseline."""
    return campaigns.auuc_table(qini_curve(spark, data_dir, cutoff))


def uplift_by_decile(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Measure the offer's retention uplift per model and score decile."""
    return campaigns.effect_by_decile(
        materialise(_load_scored_campaign(spark, data_dir, cutoff)), PER_MODEL
    )
