"""Feature engineering plans that turn the training table into model inputs. Transforms are fit on train rows only."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tillmark.models.dictionary import feature_dictionary
from tillmark.models.engineering import DERIVED_FEATURES, FeatureEngineer
from tillmark.models.inputs import NUMERIC_INPUTS, fit_preprocessing, filter_train_rows
from tillmark.operators.exploration import churn_rate_by_group
from tillmark.operators.guards import require_same_customers
from tillmark.operators.profiling import numeric_profile
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.reshape import aggregate_to_rows
from tillmark.operators.splits import with_split
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.runtime import materialise
from tillmark.settings import DEFAULT_DEFINITION, SEED, ChurnDefinition
from tillmark.sources.warehouse import Snapshot, Warehouse


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    seed: int = SEED,
) -> DataFrame:
    """Assign labelled customers to a reproducible 80/20 train/test split, stratified by churn label."""
    return with_split(
        load_labelled_partner_features(spark, data_dir, definition).select(
            "customer_id", "is_churned"
        ),
        seed=seed,
    )


def feature_engineering_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Derive nine features, and publish the train and test tables, the thresholds and the feature dictionary."""
    labelled = materialise(load_labelled_partner_features(spark, data_dir, definition))
    engineer = FeatureEngineer().fit(filter_train_rows(labelled))
    engineered = engineer.transform(labelled)

    def read_train_and_test(snapshot: Snapshot) -> DataFrame:
        return snapshot.read("train").union(snapshot.read("test"))

    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.publish(
        train=filter_train_rows(engineered),
        test=engineered.where("is_holdout"),
        derived_feature_summary=numeric_profile(
            filter_train_rows(engineered), DERIVED_FEATURES
        ),
        feature_dictionary=feature_dictionary(spark),
        feature_engineer=PipelineModel([engineer]),
        audit=lambda pending: require_same_customers(
            labelled, read_train_and_test(pending), "feature engineering"
        ),
    )
    return read_train_and_test(snapshot).select(
        "customer_id", "is_holdout", "is_churned", *DERIVED_FEATURES
    )


def _engineered_train_rows(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition
) -> DataFrame:
    train = filter_train_rows(
        load_labelled_partner_features(spark, data_dir, definition)
    )
    return FeatureEngineer().fit(train).transform(train)


def derived_feature_summary(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Profile the nine derived features on the train rows to detect near-constant scores or extreme ratios."""
    return numeric_profile(
        _engineered_train_rows(spark, data_dir, definition), DERIVED_FEATURES
    )


def rfm_churn_gradient(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute the churn rate per RFM score on the train rows. The rate should fall as the score rises."""
    return churn_rate_by_group(
        _engineered_train_rows(spark, data_dir, definition), "rfm_score"
    )


def threshold_leakage_check(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Count the holdout customers flagged as high-value by thresholds fit on the train and holdout splits.

    Flagging exactly 25% of the holdout indicates that holdout data leaked into the threshold.
    """
    spend = materialise(
        load_labelled_partner_features(spark, data_dir, definition).selectExpr(
            "is_holdout", "double(monetary_total) as spend"
        )
    )
    quartiles = exact_quantiles(spend, "spend", 4, ["is_holdout"])
    stats_by_split = {
        row.is_holdout: (row.n_values, row.quantiles[3]) for row in quartiles.collect()
    }
    row_exprs = []
    for split_name, is_holdout in (("train", False), ("holdout", True)):
        n_fitted, threshold = stats_by_split.get(is_holdout, (0, None))
        n_flagged = when(lit(n_fitted > 0), count_if(col("spend") >= threshold))
        row_exprs.append(
            {
                "fitted_on": lit(split_name),
                "n_fitted": lit(n_fitted).cast("bigint"),
                "threshold": lit(threshold).cast("double"),
                "n_holdout_flagged": n_flagged,
                "holdout_share": try_divide(n_flagged, count("*")),
            }
        )
    return aggregate_to_rows(spend.where("is_holdout"), row_exprs)


def model_input_matrix(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Return the imputed numeric inputs and one-hot country index for each labelled customer."""
    labelled = materialise(load_labelled_partner_features(spark, data_dir, definition))
    preprocessing = fit_preprocessing(filter_train_rows(labelled))
    n_countries = lit(len(preprocessing.stages[-1].countries)).alias("n_country_slots")
    inputs = preprocessing.transform(labelled)
    return inputs.select(
        "customer_id", "is_holdout", *NUMERIC_INPUTS, "country_slot", n_countries
    )
