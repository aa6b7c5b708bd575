"""Input features of the churn models, and the preprocessing stages that impute and encode them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, expr, when

from tillmark.models.base import BaseModel, BaseEstimator
from tillmark.models.blocks import shard_count
from tillmark.models.engineering import DERIVED_FEATURES, FeatureEngineer
from tillmark.operators.cleaning import MISSING_FLAGS
from tillmark.operators.quantiles import column_quantiles, column_quantiles_per_sample
from tillmark.operators.splits import with_fold
from tillmark.runtime import (
    collect_bounded,
    run_concurrently,
    collect_distinct_values,
    create_local_df,
    materialise,
)
from tillmark.sources.schemas import MEASURES

NUMERIC_INPUTS = (
    *MEASURES,
    "return_rate_raw",
    "is_uk",
    *MISSING_FLAGS,
    *DERIVED_FEATURES,
)
BOOLEAN_INPUTS = ("is_uk", *MISSING_FLAGS, "is_high_value")
INPUT_NAMES = (*NUMERIC_INPUTS, "country_name")

MAX_COUNTRIES = 10_000
N_FOLDS = 5

# Boosted trees only split on quantile bin edges. The bin count must be even so that one edge is the median.
MAX_BINS = 64


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows, excluding the holdout set."""
    return df.where(~col("is_holdout"))


def repartition_deterministically(
    df: DataFrame, n_rows: int, min_partition_rows: int | None = None
) -> DataFrame:
    """Hash-partition and sort by ``customer_id``, because MLlib's random sampling depends on row order."""
    n_partitions = shard_count(df, n_rows, min_partition_rows)
    return materialise(
        df.repartition(n_partitions, "customer_id").sortWithinPartitions("customer_id")
    )


class InputEncoderModel(BaseModel):
    """Casts ``NUMERIC_INPUTS`` to double, imputes medians and adds ``country_slot`` (null for unseen countries)."""

    @property
    def countries(self) -> list[str]:
        return self["countries"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup_df = create_local_df(
            dataset.sparkSession,
            enumerate(self.countries),
            "country_slot int, country_name string",
        )
        imputed = {
            name: expr(f"coalesce(double({name}), {median!r}d)")
            for name, median in self["medians"].items()
        }
        return dataset.withColumns(imputed).join(
            broadcast(lookup_df), "country_name", "left"
        )


def _build_encoder(
    quantiles: Mapping[str, list[float]], countries: Iterable[str]
) -> InputEncoderModel:
    return InputEncoderModel(
        medians={
            name: quantiles[name][MAX_BINS // 2] if name in quantiles else 0.0
            for name in NUMERIC_INPUTS
        },
        cuts=[sorted(set(quantiles.get(name, ())))[:-1] for name in NUMERIC_INPUTS],
        countries=sorted(countries),
    )


class InputEncoder(BaseEstimator):
    """Fits each feature's bin edges and exact median (0 if all values are null), and the sorted country list."""

    def _fit(self, dataset: DataFrame) -> InputEncoderModel:
        quantiles, countries = run_concurrently(
            dataset.sparkSession,
            lambda: column_quantiles(dataset, NUMERIC_INPUTS, MAX_BINS),
            lambda: collect_distinct_values(
                dataset.where("country_name is not null"), "country_name", MAX_COUNTRIES
            ),
        )
        return _build_encoder(quantiles, countries)


def fit_fold_encoders(df: DataFrame, n_folds: int) -> list[InputEncoderModel]:
    """Fit one encoder per ``fold`` on the remaining folds, sharing passes over the data."""
    train_filters = {f"without_{fold}": col("fold") != fold for fold in range(n_folds)}
    by_country = df.where("country_name is not null").groupBy("country_name")
    country_flags_df = by_country.agg(
        *(bool_or(condition).alias(name) for name, condition in train_filters.items())
    )
    quantiles, countries = run_concurrently(
        df.sparkSession,
        lambda: column_quantiles_per_sample(
            df, NUMERIC_INPUTS, MAX_BINS, train_filters, ["fold"]
        ),
        lambda: collect_bounded(
            country_flags_df, MAX_COUNTRIES, "values of country_name"
        ),
    )
    return [
        _build_encoder(
            quantiles[name], (row.country_name for row in countries if row[name])
        )
        for name in train_filters
    ]


def fit_preprocessing(train_df: DataFrame) -> PipelineModel:
    """Fit the feature engineering and encoding pipeline on the training set."""
    return Pipeline(stages=[FeatureEngineer(), InputEncoder()]).fit(train_df)


@dataclass(frozen=True)
class TrainingData:
    """Preprocessed training data, materialised once and shared by all models fitted on it.

    Each row has a customer's features, a binary ``label`` and a ``weight`` that
    balances the two classes in the training set.
    """

    labelled: DataFrame
    preprocessing: PipelineModel
    train: DataFrame
    holdout: DataFrame
    n_train: int

    @classmethod
    def prepare(cls, labelled_df: DataFrame) -> TrainingData:
        labelled_df = materialise(labelled_df)
        preprocessing, (n_train, n_churned) = run_concurrently(
            labelled_df.sparkSession,
            lambda: fit_preprocessing(filter_train_rows(labelled_df)),
            filter_train_rows(labelled_df)
            .agg(count("*"), count_if("is_churned"))
            .first,
        )
        class_size = when(col("is_churned"), max(n_churned, 1)).otherwise(
            max(n_train - n_churned, 1)
        )
        prepared_df = preprocessing.transform(labelled_df).select(
            "customer_id",
            "is_holdout",
            "is_churned",
            *INPUT_NAMES,
            "country_slot",
            col("is_churned").cast("double").alias("label"),
            (n_train / 2 / class_size).alias("weight"),
        )
        prepared_df = materialise(prepared_df)
        return cls(
            labelled_df,
            preprocessing,
            filter_train_rows(prepared_df),
            prepared_df.where("is_holdout"),
            n_train,
        )

    def with_folds(self, n_folds: int = N_FOLDS) -> TrainingData:
        """Return a copy with a class-stratified ``fold`` column added to the training set."""
        return replace(self, train=with_fold(self.train, n_folds, ["is_churned"]))

    @property
    def rows(self) -> DataFrame:
        return self.train.select(self.holdout.columns).union(self.holdout)

    @property
    def n_countries(self) -> int:
        return len(self.preprocessing.stages[-1].countries)

    @property
    def cuts(self) -> list[list[float]]:
        """The quantile bin edges of each numeric feature."""
        return self.preprocessing.stages[-1]["cuts"]

    def end_to_end(self, model: Transformer) -> PipelineModel:
        """Combine the preprocessing stages and ``model`` into a pipeline that scores raw feature rows."""
        stages = model.stages if isinstance(model, PipelineModel) else [model]
        return PipelineModel([*self.preprocessing.stages, *stages])
