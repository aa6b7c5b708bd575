"""Explain churn predictions with additive log-odds attributions and text summaries."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    format_string,
    inline,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillmark.functions.bands import risk_band
from tillmark.models import trees
from tillmark.models.blocks import matrix_to_arrays
from tillmark.models.boosting import BoostedTreesModel, input_columns, tree_inputs
from tillmark.models.inputs import INPUT_NAMES, TrainingData

N_FACTORS = 5


def with_attributions(df: DataFrame, model: BoostedTreesModel) -> DataFrame:
    """Add ``log_odds``, ``base_value`` and per-feature Shapley ``attributions`` that sum to their difference."""
    bin_edges, ensemble = model["cuts"], model.trees
    used_inputs = trees.used_inputs(ensemble)
    tables = {}

    @arrow_udf("array<double>")
    def shapley_values(*columns: pa.Array) -> pa.Array:
        return matrix_to_arrays(
            trees.shapley_values(
                ensemble, trees.encode_columns(used_inputs, columns, bin_edges), tables
            ).T
        )

    return df.withColumns(
        {
            "log_odds": model.log_odds(),
            "base_value": lit(model.expected_log_odds),
            "attributions": shapley_values(*input_columns(used_inputs)),
        }
    )


def _factors() -> Column:
    """Return an array of structs with each feature's name, numeric value and attribution."""
    factors = arrays_zip(lit(list(INPUT_NAMES)), tree_inputs(), "attributions")
    return factors.cast(
        "array<struct<input_name string, input_value double, attribution double>>"
    )


def _format_value(name: Column, value: Column) -> Column:
    """Format a feature value as a string, showing countries by name and integers without decimals."""
    formatted = when(
        value == rint(value), value.try_cast("bigint").cast("string")
    ).otherwise(value.cast("string"))
    return when(name == "country_name", col("country_name")).otherwise(formatted)


def explode_attributions(attributions_df: DataFrame) -> DataFrame:
    """Explode attributions into one row per customer and feature."""
    return (
        attributions_df.select(
            "customer_id", "country_name", inline(_factors()), "base_value", "log_odds"
        )
        .withColumn("input_value", _format_value(col("input_name"), col("input_value")))
        .drop("country_name")
    )


def global_importance(attributions_df: DataFrame) -> DataFrame:
    """Return the mean absolute attribution for each feature."""
    return attributions_df.groupBy("input_name").agg(
        avg(F.abs("attribution")).alias("global_importance")
    )


def _top_factors(sign: int, n_factors: int) -> Column:
    matching = F.filter("factors", lambda factor: factor["attribution"] * sign > 0)
    sortable = transform(
        matching,
        lambda factor: struct(-F.abs(factor["attribution"]), factor.alias("factor")),
    )
    return F.slice(sort_array(sortable), 1, n_factors)["factor"]


def _format_factors(factors_col: str) -> Column:
    def format_factor(factor: Column) -> Column:
        name = factor["input_name"]
        return format_string(
            "%s = %s (%+.2f)",
            name,
            _format_value(name, factor["input_value"]),
            factor["attribution"],
        )

    return when(
        size(factors_col) > 0, array_join(transform(factors_col, format_factor), "; ")
    ).otherwise("none")


def build_explanations(
    attributions_df: DataFrame, n_factors: int = N_FACTORS
) -> DataFrame:
    """Return each customer's top risk and protective factors and a text summary. Requires ``churn_probability``."""
    band = risk_band(col("churn_probability"))
    narrative = format_string(
        "Customer %d: %.1f%% predicted churn probability (%s risk). "
        "Top factors increasing risk: %s. Top factors reducing risk: %s.",
        "customer_id",
        100 * col("churn_probability"),
        band,
        _format_factors("risk"),
        _format_factors("protective"),
    )
    return (
        attributions_df.select(
            "customer_id",
            "churn_probability",
            "country_name",
            _factors().alias("factors"),
        )
        .withColumns(
            {
                "risk": _top_factors(1, n_factors),
                "protective": _top_factors(-1, n_factors),
            }
        )
        .select(
            "customer_id",
            "churn_probability",
            band.alias("risk_band"),
            col("risk.input_name").alias("risk_factors"),
            col("risk.attribution").alias("risk_attributions"),
            col("protective.input_name").alias("protective_factors"),
            col("protective.attribution").alias("protective_attributions"),
            narrative.alias("narrative"),
        )
    )


def linear_attributions(
    model: PipelineModel, data: TrainingData, df: DataFrame
) -> DataFrame:
    """Compute attributions for a ``fit_logistic`` model as coefficient * (scaled feature - its training mean)."""
    scaler, regression = model.stages
    weights = regression["coefficients"]
    means = (
        scaler.transform(data.train)
        .agg(*(avg(name).alias(name) for name in weights))
        .first()
    )
    base_value = regression["intercept"] + sum(
        weight * means[name] for name, weight in weights.items()
    )
    attribution_exprs = {
        name: f"{weight!r}d * ({name} - {means[name]!r}d)"
        for name, weight in weights.items()
    }
    return (
        scaler.transform(df)
        .selectExpr(
            "customer_id",
            *(f"{expr} as {name}" for name, expr in attribution_exprs.items()),
        )
        .withColumns(
            {
                "base_value": lit(base_value),
                "log_odds": F.expr(" + ".join(attribution_exprs)) + base_value,
            }
        )
        .unpivot(
            ["customer_id", "base_value", "log_odds"],
            list(attribution_exprs),
            "input_name",
            "attribution",
        )
        .select("customer_id", "input_name", "attribution", "base_value", "log_odds")
    )
