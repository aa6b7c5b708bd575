"""Customer lifetime value (CLV): forecast purchases and spend from purchase histories, and evaluate the forecasts.

Purchases follow the BG/NBD model (Fader, Hardie and Lee, 2005) and spend per purchase the Gamma-Gamma
model (Fader and Hardie, 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    ln,
    log10,
    log1p,
    min_by,
    when,
)

from tillmark.functions.aggregates import pearson, total
from tillmark.functions.exact import MONEY, ratio_or_zero
from tillmark.functions.special import fold_right
from tillmark.operators.quantiles import with_quantile_bin
from tillmark.operators.reshape import with_group_summary
from tillmark.settings import DAYS_PER_MONTH, ChurnDefinition

HORIZON_DAYS = 6 * DAYS_PER_MONTH


@dataclass(frozen=True)
class PurchaseParameters:
    """BG/NBD parameters: daily purchase rate ~ Gamma(r, alpha), dropout probability after a purchase ~ Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class SpendParameters:
    """Gamma-Gamma parameters: a customer's spend per purchase ~ Gamma(p, scale), inverse scale ~ Gamma(q, v)."""

    p: float
    q: float
    v: float


# Fitted production parameters, used to score customers without refitting.
DEPLOYED_PURCHASES = PurchaseParameters(r=0.6858, alpha=66.3066, a=0.0835, b=1.2642)
DEPLOYED_SPEND = SpendParameters(p=11.8126, q=0.8764, v=11.7485)


def build_purchase_histories(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate purchase days up to and including ``cutoff`` into per-customer model inputs.

    ``frequency`` and ``monetary_value`` describe repeat purchases, so both exclude the first purchase day.
    ``recency`` and ``age_days`` are the days from the first purchase to the last one and to the cutoff, respectively.
    """
    repeat_purchases = count("*") - 1
    revenue = F.sum("spend")
    return (
        ledger.where((col("n_orders") > 0) & (col("day") <= cutoff))
        .groupBy("customer_id")
        .agg(
            repeat_purchases.alias("frequency"),
            datediff(F.max("day"), F.min("day")).alias("recency"),
            datediff(lit(cutoff), F.min("day")).alias("age_days"),
            ratio_or_zero(
                (revenue - min_by("spend", "day")).cast("double"), repeat_purchases
            ).alias("monetary_value"),
            revenue.cast(MONEY).alias("total_revenue"),
        )
    )


def expected_purchases(
    params: PurchaseParameters, horizon_days: float = HORIZON_DAYS
) -> Column:
    """Return the expected number of purchases within the horizon for a row from ``build_purchase_histories``.

    The textbook formula overflows for frequent buyers and divides by zero at a = 1. After Euler's
    transformation its hypergeometric series converges at least geometrically, and separating out the first
    term cancels the division.
    """
    r = params.r
    alpha = params.alpha
    a = params.a
    b = params.b
    x = col("frequency")
    exposure = col("age_days") + alpha
    z = horizon_days / (exposure + horizon_days)
    log_growth = log1p(horizon_days / exposure)
    upper, lower = a + b - 1 - r, x + (a + b - 1)

    n_terms = ceil((36 + 2 * (abs(upper) + a)) / -ln(z)).cast("int")
    series = fold_right(
        n_terms,
        lit(1.0),
        lambda acc, k: 1.0
        + acc * z * (k + upper) * (k + (a - 1)) / ((k + lower) * (k + 1)),
    )
    first_term = log_growth if a == 1 else expm1((1 - a) * log_growth) / (1 - a)
    expected_if_active = (
        lower * first_term - exp((1 - a) * log_growth) * upper * z * series
    )

    dropout_odds = a / (x - 1 + b) * (exposure / (col("recency") + alpha)) ** (x + r)
    return greatest(expected_if_active, lit(0.0)) / (
        1.0 + when(x > 0, dropout_odds).otherwise(0.0)
    )


def predict_lifetime_values(
    histories: DataFrame,
    purchase_params: PurchaseParameters | None = DEPLOYED_PURCHASES,
    spend_params: SpendParameters | None = DEPLOYED_SPEND,
    horizon_days: float = HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's purchase count, value per purchase and their undiscounted product, ``clv``.

    One-time buyers fall back to the value of their only purchase, because the spend model's mean is undefined for
    them when q is below 1. Parameters of None mean there are no repeat buyers, so zero purchases are predicted.
    """
    x = col("frequency")
    value = col("total_revenue").cast("double")
    if spend_params:
        posterior_mean = (
            spend_params.p
            * (spend_params.v + x * col("monetary_value"))
            / (spend_params.p * x + spend_params.q - 1)
        )
        value = when(x > 0, posterior_mean).otherwise(value)
    value_source = when(x > 0, "gamma_gamma_conditional_expectation").otherwise(
        "own_observed_transaction"
    )
    return histories.select(
        "customer_id",
        (
            expected_purchases(purchase_params, horizon_days)
            if purchase_params
            else lit(0.0)
        ).alias("expected_purchases"),
        value.alias("expected_value_per_purchase"),
        value_source.alias("value_source"),
    ).withColumn("clv", expr("expected_purchases * expected_value_per_purchase"))


def value_histogram(lifetime_values: DataFrame, bins_per_decade: int = 4) -> DataFrame:
    """Count customers and sum ``clv`` per logarithmic bin. Values below 1 are included in bin 0."""
    bin_no = floor(log10(greatest("clv", lit(1.0))) * bins_per_decade).cast("int")
    return (
        lifetime_values.groupBy(bin_no.alias("bin_no"))
        .agg(count("*").alias("n_customers"), F.sum("clv").alias("total_clv"))
        .withColumn("upper_edge", F.pow(10.0, (col("bin_no") + 1) / bins_per_decade))
    )


def forecasts_with_actuals(
    ledger: DataFrame,
    definition: ChurnDefinition,
    purchase_params: PurchaseParameters | None = DEPLOYED_PURCHASES,
    spend_params: SpendParameters | None = DEPLOYED_SPEND,
) -> DataFrame:
    """Join the forecasts for eligible customers to their ``actual_purchases`` and ``actual_spend``.

    ``ledger`` must be a purchase ledger that extends to the end of the forecast horizon.
    """
    day = col("day")
    in_outcome_window = (day >= definition.history_end) & (day < definition.outcome_end)
    actuals = (
        ledger.groupBy("customer_id")
        .agg(
            count_if(in_outcome_window).alias("actual_purchases"),
            total("spend", in_outcome_window).cast("double").alias("actual_spend"),
            bool_or(day.between(definition.eligible_from, definition.cutoff)).alias(
                "is_eligible"
            ),
        )
        .where("is_eligible")
        .drop("is_eligible")
    )
    return predict_lifetime_values(
        build_purchase_histories(ledger, definition.cutoff),
        purchase_params,
        spend_params,
    ).join(actuals, "customer_id")


def evaluate_purchase_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compare predicted and actual purchases by prediction decile. The input must also have ``is_churned``."""
    predicted = col("expected_purchases")
    actual = col("actual_purchases")
    decile_metrics = (
        with_quantile_bin(forecasts, "expected_purchases", 10, "decile")
        .groupBy("decile")
        .agg(
            count("*").alias("n_customers"),
            avg(predicted).alias("mean_predicted"),
            avg(actual).alias("mean_actual"),
            count_if("is_churned").alias("n_no_sale"),
        )
    )
    overall_metrics = forecasts.agg(
        pearson(predicted, actual).alias("overall_corr"),
        avg(F.abs(predicted - actual)).alias("overall_mae"),
    )
    return with_group_summary(decile_metrics, overall_metrics)


def evaluate_spend_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compare predicted and actual spend per purchase by ``value_source`` for customers who purchased again."""
    predicted = col("expected_value_per_purchase")
    actual = expr("actual_spend / actual_purchases")
    return (
        forecasts.where("actual_purchases > 0")
        .groupBy("value_source")
        .agg(
            count("*").alias("n_customers"),
            avg(predicted).alias("mean_predicted"),
            avg(actual).alias("mean_actual"),
            pearson(predicted, actual).alias("pearson_r"),
        )
    )
