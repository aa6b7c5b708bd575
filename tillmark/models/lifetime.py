"""Fit the purchase and spend models for customer lifetime value by penalised maximum likelihood.

Parameters are optimised in log space to keep them positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, isnull, ln, when

from tillmark.functions.aggregates import pearson
from tillmark.functions.special import log_gamma, softplus
from tillmark.models.blocks import shard_count
from tillmark.models.optimise import minimise
from tillmark.operators.lifetime import PurchaseParameters, SpendParameters
from tillmark.runtime import materialise

DEFAULT_PENALTY = 0.001

# Each pass evaluates every aggregated row at dozens of points, so this many rows justify a separate task.
MIN_TASK_ROWS = 10_000


@dataclass(frozen=True)
class PurchaseFit:
    """BG/NBD fit result. ``parameters`` and ``objective`` are None if there are no repeat customers."""

    n_customers: int
    parameters: PurchaseParameters | None = None
    objective: float | None = None


@dataclass(frozen=True)
class SpendFit:
    """Gamma-Gamma fit result. ``frequency_value_corr`` checks the assumed independence of spend and frequency."""

    n_repeat_customers: int
    parameters: SpendParameters | None = None
    objective: float | None = None
    frequency_value_corr: float | None = None


def _aggregate_histories(histories_df: DataFrame, *detail_cols: str) -> DataFrame:
    """Count customers as ``n`` by frequency and ``detail_cols``, plus per-frequency subtotals with null details.

    The expensive gamma functions depend only on frequency, so they are evaluated only on the subtotal rows.
    Spark sizes partitions by bytes, so these small but CPU-heavy rows may need repartitioning for parallelism.
    """
    grouped = histories_df.groupingSets(
        [["frequency", *detail_cols], ["frequency"]], "frequency", *detail_cols
    )
    counts_df = materialise(grouped.agg(count("*").alias("n")))
    n_tasks = shard_count(counts_df, counts_df.count(), MIN_TASK_ROWS)
    if counts_df.rdd.getNumPartitions() >= n_tasks:
        return counts_df
    return materialise(counts_df.repartition(n_tasks, "frequency", *detail_cols))


def _sum_likelihood_term(term: Column, condition: Column) -> Column:
    """Sum a log-likelihood term over matching rows, weighted by ``n``. Short expressions compile to faster code."""
    return F.sum(when(condition, col("n") * term))


def fit_purchases(
    histories_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> PurchaseFit:
    """Fit the BG/NBD model to ``build_purchase_histories`` output. The penalty scales alpha by the maximum age."""
    counts_df = _aggregate_histories(histories_df, "recency", "age_days")
    n_customers, n_repeat_purchases, total_days, max_age = (
        counts_df.where("age_days is not null")
        .selectExpr(
            "coalesce(sum(n), 0)",
            "sum(n * frequency)",
            "sum(n * age_days)",
            "greatest(max(age_days), 1)",
        )
        .first()
    )
    if not n_repeat_purchases:
        return PurchaseFit(n_customers)

    def objective(*log_params: Column) -> Column:
        r, alpha, a, b = (exp(log_param) for log_param in log_params)
        x = col("frequency")
        shifted_recency = col("recency") + alpha
        shifted_age = col("age_days") + alpha

        def log_rising_factorial(base: Column) -> Column:
            return _sum_likelihood_term(
                log_gamma(base + x) - log_gamma(base), isnull("age_days")
            )

        dropout_log_odds = (
            ln(a) - ln(x - 1 + b) + (r + x) * ln(shifted_age / shifted_recency)
        )
        timing_term = when(x > 0, softplus(dropout_log_odds)).otherwise(0.0) - (
            r + x
        ) * ln(shifted_age)
        timing_sum = _sum_likelihood_term(
            timing_term + r * ln(alpha), isnotnull("age_days")
        )
        log_lik = (
            log_rising_factorial(r)
            + log_rising_factorial(b)
            - log_rising_factorial(a + b)
            + timing_sum
        )
        return (
            penalty
            * F.max(r * r + (alpha / max_age) * (alpha / max_age) + a * a + b * b)
            - log_lik / n_customers
        )

    mean_interval = max(total_days / n_repeat_purchases, 1.0)
    result = minimise(
        counts_df,
        objective,
        np.log([[1.0, mean_interval, 0.3, 1.5], [1.0, mean_interval / 4, 1.0, 1.0]]),
    )
    return PurchaseFit(
        n_customers,
        PurchaseParameters(*np.exp(result.point).tolist()),
        float(result.value),
    )


def fit_spend(histories_df: DataFrame, penalty: float = DEFAULT_PENALTY) -> SpendFit:
    """Fit the Gamma-Gamma model to the repeat customers in ``build_purchase_histories`` output."""
    repeat_buyers_df = histories_df.where("frequency > 0")
    x = col("frequency")
    mean_spend = col("monetary_value")
    n_customers, correlation = repeat_buyers_df.agg(
        count("*"), pearson(x, mean_spend)
    ).first()
    if not n_customers:
        return SpendFit(0)

    def objective(*log_params: Column) -> Column:
        p, q, v = (exp(log_param) for log_param in log_params)
        shape = p * x
        frequency_term = (
            log_gamma(shape + q)
            - log_gamma(shape)
            - log_gamma(q)
            + q * ln(v)
            + shape * ln(x)
        )
        spend_term = (shape - 1) * ln(mean_spend) - (shape + q) * ln(x * mean_spend + v)
        is_subtotal = mean_spend.isNull()
        log_lik = _sum_likelihood_term(
            frequency_term, is_subtotal
        ) + _sum_likelihood_term(spend_term, ~is_subtotal)
        return penalty * F.max(p * p + q * q + v * v) - log_lik / n_customers

    result = minimise(
        _aggregate_histories(repeat_buyers_df, "monetary_value"),
        objective,
        np.log([[10.0, 1.0, 10.0]]),
    )
    return SpendFit(
        n_customers,
        SpendParameters(*np.exp(result.point).tolist()),
        float(result.value),
        correlation,
    )
