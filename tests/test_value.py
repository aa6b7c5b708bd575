"""Test the customer lifetime value (CLV) models against reference formulas, and the rankings built on them."""

from __future__ import annotations

from dataclasses import astuple
from itertools import product
from math import exp, lgamma, log

import numpy as np
import pytest

from tests import samples
from tests.samples import Invoice
from tests.support import collect_by_key, write_tables
from tillmark.models.lifetime import _aggregate_histories
from tillmark.operators import lifetime, priority, serving
from tillmark.plans import value
from tillmark.runtime import create_local_df
from tillmark.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def histories(spark, odd_data):
    return collect_by_key(value.clv_summary(spark, odd_data), "customer_id")


def log_beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def reference_expected_purchases(r, alpha, a, b, x, t, age, horizon=182.64):
    c = a + b + x - 1
    z = horizon / (alpha + age + horizon)
    term = series = (1 - z) ** (r + x)
    for k in range(5000):
        term *= (r + x + k) * (b + x + k) / ((c + k) * (k + 1)) * z
        series += term
    dropout_odds = (
        a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x) if x else 0
    )
    return c / (a - 1) * (1 - series) / (1 + dropout_odds)


def assert_is_minimum(objective, parameters, reported_minimum):
    assert reported_minimum == pytest.approx(objective(*parameters), abs=1e-8)
    for step in (0.002, 0.5):
        for signs in product((-1, 0, 1), repeat=len(parameters)):
            assert (
                objective(
                    *(
                        param * exp(step * sign)
                        for param, sign in zip(parameters, signs)
                    )
                )
                > reported_minimum - 1e-8
            )


def test_purchase_model_maximises_penalised_likelihood(spark, odd_data, histories):
    max_age_days = max(row.age_days for row in histories.values())

    def objective(r, alpha, a, b):
        log_likelihood = 0.0
        for _, x, t, age, *_ in histories.values():
            active_term = log_beta(a, b + x) - (r + x) * log(alpha + age)
            dropout_term = (
                log_beta(a + 1, b + x - 1) - (r + x) * log(alpha + t) if x else -np.inf
            )
            log_likelihood += (
                lgamma(r + x)
                - lgamma(r)
                + r * log(alpha)
                - log_beta(a, b)
                + np.logaddexp(active_term, dropout_term)
            )
        return 0.001 * (
            r**2 + (alpha / max_age_days) ** 2 + a**2 + b**2
        ) - log_likelihood / len(histories)

    fit = value.purchase_model_fit(spark, odd_data).first()
    assert fit.n_customers == len(histories)
    assert_is_minimum(objective, fit[1:5], fit.objective)


def test_spend_model_maximises_penalised_likelihood(spark, odd_data, histories):
    repeat_buyers = [
        (row.frequency, row.monetary_value)
        for row in histories.values()
        if row.frequency
    ]

    def objective(p, q, v):
        log_likelihoods = [
            q * log(v)
            + (p * x - 1) * log(m)
            + p * x * log(x)
            - (p * x + q) * log(x * m + v)
            - log_beta(p * x, q)
            for x, m in repeat_buyers
        ]
        return 0.001 * (p**2 + q**2 + v**2) - np.mean(log_likelihoods)

    fit = value.spend_model_fit(spark, odd_data).first()
    assert fit.n_repeat_customers == len(repeat_buyers)
    assert fit.frequency_value_corr == pytest.approx(
        np.corrcoef(*zip(*repeat_buyers))[0, 1]
    )
    assert_is_minimum(objective, fit[1:4], fit.objective)


def test_model_parameters_are_null_without_repeat_buyers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **samples.build_store_tables(
            [Invoice(1, "2011-01-01"), Invoice(1, "2011-01-01 12:00")]
        ),
    )
    assert value.purchase_model_fit(spark, data_dir).collect() == [(1, *[None] * 5)]
    assert value.spend_model_fit(spark, data_dir).collect() == [(0, *[None] * 5)]


@pytest.mark.parametrize(
    "model",
    [lifetime.DEPLOYED_PURCHASES, lifetime.PurchaseParameters(0.3, 4.0, 1.7, 2.5)],
)
def test_expected_purchases_match_reference_formula(spark, model):
    cases = [
        (0, 0, 0),
        (0, 0, 500),
        (1, 1, 1),
        (3, 40, 400),
        (555, 555, 555),
        (200, 210, 555),
    ]
    df = create_local_df(spark, cases, "frequency bigint, recency int, age_days int")
    actual = [row[0] for row in df.select(lifetime.expected_purchases(model)).collect()]
    assert actual == pytest.approx(
        [reference_expected_purchases(*astuple(model), *case) for case in cases],
        rel=1e-9,
        abs=0,
    )


def test_priority_job_ranks_using_its_fitted_models(
    spark, odd_data, histories, warehouse_dir
):
    ranked_pdf = (
        value.clv_priority_job(spark, odd_data, warehouse_dir)
        .toPandas()
        .sort_values("priority_rank")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    purchase_fit, (_, p, q, v, *_) = (
        warehouse.read("purchase_model").first(),
        warehouse.read("spend_model").first(),
    )
    for row in ranked_pdf.itertuples():
        _, x, t, age, mean_spend, revenue = histories[row.customer_id]
        spend_per_purchase = (
            p * (v + x * mean_spend) / (p * x + q - 1) if x else float(revenue)
        )
        assert row.clv == pytest.approx(
            reference_expected_purchases(*purchase_fit[1:5], x, t, age)
            * spend_per_purchase
        )

    scored_ids = {
        row[0]
        for row in samples.churn_scores()
        if row[1:3] == (samples.CUTOFF, "final") and row[3] is not None
    }
    assert set(ranked_pdf.customer_id) == scored_ids & set(histories)
    assert warehouse.read("scored_without_history").count() == len(
        scored_ids - set(histories)
    )
    assert ranked_pdf.priority_rank.tolist() == list(range(1, len(ranked_pdf) + 1))
    assert (ranked_pdf.churn_probability * ranked_pdf.clv).is_monotonic_decreasing
    assert (
        ranked_pdf.quadrant.str.endswith("High value")
        == (ranked_pdf.clv >= ranked_pdf.clv.median())
    ).all()
    medians = tuple(warehouse.read("quadrant_medians").first())
    assert medians == pytest.approx(
        (ranked_pdf.churn_probability.median(), ranked_pdf.clv.median())
    )
    published_rows = warehouse.read("retention_priority_list").collect()
    assert [
        row.customer_id for row in published_rows
    ] == ranked_pdf.customer_id.tolist()


def make_at_risk_df(spark, probabilities, clv_values):
    rows = [
        (customer_id, risk, clv, risk * clv, None)
        for customer_id, (risk, clv) in enumerate(zip(probabilities, clv_values))
    ]
    numeric_fields = (
        "churn_probability double, clv double, retention_priority_score double"
    )
    return create_local_df(
        spark, rows, f"customer_id bigint, {numeric_fields}, segment_name string"
    )


def test_customer_at_both_medians_is_high_risk_high_value(spark):
    quadrants_df = priority.with_quadrant(
        make_at_risk_df(spark, [0.9, 0.1, 0.5], [100, 900, 500])
    ).orderBy("customer_id")
    expected = [
        "High risk / Low value",
        "Low risk / High value",
        "High risk / High value",
    ]
    assert [row.quadrant for row in quadrants_df.collect()] == expected


def test_churn_only_strategy_misses_high_value_customers(spark):
    customers_df = make_at_risk_df(spark, [0.9, 0.8, 0.3, 0.2], [10, 10, 10000, 10000])
    actual = collect_by_key(
        priority.compare_strategies(customers_df, budget=2), "strategy"
    )
    assert actual["churn_only"][1:] == pytest.approx((2, 10, 17, 0, 1))
    assert actual["priority"][1:] == pytest.approx((2, 10000, 5000, 0, 1))


def test_top_customers_clamps_limit_and_validates_ranking_column(spark):
    customers_df = make_at_risk_df(spark, [0.5] * 60, range(60))
    assert [
        serving.get_top_customers(customers_df, "clv", limit).count()
        for limit in (-3, 7, 999)
    ] == [1, 7, 50]
    with pytest.raises(ValueError, match="not by customer_id"):
        serving.get_top_customers(customers_df, "customer_id")


def test_aggregated_histories_span_partitions_and_preserve_counts(spark):
    aggregated_df = _aggregate_histories(
        spark.range(60_000).selectExpr("id % 3 as frequency", "id % 30000 as recency"),
        "recency",
    )
    assert aggregated_df.rdd.getNumPartitions() >= min(
        3, spark.sparkContext.defaultParallelism
    )
    assert aggregated_df.selectExpr("count(*)", "sum(n)").first() == (30_003, 120_000)
