"""Customer lifetime value (CLV) estimates, the retention priority list built on them, and forecast audits.

Every view uses the models most recently published by ``clv_priority_job`` or ``modelling_table_build``, looking in
the warehouse first and then in the data directory. If neither has a fit, it falls back to the deployed parameters.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import DataError
from tillmark.models.lifetime import PurchaseFit, SpendFit, fit_purchases, fit_spend
from tillmark.operators import lifetime, priority
from tillmark.operators.labels import churn_labels, with_churn_label
from tillmark.operators.lifetime import PurchaseParameters, SpendParameters
from tillmark.operators.trade import TRANSACTION_TABLES, purchase_ledger
from tillmark.plans.inputs import load_production_scores, load_transactions
from tillmark.runtime import run_concurrently, create_local_df, materialise
from tillmark.settings import DEFAULT_DEFINITION, TRAINING_CUTOFF, ChurnDefinition
from tillmark.sources.tables import require_tables
from tillmark.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)


def _build_purchase_fit_table(spark: SparkSession, fit: PurchaseFit) -> DataFrame:
    parameters = astuple(fit.parameters) if fit.parameters else [None] * 4
    schema = "n_customers bigint, r double, alpha double, a double, b double, objective double"
    return create_local_df(
        spark, [(fit.n_customers, *parameters, fit.objective)], schema
    )


def _build_spend_fit_table(spark: SparkSession, fit: SpendFit) -> DataFrame:
    parameters = astuple(fit.parameters) if fit.parameters else [None] * 3
    schema = "n_repeat_customers bigint, p double, q double, v double, objective double, frequency_value_corr double"
    return create_local_df(
        spark,
        [
            (
                fit.n_repeat_customers,
                *parameters,
                fit.objective,
                fit.frequency_value_corr,
            )
        ],
        schema,
    )


def build_value_model_tables(
    spark: SparkSession, purchases: PurchaseFit, spend: SpendFit
) -> dict[str, DataFrame]:
    """Return both model fits as DataFrames, keyed by the table names that ``load_value_models`` reads."""
    return {
        "purchase_model": _build_purchase_fit_table(spark, purchases),
        "spend_model": _build_spend_fit_table(spark, spend),
    }


def load_value_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[PurchaseParameters | None, SpendParameters | None]:
    """Load the published parameters of both models, falling back to the deployed ones if no fit is published."""
    releases = (
        Warehouse(spark, directory).latest()
        for directory in (warehouse_dir, data_dir)
        if directory
    )
    model_release = next(
        (release for release in releases if release.has("purchase_model")), None
    )
    if model_release is None:
        return lifetime.DEPLOYED_PURCHASES, lifetime.DEPLOYED_SPEND

    def read_parameters(table: str, params_cls: type):
        row = model_release.read(table).first()
        return (
            None
            if row.objective is None
            else params_cls(*(row[field.name] for field in fields(params_cls)))
        )

    return read_parameters("purchase_model", PurchaseParameters), read_parameters(
        "spend_model", SpendParameters
    )


def clv_summary(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Aggregate each customer's purchase days up to and including the cutoff into CLV model inputs."""
    ledger = purchase_ledger(
        load_transactions(spark, data_dir), cutoff + timedelta(days=1)
    )
    return lifetime.build_purchase_histories(ledger, cutoff)


def purchase_model_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the BG/NBD model of purchase frequency and customer dropout."""
    return _build_purchase_fit_table(
        spark, fit_purchases(clv_summary(spark, data_dir, cutoff))
    )


def spend_model_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the Gamma-Gamma model of spend per purchase on repeat customers."""
    return _build_spend_fit_table(
        spark, fit_spend(materialise(clv_summary(spark, data_dir, cutoff)))
    )


def clv_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast every customer's purchases and value over six months."""
    return lifetime.predict_lifetime_values(
        clv_summary(spark, data_dir, cutoff),
        *load_value_models(spark, data_dir, warehouse_dir),
    )


def clv_histogram(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build a CLV histogram with logarithmic bins to show how concentrated customer value is."""
    return lifetime.value_histogram(
        clv_estimate(spark, data_dir, cutoff, warehouse_dir)
    )


def scored_value_at_risk(
    spark: SparkSession, data_dir: str, cutoff: date, warehouse_dir: str | None
) -> DataFrame:
    """Return each scored customer's churn probability, CLV and value at risk (the product of the two)."""
    clv_df = clv_estimate(spark, data_dir, cutoff, warehouse_dir).select(
        "customer_id", "clv"
    )
    at_risk = priority.value_at_risk(
        clv_df, load_production_scores(spark, data_dir, cutoff)
    )
    return at_risk.select(
        "customer_id", "churn_probability", "clv", "retention_priority_score"
    )


def retention_priority_list(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank all scored customers by value at risk and assign each to a risk/value quadrant."""
    at_risk = scored_value_at_risk(spark, data_dir, cutoff, warehouse_dir)
    return priority.with_priority_rank(priority.with_quadrant(at_risk))


def quadrant_summary(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarise value at risk by risk/value quadrant."""
    at_risk = scored_value_at_risk(spark, data_dir, cutoff, warehouse_dir)
    return priority.summarise_quadrants(priority.with_quadrant(at_risk))


def targeting_comparison(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    budget: int = priority.CONTACT_BUDGET,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare the value captured when targeting customers by churn probability versus by value at risk."""
    return priority.compare_strategies(
        scored_value_at_risk(spark, data_dir, cutoff, warehouse_dir), budget
    )


def clv_priority_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Refit both value models, estimate CLV for every scored customer and publish the ranked retention list."""
    require_tables(spark, data_dir, *TRANSACTION_TABLES, "churn_scores")
    histories = materialise(clv_summary(spark, data_dir, cutoff))
    purchase_fit, spend_fit = run_concurrently(
        spark, lambda: fit_purchases(histories), lambda: fit_spend(histories)
    )

    clv_df = lifetime.predict_lifetime_values(
        histories, purchase_fit.parameters, spend_fit.parameters
    )
    churn_scores = load_production_scores(spark, data_dir, cutoff)
    at_risk = priority.value_at_risk(clv_df, churn_scores).select(
        "customer_id",
        "churn_probability",
        *clv_df.columns[1:],
        "retention_priority_score",
    )
    medians = priority.quadrant_medians(at_risk)
    ranked = priority.with_priority_rank(priority.with_quadrant(at_risk, medians))
    without_history = churn_scores.join(histories, "customer_id", "left_anti")
    release = Warehouse(spark, warehouse_dir).publish(
        Replace(
            "retention_priority_list", ranked.orderBy("priority_rank"), as_csv=True
        ),
        **build_value_model_tables(spark, purchase_fit, spend_fit),
        quadrant_medians=create_local_df(
            spark,
            [medians.values()],
            "median_churn_probability double, median_clv double",
        ),
        scored_without_history=without_history,
        quadrant_summary=priority.summarise_quadrants(ranked),
        targeting_comparison=priority.compare_strategies(ranked),
    )
    log.info(
        "left out %d scored customers without a purchase history",
        release.read("scored_without_history").count(),
    )
    return ranked


def _load_forecasts_with_actuals(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition,
    warehouse_dir: str | None,
) -> DataFrame:
    ledger = materialise(
        purchase_ledger(load_transactions(spark, data_dir), definition.outcome_end)
    )
    return lifetime.forecasts_with_actuals(
        ledger, definition, *load_value_models(spark, data_dir, warehouse_dir)
    )


def spend_forecast_audit(
    spark: SparkSession,
    data_dir: str,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare forecast and actual spend per purchase, separately for repeat and one-time buyers."""
    return lifetime.evaluate_spend_forecasts(
        _load_forecasts_with_actuals(spark, data_dir, definition, warehouse_dir)
    )


def forecast_audit_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Compare forecast and actual purchases over the horizon, by decile.

    The audit is only valid if it uses the same population and outcome window as the churn labels, so it raises
    ``DataError`` if the number of customers without a sale differs from the number labelled as churned.
    """
    transactions = load_transactions(spark, data_dir)
    forecasts, n_churned = run_concurrently(
        spark,
        lambda: _load_forecasts_with_actuals(
            spark, data_dir, definition, warehouse_dir
        ),
        lambda: churn_labels(transactions, [definition]).where("is_churned").count(),
    )
    labelled_forecasts = materialise(
        with_churn_label(forecasts, transactions.invoices, [definition])
    )
    boundary_counts = labelled_forecasts.selectExpr(
        "count_if(is_churned) as n_no_sale",
        "count_if(not is_churned and actual_purchases = 0) as n_retained_without_merchandise",
    )
    n_no_sale, n_without_merchandise = boundary_counts.first()
    if n_no_sale != n_churned:
        raise DataError(
            f"the audit finds {n_no_sale} customers without a sale, but {n_churned} are labelled churned"
        )
    log.info("%d retained customers bought no merchandise", n_without_merchandise)

    release = Warehouse(spark, warehouse_dir).publish(
        purchase_forecast_audit=lifetime.evaluate_purchase_forecasts(
            labelled_forecasts
        ),
        spend_forecast_audit=lifetime.evaluate_spend_forecasts(labelled_forecasts),
        label_boundary_check=boundary_counts,
    )
    return release.read("purchase_forecast_audit")
