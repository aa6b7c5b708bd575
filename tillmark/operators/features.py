"""Point-in-time customer features, computed as of the end of each cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, greatest, lit, when

from tillmark.functions.aggregates import total
from tillmark.functions.exact import (
    MONEY,
    decimal_literal,
    rounded_ratio,
    rounded_sample_std,
)
from tillmark.operators.reshape import broadcast_if_small
from tillmark.settings import DAYS_PER_MONTH, HOME_COUNTRY
from tillmark.sources.schemas import MEASURES

RFM_MEASURES = (
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary_total",
    "monetary_avg_order",
    "orders_last_30d",
    "orders_last_90d",
    "spend_last_90d",
    "spend_ratio_90d",
)
CADENCE_MEASURES = (
    "active_days",
    "avg_interpurchase_days",
    "std_interpurchase_days",
    "purchase_rate_per_month",
)
BASKET_MEASURES = (
    "total_items",
    "avg_items_per_order",
    "distinct_products",
    "avg_unit_price",
    "return_invoices",
    "return_value",
    "return_rate",
)


def per_tenure_month(amount: Column, scale: int, half_even: bool = False) -> Column:
    """Divide an amount by tenure in months, treating ``tenure_days`` as at least 1."""
    days = greatest("tenure_days", lit(1))
    return rounded_ratio(
        amount * decimal_literal(DAYS_PER_MONTH), days, scale, half_even
    )


def _measure_expressions() -> dict[str, Column]:
    n_orders = col("n_orders")
    spend = col("spend")
    items = col("items")
    # The gaps between purchase days sum to the span between the first and last purchase.
    n_gaps = col("active_days") - 1
    span = (col("tenure_days") - col("recency_days")).cast("bigint")
    return {
        "frequency": n_orders,
        "monetary_total": spend.cast(MONEY),
        "monetary_avg_order": rounded_ratio(spend, n_orders, 2),
        "avg_interpurchase_days": rounded_ratio(span, n_gaps, 2),
        "std_interpurchase_days": rounded_sample_std(n_gaps, span, col("squared_gap")),
        "purchase_rate_per_month": per_tenure_month(n_orders, 4),
        "total_items": items,
        "avg_items_per_order": rounded_ratio(items, n_orders, 2),
        "distinct_products": col("new_products"),
        "avg_unit_price": rounded_ratio(spend, items, 4),
        "return_invoices": col("n_credits"),
        "return_value": col("credit_value").cast(MONEY),
        "return_rate": rounded_ratio(col("credit_value"), spend, 4),
        "spend_last_90d": col("recent_spend").cast(MONEY),
        "spend_ratio_90d": rounded_ratio(col("recent_spend"), spend, 4),
    }


def _with_squared_gaps(ledger: DataFrame) -> DataFrame:
    purchase_day = when(col("n_orders") > 0, col("day"))
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff(purchase_day, F.max(purchase_day).over(preceding_window)).cast(
        "bigint"
    )
    return ledger.withColumn("gap", gap).selectExpr(
        *ledger.columns, "gap * gap as squared_gap"
    )


def compute_customer_measures(
    ledger: DataFrame,
    cutoffs: Sequence[date],
    lookback_days: int,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute one row of measures per cutoff and customer with an order in the ``lookback_days`` up to that cutoff.

    The lookback only determines eligibility; measures cover all history up to and including the cutoff, and
    nothing after it. Product and return measures require the activity ledger; the others accept either ledger.
    """
    if "std_interpurchase_days" in measures:
        ledger = _with_squared_gaps(ledger)
    sum_cols = [name for name in ledger.columns if name not in ("customer_id", "day")]
    days_ago = col("days_ago")
    days_since_order = when(col("n_orders") > 0, days_ago)
    expressions = _measure_expressions()
    return (
        ledger.withColumn("cutoff_date", explode(lit(sorted(set(cutoffs)))))
        .withColumn("days_ago", datediff("cutoff_date", "day"))
        .where(days_ago >= 0)
        .groupBy("customer_id", "cutoff_date")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.min(days_since_order).alias("recency_days"),
            F.max(days_since_order).alias("tenure_days"),
            count(days_since_order).alias("active_days"),
            total("n_orders", days_ago < 30).alias("orders_last_30d"),
            total("n_orders", days_ago < 90).alias("orders_last_90d"),
            total("spend", days_ago < 90).alias("recent_spend"),
        )
        .where(col("recency_days") < lookback_days)
        .select(
            "customer_id",
            "cutoff_date",
            *(expressions.get(name, col(name)).alias(name) for name in measures),
        )
    )


def with_country(
    measures: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Add the primary ``country_name`` and ``is_uk``. Customers without a known country are dropped."""
    customer_countries = customers.selectExpr(
        "customer_id", "primary_country_id as country_id"
    )
    return (
        measures.join(customer_countries, "customer_id")
        .join(broadcast_if_small(countries), "country_id")
        .select(
            *measures.columns,
            "country_name",
            (col("country_name") == home_country).alias("is_uk"),
        )
    )


def count_rows_per_cutoff(features: DataFrame) -> DataFrame:
    """Count the rows in each feature snapshot."""
    return features.groupBy("cutoff_date").agg(count("*").alias("n_rows"))
