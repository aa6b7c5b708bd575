"""Churn labels. This is the only module that reads post-cutoff data, and only to check whether a sale exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from tillmark.operators.trade import TransactionTables, orders, filter_sales
from tillmark.settings import ChurnDefinition

LABEL_KEY = ["customer_id", "cutoff_date", "horizon_days"]


def _expand_by_definition(
    df: DataFrame, definitions: Sequence[ChurnDefinition]
) -> DataFrame:
    """Explode each row into one per definition and add ``days_after``, the days from the cutoff to ``day``."""
    definition_structs = [
        struct(
            lit(definition.cutoff).alias("cutoff_date"),
            lit(definition.horizon_days).alias("horizon_days"),
            lit(definition.lookback_days).alias("eligibility_lookback_days"),
        )
        for definition in definitions
    ]
    return df.select("*", inline(array(*definition_structs))).withColumn(
        "days_after", datediff("day", "cutoff_date")
    )


def _get_retained_customers(
    invoices: DataFrame, definitions: Sequence[ChurnDefinition]
) -> DataFrame:
    start = min(d.history_end for d in definitions)
    end = max(d.outcome_end for d in definitions)
    outcome_sales = _expand_by_definition(
        filter_sales(invoices, start, end), definitions
    )
    return (
        outcome_sales.where("days_after between 1 and horizon_days")
        .select(LABEL_KEY)
        .distinct()
    )


def with_churn_label(
    df: DataFrame, invoices: DataFrame, definitions: Sequence[ChurnDefinition]
) -> DataFrame:
    """Add ``is_churned``, which is true if the customer has no sale, merchandise or otherwise, within the horizon.

    ``df`` must have ``customer_id``, plus ``cutoff_date`` and ``horizon_days`` where those vary across definitions.
    """
    join_keys = [name for name in LABEL_KEY if name in df.columns]
    retained = _get_retained_customers(invoices, definitions).select(
        *join_keys, lit(True).alias("came_back")
    )
    return df.join(retained, join_keys, "left").selectExpr(
        *df.columns, "came_back is null as is_churned"
    )


def churn_labels(
    trade: TransactionTables, definitions: Sequence[ChurnDefinition]
) -> DataFrame:
    """Build one label per definition and eligible customer in a single pass over the invoice lines."""
    start = min(d.eligible_from for d in definitions)
    end = max(d.history_end for d in definitions)
    order_days = orders(trade, start, end).selectExpr(
        "customer_id", "order_date as day"
    )
    return labels_from_purchases(order_days, trade.invoices, definitions)


def labels_from_purchases(
    purchases: DataFrame, invoices: DataFrame, definitions: Sequence[ChurnDefinition]
) -> DataFrame:
    """Build churn labels from merchandise purchases, given as rows of ``customer_id`` and ``day``."""
    eligible = (
        _expand_by_definition(purchases, definitions)
        .where("days_after <= 0 and days_after > -eligibility_lookback_days")
        .select(*LABEL_KEY, "eligibility_lookback_days")
        .distinct()
    )
    return with_churn_label(eligible, invoices, definitions)


def label_distribution(labels: DataFrame) -> DataFrame:
    """Compute the customer count, churn rate and class imbalance for each cutoff and horizon."""
    n_churned = count_if("is_churned")
    n_retained = count_if(~col("is_churned"))
    return labels.groupBy("cutoff_date", "horizon_days").agg(
        count("*").alias("n_customers"),
        n_churned.alias("n_churned"),
        (100.0 * n_churned / count("*")).alias("churn_rate_pct"),
        try_divide(greatest(n_churned, n_retained), least(n_churned, n_retained)).alias(
            "imbalance_ratio"
        ),
    )


def select_labels(labels: DataFrame, definition: ChurnDefinition) -> DataFrame:
    """Select ``customer_id`` and ``is_churned`` for one definition. The horizon filter prevents duplicate customers."""
    condition = (col("cutoff_date") == definition.cutoff) & (
        col("horizon_days") == definition.horizon_days
    )
    return labels.where(condition).select("customer_id", "is_churned")


def training_table(
    features: DataFrame, labels: DataFrame, definition: ChurnDefinition
) -> DataFrame:
    """Inner join the features at a definition's cutoff to its labels, adding ``is_churned``."""
    return features.where(col("cutoff_date") == definition.cutoff).join(
        select_labels(labels, definition), "customer_id"
    )
