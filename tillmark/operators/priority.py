"""Prioritise customers for retention by value at risk: churn probability times lifetime value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from tillmark.operators.ordering import with_rank
from tillmark.operators.quantiles import column_medians
from tillmark.operators.reshape import (
    aggregate_to_rows,
    with_group_summary,
    union_by_name,
)
from tillmark.runtime import materialise

CONTACT_BUDGET = 200
QUADRANT_AXES = ("churn_probability", "clv")
STRATEGIES = {"churn_only": "churn_probability", "priority": "retention_priority_score"}


def value_at_risk(
    lifetime_values: DataFrame, churn_probabilities: DataFrame
) -> DataFrame:
    """Inner-join ``clv`` and ``churn_probability`` by customer and add their product as the priority score.

    The result is materialised because every downstream operator reads it more than once.
    """
    joined = lifetime_values.join(churn_probabilities, "customer_id")
    return materialise(
        joined.withColumn("retention_priority_score", expr("churn_probability * clv"))
    )


def quadrant_medians(at_risk: DataFrame) -> dict[str, float | None]:
    """Return the medians used as the high-risk and high-value thresholds. Both are None for empty input."""
    medians = column_medians(at_risk, QUADRANT_AXES)
    return {name: medians.get(name) for name in QUADRANT_AXES}


def with_quadrant(
    at_risk: DataFrame, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add each customer's risk/value ``quadrant``. Values at or above the median are labelled High."""
    medians = medians or quadrant_medians(at_risk)
    risk_label, value_label = (
        when(col(name) >= medians[name], "High").otherwise("Low")
        for name in QUADRANT_AXES
    )
    return at_risk.withColumn(
        "quadrant", concat(risk_label, lit(" risk / "), value_label, lit(" value"))
    )


def with_priority_rank(at_risk: DataFrame) -> DataFrame:
    """Add a 1-based ``priority_rank`` by descending value at risk, breaking ties by ascending customer id."""
    return with_rank(
        at_risk, [], [desc("retention_priority_score"), "customer_id"], "priority_rank"
    )


def summarise_quadrants(customer_quadrants: DataFrame) -> DataFrame:
    """Return the customer count, mean churn probability, mean CLV and total value at risk per quadrant."""
    return customer_quadrants.groupBy("quadrant").agg(
        count("*").alias("n_customers"),
        avg("churn_probability").alias("avg_churn_probability"),
        avg("clv").alias("avg_clv"),
        F.sum("retention_priority_score").alias("total_clv_at_risk"),
    )


def compare_strategies(at_risk: DataFrame, budget: int = CONTACT_BUDGET) -> DataFrame:
    """Compare targeting the top ``budget`` customers by churn probability alone and by value at risk.

    ``n_at_max_probability`` shows how arbitrary the churn-only selection is when calibration ties the top scores.
    """
    contact_lists = union_by_name(
        at_risk.orderBy(desc(column), "customer_id")
        .limit(budget)
        .withColumn("strategy", lit(strategy))
        for strategy, column in STRATEGIES.items()
    )
    selected_customers = contact_lists.groupBy(
        "customer_id", "clv", "retention_priority_score"
    ).agg(
        *(
            bool_or(col("strategy") == strategy).alias(strategy)
            for strategy in STRATEGIES
        )
    )
    rows = [
        {
            "strategy": lit(strategy),
            "n_selected": count_if(strategy),
            "avg_clv": avg(when(col(strategy), col("clv"))),
            "total_clv_at_risk": F.sum(
                when(col(strategy), col("retention_priority_score"))
            ),
            "overlap_pct": 100.0 * count_if(expr(" and ".join(STRATEGIES))) / budget,
        }
        for strategy in STRATEGIES
    ]
    max_probability_count = (
        at_risk.groupBy("churn_probability")
        .count()
        .agg(
            expr(
                "coalesce(max_by(count, churn_probability), 0) as n_at_max_probability"
            )
        )
    )
    return with_group_summary(
        aggregate_to_rows(selected_customers, rows), max_probability_count
    )
