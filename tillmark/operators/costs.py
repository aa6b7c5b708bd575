"""Cost-benefit analysis of retention contact thresholds. Costs use decimals so that ties compare exactly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tillmark.operators.evaluation import confusion_by_threshold
from tillmark.operators.quantiles import column_medians

THRESHOLD_PERCENTS = range(5, 96)
DEFAULT_PERCENT = 50

_AMOUNT_TYPE = "decimal(21,6)"


@dataclass(frozen=True)
class Scenario:
    """A retention offer, defined by its cost per contact and the fraction of contacted churners it retains."""

    name: str
    contact_cost: float
    success_rate: float


SCENARIOS = (
    Scenario("primary", 15, 0.25),
    Scenario("cheap", 2, 0.12),
    Scenario("expensive", 120, 0.20),
)


def median_customer_value(features: DataFrame) -> float | None:
    """Estimate a retained customer's value as the median spend to date, or None if there are no customers."""
    return column_medians(features, ["monetary_total"]).get("monetary_total")


def _exact_sweep(
    scored: DataFrame, customer_value: float | None, scenarios: Sequence[Scenario]
) -> DataFrame:
    scenario_structs = [
        struct(
            lit(scenario.name).alias("scenario"),
            lit(scenario.contact_cost).cast(_AMOUNT_TYPE).alias("contact_cost"),
            (lit(customer_value).cast("double") * scenario.success_rate)
            .cast(_AMOUNT_TYPE)
            .alias("saving"),
        )
        for scenario in scenarios
    ]
    total_contact_cost = col("contact_cost") * expr("cast(tp + fp as decimal(14,0))")
    return (
        confusion_by_threshold(scored, [], THRESHOLD_PERCENTS)
        .select(inline(array(*scenario_structs)), "*")
        .withColumn(
            "total_cost",
            total_contact_cost + expr("saving * cast(fn - tp as decimal(14,0))"),
        )
        .withColumn(
            "net_value", expr("saving * cast(tp + fn as decimal(14,0)) - total_cost")
        )
        .drop("contact_cost", "saving")
    )


def sweep_thresholds(
    scored: DataFrame,
    customer_value: float | None,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Compute ``total_cost`` and ``net_value`` (relative to no contact) per scenario and threshold.

    Every contact incurs a cost. A true positive earns the expected saving and a false negative forfeits it.
    """
    as_doubles = {
        name: col(name).cast("double") for name in ("total_cost", "net_value")
    }
    return _exact_sweep(scored, customer_value, scenarios).withColumns(as_doubles)


def select_min_cost_thresholds(
    scored: DataFrame,
    customer_value: float | None,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Return each scenario's minimum-cost threshold (the lowest if tied) and its gain over the 50% default."""
    return (
        _exact_sweep(scored, customer_value, scenarios)
        .withColumn("flagged_share", expr("try_divide(tp + fp, tp + fp + fn + tn)"))
        .dropna(subset=["total_cost", "flagged_share"])
        .groupBy("scenario")
        .agg(
            F.min(
                struct("total_cost", "threshold_pct", "net_value", "flagged_share")
            ).alias("best"),
            F.max(
                when(col("threshold_pct") == DEFAULT_PERCENT, col("total_cost"))
            ).alias("default_cost"),
        )
        .selectExpr(
            "scenario",
            "best.threshold_pct",
            "double(best.total_cost) as total_cost",
            "double(best.net_value) as net_value",
            "double(default_cost - best.total_cost) as gain_over_default",
            "best.flagged_share",
        )
    )
