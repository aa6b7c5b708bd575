"""Build and query the serving table, which holds one row per customer for lookups and dashboards."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from tillmark.functions.aggregates import rate
from tillmark.functions.bands import RISK_BAND_CUTOFFS, risk_band
from tillmark.operators.ordering import with_rank
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.reshape import melt
from tillmark.runtime import collect_bounded, create_local_df

RANKING_COLUMNS = ("retention_priority_score", "churn_probability", "clv")
MAX_LIST_LENGTH = 50
OVERVIEW_DIMENSIONS = ("risk_band", "quadrant", "segment_name")
SEGMENT_MEDIANS = ("clv", "recency_days", "frequency", "tenure_days")
MAX_SEGMENTS = 100_000


def served_customers(
    features_df: DataFrame,
    at_risk_df: DataFrame,
    segments_df: DataFrame,
    band_cutoffs: Sequence[float] = RISK_BAND_CUTOFFS,
) -> DataFrame:
    """Enrich feature rows with risk, value and segment columns, which are null where unknown."""
    return (
        features_df.join(at_risk_df, "customer_id", "left")
        .join(segments_df, "customer_id", "left")
        .withColumn("risk_band", risk_band(col("churn_probability"), band_cutoffs))
    )


def summarise_coverage(serving_df: DataFrame) -> DataFrame:
    """Count all customers and those missing a CLV or a segment."""
    return serving_df.selectExpr(
        "count(*) as n_customers",
        "count_if(clv is null) as n_without_value",
        "count_if(segment_name is null) as n_without_segment",
    )


def look_up_customers(df: DataFrame, customer_ids: Iterable[int]) -> DataFrame:
    """Return the rows for the given customer IDs, ignoring unknown IDs."""
    return df.where(col("customer_id").isin(list(customer_ids)))


def summarise_population(serving_df: DataFrame) -> DataFrame:
    """Aggregate customer count, churn, CLV and value at risk overall and per risk band, quadrant and segment."""
    agg_exprs = [
        count("*").alias("n_customers"),
        rate("is_churned").alias("churn_rate"),
        avg("churn_probability").alias("mean_churn_probability"),
        avg("clv").alias("mean_clv"),
        F.sum("clv").alias("total_clv"),
        F.sum("retention_priority_score").alias("value_at_risk"),
    ]
    group_stats_df = (
        melt(
            serving_df,
            OVERVIEW_DIMENSIONS,
            ["is_churned", *RANKING_COLUMNS],
            as_type="string",
        )
        .where("value is not null")
        .groupBy("feature", "value")
        .agg(*agg_exprs)
    )
    return serving_df.agg(
        lit("all").alias("dimension"), lit("all").alias("group_name"), *agg_exprs
    ).union(group_stats_df)


def get_top_customers(
    serving_df: DataFrame, rank_by: str, limit: int = 10
) -> DataFrame:
    """Return the top customers by one of the ``RANKING_COLUMNS``. ``limit`` is clamped to between 1 and 50."""
    if rank_by not in RANKING_COLUMNS:
        raise ValueError(
            f"customers can be ranked by {', '.join(RANKING_COLUMNS)}, not by {rank_by}"
        )
    order_by = [desc(rank_by), "customer_id"]
    return (
        serving_df.where(col(rank_by).isNotNull())
        .orderBy(*order_by)
        .limit(min(max(limit, 1), MAX_LIST_LENGTH))
        .select(
            lit(rank_by).alias("rank_by"),
            row_number().over(Window.orderBy(*order_by)).alias("list_rank"),
            "customer_id",
            "churn_probability",
            "clv",
            "retention_priority_score",
            "segment_name",
        )
    )


def rank_segment_members(serving_df: DataFrame) -> DataFrame:
    """Return customers that have a segment, with their ``member_rank`` in it by value at risk, nulls last."""
    order_by = [desc_nulls_last("retention_priority_score"), "customer_id"]
    return with_rank(
        serving_df.where("segment_name is not null"),
        ["segment_name"],
        order_by,
        "member_rank",
    )


def look_up_segments(serving_df: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Return one row per requested segment with its size, churn rate and medians, or the valid names if not found.

    Names must match exactly. ``status`` is found, unknown, or no_name for a null or empty request.
    """
    stats_df = (
        serving_df.where("segment_name is not null")
        .groupBy("segment_name")
        .agg(count("*"), rate("is_churned"))
    )
    segment_stats = {
        name: stats
        for name, *stats in collect_bounded(stats_df, MAX_SEGMENTS, "segments")
    }
    members_df = serving_df.where(
        col("segment_name").isin([name for name in names if name in segment_stats])
    )
    quantiles_df = exact_quantiles(
        melt(members_df, SEGMENT_MEDIANS, ["segment_name"]),
        "value",
        2,
        ["segment_name", "feature"],
    )
    medians = {
        (row.segment_name, row.feature): row.quantiles[1]
        for row in quantiles_df.collect()
    }

    def build_result(name: str | None) -> tuple:
        segment_medians = (medians.get((name, feature)) for feature in SEGMENT_MEDIANS)
        if name in segment_stats:
            return "found", *segment_stats[name], *segment_medians, None
        return (
            "unknown" if name else "no_name",
            None,
            None,
            *segment_medians,
            sorted(segment_stats),
        )

    return create_local_df(
        serving_df.sparkSession,
        [
            (request_no, name, *build_result(name))
            for request_no, name in enumerate(names, 1)
        ],
        "request_no int, segment_name string, status string, n_customers bigint, churn_rate double, "
        + "".join(f"median_{feature} double, " for feature in SEGMENT_MEDIANS)
        + "available_segments array<string>",
    )
