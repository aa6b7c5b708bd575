"""Customer serving table (features, churn risk, CLV and segment per eligible customer) and the views built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.bands import RISK_BAND_CUTOFFS
from tillmark.operators import features, lifetime, priority, segments, serving
from tillmark.operators.guards import require_unique
from tillmark.operators.labels import with_churn_label
from tillmark.operators.reshape import union_by_name
from tillmark.operators.trade import TransactionTables, activity_ledger, purchase_ledger
from tillmark.plans.inputs import load_production_scores
from tillmark.plans.snapshots import STORE_TABLES
from tillmark.plans.value import scored_value_at_risk, load_value_models
from tillmark.runtime import run_concurrently, map_concurrently, materialise
from tillmark.settings import DEFAULT_DEFINITION, TRAINING_CUTOFF, ChurnDefinition
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Warehouse

SERVED_MEASURES = ("recency_days", "frequency", "monetary_total", "tenure_days")
# The two extra measures are also persisted in the serving table because the segment profiles need them.
PROFILE_MEASURES = (*SERVED_MEASURES, "distinct_products", "spend_ratio_90d")
SERVED_COLUMNS = (
    "customer_id",
    "country_name",
    *SERVED_MEASURES,
    "is_churned",
    "churn_probability",
    "risk_band",
    "clv",
    "retention_priority_score",
    "quadrant",
    "segment_name",
)

# Default segment lookups: a valid name, the same name in the wrong case, and a null.
EXAMPLE_REQUESTS = ("Regulars", "regulars", None)


def _build_serving_inputs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    definition: ChurnDefinition,
    measures: Sequence[str],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return labelled features, value at risk and CRM segments. The first two share one scan of the invoice lines."""
    *transactions, customers, countries, crm_segments, _ = read_tables(
        spark, data_dir, *STORE_TABLES, "crm_segments", "churn_scores"
    )
    transactions = TransactionTables(*transactions)
    build_ledger = (
        activity_ledger
        if set(measures) & set(features.BASKET_MEASURES)
        else purchase_ledger
    )
    ledger = materialise(build_ledger(transactions, definition.history_end))

    snapshot = features.compute_customer_measures(
        ledger, [definition.cutoff], definition.lookback_days, measures
    )
    labelled = with_churn_label(
        snapshot.drop("cutoff_date"), transactions.invoices, [definition]
    )
    histories = lifetime.build_purchase_histories(ledger, definition.cutoff)
    clv_df = lifetime.predict_lifetime_values(
        histories, *load_value_models(spark, data_dir, warehouse_dir)
    )
    churn_scores = load_production_scores(spark, data_dir, definition.cutoff)
    at_risk = priority.value_at_risk(clv_df.select("customer_id", "clv"), churn_scores)
    return features.with_country(labelled, customers, countries), at_risk, crm_segments


def served_customer_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    band_cutoffs: Sequence[float] = RISK_BAND_CUTOFFS,
) -> DataFrame:
    """Publish one validated row per eligible customer with features, churn risk, CLV and segment.

    The table is sorted by ``customer_id`` so that point lookups can skip unrelated files and row groups.
    """
    snapshot, at_risk, crm_segments = _build_serving_inputs(
        spark, data_dir, warehouse_dir, definition, PROFILE_MEASURES
    )
    snapshot, quadrants = run_concurrently(
        spark, lambda: materialise(snapshot), lambda: priority.with_quadrant(at_risk)
    )
    sources = {
        "the features": snapshot,
        "the retention list": quadrants,
        "crm_segments": crm_segments,
    }
    map_concurrently(
        spark,
        lambda name: require_unique(sources[name], ["customer_id"], name),
        sources,
    )

    served = serving.served_customers(snapshot, quadrants, crm_segments, band_cutoffs)
    output_df = served.select(
        *dict.fromkeys([*SERVED_COLUMNS, *PROFILE_MEASURES])
    ).orderBy("customer_id")
    release = Warehouse(spark, warehouse_dir).publish(
        served_customers=output_df,
        served_coverage=serving.summarise_coverage(served),
        basis=definition,
    )
    return release.read("served_customers").select(*SERVED_COLUMNS)


def _get_served_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    definition: ChurnDefinition,
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns`` from the definition's serving table, or compute only those columns if it is not published."""
    release = Warehouse(spark, warehouse_dir or data_dir).latest()
    if release.has("served_customers", basis=definition):
        return release.read("served_customers").select(*columns)
    measures = [name for name in PROFILE_MEASURES if name in columns]
    snapshot, at_risk, crm_segments = _build_serving_inputs(
        spark, data_dir, warehouse_dir, definition, measures
    )
    priorities = priority.with_quadrant(at_risk) if "quadrant" in columns else at_risk
    return materialise(
        serving.served_customers(snapshot, priorities, crm_segments).select(*columns)
    )


def population_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Aggregate customer counts, churn and value, overall and by risk band, quadrant and segment."""
    columns = ("is_churned", *serving.RANKING_COLUMNS, *serving.OVERVIEW_DIMENSIONS)
    return serving.summarise_population(
        _get_served_table(spark, data_dir, warehouse_dir, definition, columns)
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    rank_by: Sequence[str] = serving.RANKING_COLUMNS,
    length: int = 10,
) -> DataFrame:
    """Return the top customers for each ``rank_by`` column (by default value at risk, churn probability and CLV)."""
    columns = ("customer_id", "segment_name", *serving.RANKING_COLUMNS)
    served = _get_served_table(spark, data_dir, warehouse_dir, definition, columns)
    return union_by_name(
        serving.get_top_customers(served, column, length) for column in rank_by
    )


def segment_member_lists(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Rank all members of each marketing segment by contact priority."""
    detail_cols = (
        "churn_probability",
        "clv",
        "retention_priority_score",
        *SERVED_MEASURES,
        "country_name",
    )
    served = _get_served_table(
        spark,
        data_dir,
        warehouse_dir,
        definition,
        ("customer_id", "segment_name", *detail_cols),
    )
    return serving.rank_segment_members(served).select(
        "customer_id", "segment_name", "member_rank", *detail_cols
    )


def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Profile each marketing segment with churn metrics and feature statistics relative to the other segments."""
    columns = (
        "segment_name",
        "is_churned",
        "churn_probability",
        "clv",
        *PROFILE_MEASURES,
    )
    members = _get_served_table(
        spark, data_dir, warehouse_dir, definition, columns
    ).where("segment_name is not null")
    churn_metrics = {
        "churn_rate": col("is_churned"),
        "mean_churn_probability": col("churn_probability"),
    }
    return segments.profile_segments(
        members, "segment_name", (*PROFILE_MEASURES, "clv"), churn_metrics
    )


def segment_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    segment_names: Sequence[str | None] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Profile the requested segments. For an unknown or null name, return the valid names instead of raising."""
    columns = ("segment_name", "is_churned", *serving.SEGMENT_MEDIANS)
    return serving.look_up_segments(
        _get_served_table(spark, data_dir, warehouse_dir, definition, columns),
        segment_names,
    )


def segment_quadrant_agreement(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate segments and quadrants. Low agreement means segments carry information that quadrants do not."""
    crm_segments = read_table(spark, data_dir, "crm_segments").where(
        "segment_name is not null"
    )
    quadrants = priority.with_quadrant(
        scored_value_at_risk(spark, data_dir, cutoff, warehouse_dir)
    )
    return segments.agreement_table(
        quadrants.join(crm_segments, "customer_id"), "segment_name", "quadrant"
    )
