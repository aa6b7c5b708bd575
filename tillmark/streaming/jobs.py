"""Streaming jobs. Each processes the files that arrived since its last run and returns its output table."""

from __future__ import annotations

from datetime import date
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillmark.operators.normalise import clean_valid_lines, rejected_lines
from tillmark.operators.reshape import broadcast_if_small
from tillmark.operators.trade import (
    build_orders,
    aggregate_merchandise_by_invoice,
    orders,
    filter_sales,
)
from tillmark.plans.inputs import load_logged_scores, load_transactions
from tillmark.runtime import materialise
from tillmark.settings import DEFAULT_DEFINITION, LAST_TRADING_DAY, TRAINING_CUTOFF
from tillmark.sources.tables import DEFAULT_FILES_PER_BATCH, read_table, stream_table
from tillmark.sources.warehouse import Replace, Upsert, Warehouse
from tillmark.streaming import aggregations
from tillmark.streaming.runner import (
    run_available_now,
    build_foreach_batch_writer,
    upsert_customer_summaries,
    upserts,
)

QUARANTINE_FOLDER = "live_rejected_lines"


def stream_invoice_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert one row per invoice from raw lines, including late arrivals, and quarantine the rejected lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_lines = stream_table(spark, data_dir, "raw_lines", files_per_batch)
    quarantine_path = warehouse.folder.path(QUARANTINE_FOLDER)
    quarantine_writer = (
        rejected_lines(raw_lines)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
    )
    invoice_writer = upserts(
        aggregations.aggregate_invoice_totals(clean_valid_lines(raw_lines)),
        warehouse,
        "live_invoices",
        ["invoice_no"],
    )
    run_available_now(
        warehouse, live_invoices=invoice_writer, live_rejected_lines=quarantine_writer
    )
    return warehouse.read("live_invoices")


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update each customer's order count, spend and last purchase as the lines of stored invoices arrive.

    The streaming state holds one total per invoice, so an order counts once even if its lines span micro-batches.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = load_transactions(spark, data_dir)
    warehouse.declare(
        "live_customers", aggregations.customer_totals(orders(transactions)).schema
    )

    def update_customer_totals(batch_df: DataFrame) -> None:
        orders_upsert = Upsert(
            "live_orders",
            build_orders(batch_df, filter_sales(transactions.invoices)),
            ["customer_id", "invoice_no"],
        )
        upsert_customer_summaries(
            warehouse, orders_upsert, "live_customers", aggregations.customer_totals
        )

    lines = stream_table(spark, data_dir, "invoice_lines", files_per_batch)
    run_available_now(
        warehouse,
        live_customers=build_foreach_batch_writer(
            aggregate_merchandise_by_invoice(lines, transactions.products),
            update_customer_totals,
        ),
    )
    return warehouse.read("live_customers")


def stream_churn_lapses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    as_of: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Update each customer's activity sessions and flag those that had lapsed by ``as_of``.

    A new invoice replaces all of its customer's sessions, since a late-arriving invoice can merge two of them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    max_gap_days = DEFAULT_DEFINITION.horizon_days
    static_periods = aggregations.aggregate_activity_periods(
        read_table(spark, data_dir, "invoices"), max_gap_days
    )
    warehouse.declare(
        "live_spells",
        aggregations.sessionize_periods(static_periods, max_gap_days).schema,
    )

    def update_sessions(batch_df: DataFrame) -> None:
        periods_upsert = Upsert("live_periods", batch_df, ["customer_id", "period"])
        upsert_customer_summaries(
            warehouse,
            periods_upsert,
            "live_spells",
            lambda periods: aggregations.sessionize_periods(periods, max_gap_days),
        )

    invoices = stream_table(spark, data_dir, "invoices", files_per_batch)
    run_available_now(
        warehouse,
        live_spells=build_foreach_batch_writer(
            aggregations.aggregate_activity_periods(invoices, max_gap_days),
            update_sessions,
        ),
    )
    return aggregations.with_lapse_status(
        warehouse.read("live_spells"), max_gap_days, as_of
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update daily counts of raw lines with a missing customer or description, or a non-positive quantity or price."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_counts = aggregations.aggregate_daily_quality(
        stream_table(spark, data_dir, "raw_lines", files_per_batch)
    )
    run_available_now(
        warehouse,
        large_state=False,
        live_quality=upserts(daily_counts, warehouse, "live_quality", ["trade_day"]),
    )
    return warehouse.read("live_quality")


def _freeze_new_references(
    warehouse: Warehouse, reference_scores: DataFrame
) -> list[dict[str, int]]:
    """Freeze reference bins for models that have none as a new cohort, and return every cohort's partition spec."""
    snapshot = warehouse.latest()
    cohorts = list(
        takewhile(
            lambda cohort: snapshot.has("reference_score_edges", cohort),
            ({"cohort": n} for n in count()),
        )
    )
    if cohorts:
        existing_edges = broadcast_if_small(snapshot.read("reference_score_edges"))
        reference_scores = reference_scores.join(
            existing_edges, "model_name", "left_anti"
        )
    new_model_scores = materialise(reference_scores)
    if not (cohorts and new_model_scores.isEmpty()):
        cohorts.append({"cohort": len(cohorts)})
        edges = broadcast_if_small(
            aggregations.compute_reference_bin_edges(new_model_scores)
        )
        warehouse.publish(
            Replace("reference_score_edges", edges, cohorts[-1]),
            Replace(
                "reference_score_bins",
                aggregations.count_scores_by_bin(new_model_scores, edges),
                cohorts[-1],
            ),
        )
    return cohorts


def stream_prediction_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    reference: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Update each scoring run's drift from the reference run as scores are logged.

    A model's bins are frozen by the first run that finds its reference scores, because the streaming counts depend on
    them. Models frozen together form a cohort and share a stream, which starts at the first file. A model added
    later therefore loses none of the scores that were logged before its reference scores.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cohorts = _freeze_new_references(
        warehouse, load_logged_scores(spark, data_dir, reference)
    )
    scores = stream_table(spark, data_dir, "churn_scores", files_per_batch).where(
        "score is not null"
    )

    def build_drift_writer(cohort: dict[str, int]) -> DataStreamWriter:
        edges = broadcast_if_small(warehouse.read("reference_score_edges", cohort))
        reference_counts = warehouse.read("reference_score_bins", cohort)

        def build_drift_replacement(counts: DataFrame) -> Replace:
            return Replace(
                "live_score_drift",
                aggregations.compute_drift_by_bin(counts, reference_counts, edges),
                cohort,
            )

        warehouse.declare(
            "live_score_drift", build_drift_replacement(reference_counts).rows.schema
        )
        cohort_scores = scores.join(edges, "model_name", "left_semi").dropDuplicates(
            ["customer_id", "cutoff_date", "model_name"]
        )
        return build_foreach_batch_writer(
            aggregations.count_scores_by_bin(cohort_scores, edges),
            lambda batch_df: warehouse.publish(build_drift_replacement(batch_df)),
            "complete",
        )

    run_available_now(
        warehouse,
        **{
            f"live_score_drift_{cohort['cohort']}": build_drift_writer(cohort)
            for cohort in cohorts
        },
    )
    return warehouse.read("live_score_drift")
