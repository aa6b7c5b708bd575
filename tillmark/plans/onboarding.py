"""End-to-end onboarding pipelines, from a new shop's raw export to training data, scores and the serving table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.functions.exact import MONEY
from tillmark.models.lifetime import fit_purchases, fit_spend
from tillmark.operators import features, labels, lifetime
from tillmark.operators.reshape import union_by_name
from tillmark.operators.splits import with_split
from tillmark.operators.trade import TransactionTables, activity_ledger
from tillmark.plans import ingest, snapshots
from tillmark.plans.segmentation import segmentation_job
from tillmark.plans.serving import served_customer_table
from tillmark.plans.training import population_batch_scoring
from tillmark.plans.value import build_value_model_tables
from tillmark.runtime import run_concurrently, materialise
from tillmark.settings import (
    COMPARISON_CUTOFF,
    DEFAULT_DEFINITION,
    FINAL_MODEL,
    ChurnDefinition,
)
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Warehouse


def raw_to_feature_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    skip_build: bool = False,
    skip_load: bool = False,
    expected_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load the raw export, build features and labels, validate them and export one training table.

    Each stage publishes its output before the next begins. ``skip_build`` resumes from the staged lines.
    ``skip_load`` resumes from the loaded tables, which is also a cheap way to add another cutoff.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not (skip_build or skip_load):
        ingest.stage_export(read_table(spark, data_dir, "raw_lines"), warehouse)
    load_release = warehouse.latest() if skip_load else ingest.load_staged(warehouse)

    store_tables = [load_release.read(name) for name in snapshots.STORE_TABLES]
    snapshot_release = snapshots.publish_snapshots(
        store_tables, warehouse, definition, [definition.cutoff]
    )

    def export_training_data() -> DataFrame:
        training_df = snapshots.read_training_table(snapshot_release, definition)
        return snapshots.export_training_table(training_df, warehouse, definition)

    def publish_validation_reports() -> None:
        *transactions, customers, _ = store_tables
        snapshot = snapshot_release.read("customer_features"), snapshot_release.read(
            "churn_labels"
        )
        reports = snapshots.build_validation_reports(
            TransactionTables(*transactions),
            customers,
            *snapshot,
            definition,
            expected_rows,
        )
        warehouse.publish(**reports)

    exported_df, *_ = run_concurrently(
        spark,
        export_training_data,
        publish_validation_reports,
        lambda: warehouse.publish(**snapshots.build_snapshot_reports(snapshot_release)),
    )
    return exported_df


def _compute_account_values(
    ledger: DataFrame, training_cutoff: date, cutoffs: Sequence[date]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fit lifetime value models on the shop's history and return customer values per cutoff and the model tables."""
    spark = ledger.sparkSession
    histories = materialise(lifetime.build_purchase_histories(ledger, training_cutoff))
    fits = run_concurrently(
        spark, lambda: fit_purchases(histories), lambda: fit_spend(histories)
    )
    account_values = union_by_name(
        lifetime.predict_lifetime_values(
            lifetime.build_purchase_histories(ledger, cutoff),
            *(fit.parameters for fit in fits),
        ).select(
            "customer_id",
            lit(cutoff).alias("cutoff_date"),
            col("clv").try_cast(MONEY).alias("account_value"),
        )
        for cutoff in cutoffs
    )
    return account_values, build_value_model_tables(spark, *fits)


def modelling_table_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    current: date = COMPARISON_CUTOFF,
) -> DataFrame:
    """Publish a shop's features, account values and labels using the partner table schemas.

    Every modelling job can then use the warehouse as its ``data_dir``. A stratified 20% of the labelled
    customers forms the holdout set, and a second snapshot at ``current`` is used for drift reports.
    """
    *transactions, customers, countries = read_tables(
        spark, data_dir, *snapshots.STORE_TABLES
    )
    transactions = TransactionTables(*transactions)
    cutoffs = sorted({definition.cutoff, current})
    ledger = materialise(activity_ledger(transactions, cutoffs[-1] + timedelta(days=1)))
    measures = features.compute_customer_measures(
        ledger, cutoffs, definition.lookback_days
    )
    labels_df = labels.labels_from_purchases(
        ledger.where("n_orders > 0"), transactions.invoices, [definition]
    )
    (account_values, model_tables), split_df = run_concurrently(
        spark,
        lambda: _compute_account_values(ledger, definition.cutoff, cutoffs),
        lambda: with_split(labels_df),
    )
    features_df = (
        features.with_country(measures, customers, countries)
        .join(account_values, ["customer_id", "cutoff_date"], "left")
        .join(split_df.select("customer_id", "split_name"), "customer_id", "left")
        .withColumn("is_holdout", col("split_name").eqNullSafe("test"))
    )
    release = Warehouse(spark, warehouse_dir).publish(
        partner_features=features_df.drop("split_name"),
        partner_labels=split_df.drop("split_name"),
        **model_tables,
    )
    return release.read("partner_features")


def raw_to_served_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Build a new shop's serving table from its raw export, training its own churn, value and segmentation models.

    Scores and segments are published under the input table names, alongside the value models, so the evaluation,
    drift and retention reports can also run on the warehouse and stay consistent with the serving table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    shop_dir = warehouse.folder.location
    ingest.stage_export(read_table(spark, data_dir, "raw_lines"), warehouse)
    ingest.load_staged(warehouse)
    modelling_table_build(spark, shop_dir, shop_dir, definition)

    scores = population_batch_scoring(spark, shop_dir, shop_dir, definition)
    segments = segmentation_job(spark, shop_dir, shop_dir, definition).select(
        "customer_id", "segment_name"
    )
    warehouse.publish(
        churn_scores=scores.selectExpr(
            "customer_id",
            "cutoff_date",
            f"'{FINAL_MODEL}' as model_name",
            "churn_probability as score",
        ),
        crm_segments=segments,
    )
    return served_customer_table(spark, shop_dir, shop_dir, definition)
