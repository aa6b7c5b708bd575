"""Point-in-time features and churn labels for the store's customers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillmark.errors import DataError
from tillmark.functions.aggregates import rate
from tillmark.operators import features, labels, validation
from tillmark.operators.guards import require_unique
from tillmark.operators.restatement import diff_snapshots
from tillmark.operators.trade import (
    TRANSACTION_TABLES,
    TransactionTables,
    activity_ledger,
    build_credit_notes,
    orders,
    purchase_ledger,
)
from tillmark.plans.ingest import merge_deliveries
from tillmark.plans.inputs import load_transactions
from tillmark.runtime import kept_on_disk, materialise
from tillmark.settings import (
    COMPARISON_CUTOFF,
    DEFAULT_DEFINITION,
    TRAINING_CUTOFF,
    ChurnDefinition,
)
from tillmark.sources.tables import read_tables
from tillmark.sources.warehouse import Snapshot, Replace, ReplaceSlices, Warehouse

log = logging.getLogger(__name__)

STORE_TABLES = (*TRANSACTION_TABLES, "customers", "countries")

MONTHLY_CUTOFFS = (date(2010, 12, 9), *(date(2011, month, 9) for month in range(1, 7)))

SENSITIVITY_DEFINITIONS = tuple(
    ChurnDefinition(cutoff, horizon)
    for cutoff in (COMPARISON_CUTOFF, TRAINING_CUTOFF)
    for horizon in (91, 183)
)

# Churn definitions in order of adoption. The last one is the third with a shorter lookback.
LABEL_HISTORY = (
    ChurnDefinition(COMPARISON_CUTOFF, 91, 365),
    ChurnDefinition(TRAINING_CUTOFF, 91, 365),
    ChurnDefinition(TRAINING_CUTOFF, 183, 730),
    ChurnDefinition(TRAINING_CUTOFF, 183, 365),
)


def merchandise_orders(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Return merchandise orders from identified customers up to the cutoff, excluding postage and fees."""
    return orders(load_transactions(spark, data_dir), end=definition.history_end)


def customer_credit_notes(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Return the credit notes up to the cutoff, from which the return features are aggregated."""
    return build_credit_notes(
        *read_tables(spark, data_dir, "invoices", "invoice_lines"),
        definition.history_end,
    )


def churn_label_build(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Label every customer who was active at the cutoff as churned or retained."""
    return labels.churn_labels(load_transactions(spark, data_dir), [definition])


def _measures_at_cutoff(
    ledger: DataFrame, definition: ChurnDefinition, measures: Sequence[str]
) -> DataFrame:
    snapshot = features.compute_customer_measures(
        ledger, [definition.cutoff], definition.lookback_days, measures
    )
    return snapshot.drop("cutoff_date")


def rfm_features(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute recency, frequency, monetary, tenure and recent activity features for each eligible customer."""
    ledger = purchase_ledger(load_transactions(spark, data_dir), definition.history_end)
    return _measures_at_cutoff(ledger, definition, features.RFM_MEASURES)


def cadence_features(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute purchase rate and interpurchase interval features for each eligible customer."""
    ledger = purchase_ledger(load_transactions(spark, data_dir), definition.history_end)
    return _measures_at_cutoff(ledger, definition, features.CADENCE_MEASURES)


def basket_return_features(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Compute basket size, product variety, unit price and return features for each eligible customer."""
    ledger = activity_ledger(load_transactions(spark, data_dir), definition.history_end)
    return _measures_at_cutoff(ledger, definition, features.BASKET_MEASURES)


def _eligibility_signature(definition: ChurnDefinition) -> str:
    """Encode the lookback, which affects a stored slice but is not part of its key (cutoff and horizon)."""
    return f"lookback_days={definition.lookback_days}"


def publish_snapshots(
    store_tables: Sequence[DataFrame],
    warehouse: Warehouse,
    definition: ChurnDefinition,
    cutoffs: Sequence[date],
) -> Snapshot:
    """Overwrite a definition's feature and label slices for each cutoff in a single release.

    ``store_tables`` follows the order of ``STORE_TABLES``. Invoice lines are scanned once for all cutoffs.
    """
    invoices, lines, products, customers, countries = store_tables
    definitions = [
        replace(definition, cutoff=cutoff) for cutoff in sorted(set(cutoffs))
    ]
    ledger = materialise(
        activity_ledger(
            TransactionTables(invoices, lines, products), definitions[-1].history_end
        )
    )
    with kept_on_disk(
        features.compute_customer_measures(ledger, cutoffs, definition.lookback_days)
    ) as measures_df:
        eligible = measures_df.select(
            "customer_id",
            "cutoff_date",
            lit(definition.horizon_days).alias("horizon_days"),
            lit(definition.lookback_days).alias("eligibility_lookback_days"),
        )
        return warehouse.publish(
            ReplaceSlices(
                "customer_features",
                features.with_country(measures_df, customers, countries),
                [cutoff_definition.feature_slice for cutoff_definition in definitions],
            ),
            ReplaceSlices(
                "churn_labels",
                labels.with_churn_label(eligible, invoices, definitions),
                [cutoff_definition.label_slice for cutoff_definition in definitions],
            ),
            basis=_eligibility_signature(definition),
        )


def build_snapshot_reports(release: Snapshot) -> dict[str, DataFrame]:
    """Report the class balance per stored label definition and the feature row count per cutoff."""
    return {
        "label_distribution": labels.label_distribution(release.read("churn_labels")),
        "feature_rows": features.count_rows_per_cutoff(
            release.read("customer_features")
        ),
    }


def read_training_table(release: Snapshot, definition: ChurnDefinition) -> DataFrame:
    """Read and join the stored features and labels for one definition."""
    return labels.training_table(
        release.read("customer_features", definition.feature_slice),
        release.read("churn_labels", definition.label_slice),
        definition,
    )


def feature_snapshot_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Publish the 22 features and the churn label for one definition, leaving other snapshots unchanged."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_tables = read_tables(spark, data_dir, *STORE_TABLES)
    release = publish_snapshots(
        store_tables, warehouse, definition, [definition.cutoff]
    )
    warehouse.publish(**build_snapshot_reports(release))
    return read_training_table(release, definition)


def _read_snapshot_series(
    release: Snapshot, definition: ChurnDefinition, cutoffs: Sequence[date]
) -> DataFrame:
    label_rows = release.read("churn_labels").where(
        col("horizon_days") == definition.horizon_days
    )
    return (
        release.read("customer_features")
        .join(
            label_rows.select("customer_id", "cutoff_date", "is_churned"),
            ["customer_id", "cutoff_date"],
        )
        .where(col("cutoff_date").isin(*cutoffs))
    )


def monthly_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Backfill missing snapshots for the given cutoffs and return the full series for walk-forward training.

    A cutoff is skipped if its features and labels were both built with this definition's lookback.
    Use ``feature_snapshot_build`` to force a rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    release = warehouse.latest()

    def is_published(candidate: ChurnDefinition) -> bool:
        slices = {
            "customer_features": candidate.feature_slice,
            "churn_labels": candidate.label_slice,
        }
        return all(
            release.has(table, spec, _eligibility_signature(candidate))
            for table, spec in slices.items()
        )

    if missing := [
        cutoff
        for cutoff in cutoffs
        if not is_published(replace(definition, cutoff=cutoff))
    ]:
        release = publish_snapshots(
            read_tables(spark, data_dir, *STORE_TABLES), warehouse, definition, missing
        )
    return _read_snapshot_series(release, definition, cutoffs)


def snapshot_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Restate the stored snapshots with late-arriving and corrected invoices, and return this run's diff.

    Snapshots are fully rebuilt from the merged store tables in one pass and one release, rather than patched.
    The result therefore does not depend on delivery order or on an interruption between the merge and the rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    before = monthly_snapshot_backfill(
        spark, data_dir, warehouse.folder.location, definition, cutoffs
    )
    merged = merge_deliveries(spark, data_dir, warehouse)
    restated = publish_snapshots(
        [merged.read(name) for name in STORE_TABLES], warehouse, definition, cutoffs
    )
    return diff_snapshots(before, _read_snapshot_series(restated, definition, cutoffs))


def label_slice_replace(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definitions: Sequence[ChurnDefinition] = LABEL_HISTORY,
) -> DataFrame:
    """Publish labels for each definition in order, overwriting only the slice for its cutoff and horizon."""
    warehouse = Warehouse(spark, warehouse_dir)
    transactions = load_transactions(spark, data_dir)
    ledger = purchase_ledger(
        transactions, max(definition.history_end for definition in definitions)
    )
    purchase_days = materialise(ledger.select("customer_id", "day"))
    for definition in definitions:
        label_rows = labels.labels_from_purchases(
            purchase_days, transactions.invoices, [definition]
        )
        warehouse.publish(Replace("churn_labels", label_rows, definition.label_slice))
    return warehouse.read("churn_labels")


def label_sensitivity(
    spark: SparkSession,
    data_dir: str,
    definitions: Sequence[ChurnDefinition] = SENSITIVITY_DEFINITIONS,
) -> DataFrame:
    """Compare population size, churn rate and class balance across cutoffs and horizons."""
    return labels.label_distribution(
        labels.churn_labels(load_transactions(spark, data_dir), definitions)
    )


def exclusion_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines excluded from the features, by reason."""
    return validation.excluded_lines(
        validation.compute_line_stats(load_transactions(spark, data_dir))
    )


def build_validation_reports(
    transactions: TransactionTables,
    customers: DataFrame,
    feature_rows: DataFrame,
    label_rows: DataFrame,
    definition: ChurnDefinition,
    expected_rows: Mapping[str, int] | None,
) -> dict[str, DataFrame]:
    """Build the validation report and the excluded line counts from a single scan of the invoice lines."""
    line_stats = materialise(validation.compute_line_stats(transactions))
    store_violations = validation.count_store_violations(
        transactions.invoices, customers, line_stats, expected_rows
    )
    snapshot_violations = validation.count_snapshot_violations(
        feature_rows, label_rows, definition
    )
    return {
        "validation_report": validation.build_validation_report(
            store_violations.unionByName(snapshot_violations)
        ),
        "excluded_lines": validation.excluded_lines(line_stats),
    }


def store_validation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
    expected_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run integrity, sign, leakage and sanity checks on the store and partner tables.

    Failed checks are reported but do not raise.
    ``expected_rows`` optionally gives the expected row counts of invoice_lines, invoices and customers.
    """
    *transactions, customers, feature_rows, label_rows = read_tables(
        spark,
        data_dir,
        *TRANSACTION_TABLES,
        "customers",
        "partner_features",
        "partner_labels",
    )
    reports = build_validation_reports(
        TransactionTables(*transactions),
        customers,
        feature_rows,
        label_rows,
        definition,
        expected_rows,
    )
    return Warehouse(spark, warehouse_dir).publish(**reports).read("validation_report")


def export_training_table(
    training_df: DataFrame, warehouse: Warehouse, definition: ChurnDefinition
) -> DataFrame:
    """Publish one definition's training table and read it back. Raise if it is empty or has duplicate customers."""

    def validate_export(release: Snapshot) -> None:
        exported = release.read("training_table", definition.label_slice)
        n_rows, churn_rate = exported.agg(count("*"), rate("is_churned")).first()
        if n_rows == 0:
            raise DataError(
                f"no customer has both features and a label for {definition}"
            )
        require_unique(exported, ["customer_id"], "the training table")
        log.info("exporting %d customers, %.2f%% churned", n_rows, 100 * churn_rate)

    release = warehouse.publish(
        Replace("training_table", training_df, definition.label_slice),
        audit=validate_export,
    )
    return release.read("training_table", definition.label_slice)


def feature_table_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Export the partner shops' features joined to the labels of a single definition."""
    training_df = labels.training_table(
        *read_tables(spark, data_dir, "partner_features", "partner_labels"), definition
    )
    return export_training_table(
        training_df, Warehouse(spark, warehouse_dir), definition
    )
