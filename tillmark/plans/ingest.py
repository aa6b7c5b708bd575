"""Transaction ingestion plans: the initial load of a new shop's raw export, and daily incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators import deliveries, relational
from tillmark.operators.normalise import (
    clean_valid_lines,
    validate_lines,
    count_rejections,
)
from tillmark.operators.reshape import broadcast_if_small, union_by_name
from tillmark.runtime import run_concurrently, create_local_df, materialise, spread
from tillmark.sources.schemas import RAW_COLUMNS
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Snapshot, Replace, Upsert, Warehouse

log = logging.getLogger(__name__)

RELATIONAL_TABLES = tuple(relational.PRIMARY_KEYS)


def _load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_valid_lines(read_table(spark, data_dir, "raw_lines"))


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected raw lines by the first validation rule they fail."""
    return count_rejections(read_table(spark, data_dir, "raw_lines"))


def stage_export(raw: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Clean and validate the export once, so downstream steps read only the ``staged_lines`` columns they need."""
    return warehouse.publish(staged_lines=validate_lines(spread(raw, "invoice")))


def _read_accepted_lines(staged: Snapshot) -> DataFrame:
    return (
        staged.read("staged_lines")
        .where("reject_reason is null")
        .drop("reject_reason", "raw")
    )


def _read_rejected_lines(staged: Snapshot) -> DataFrame:
    return (
        staged.read("staged_lines")
        .where("reject_reason is not null")
        .select("raw.*", "reject_reason")
    )


def normalise_raw_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean, cast and classify the raw lines, and log the number of rejected lines."""
    staged = stage_export(
        read_table(spark, data_dir, "raw_lines"), Warehouse(spark, warehouse_dir)
    )
    log.info("rejected %d raw lines", _read_rejected_lines(staged).count())
    return _read_accepted_lines(staged)


def build_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the countries table with surrogate keys that do not depend on input row order."""
    return relational.countries(_load_valid_lines(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table with each stock code's most frequent description and goods/service classification."""
    return relational.products(_load_valid_lines(spark, data_dir))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table, assigning each identified customer their most frequent country by line count."""
    country_counts = materialise(
        relational.customer_country_counts(_load_valid_lines(spark, data_dir))
    )
    return relational.customers(
        country_counts, broadcast_if_small(relational.countries(country_counts))
    )


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the export to one header row per invoice."""
    headers = materialise(
        relational.aggregate_invoice_headers(_load_valid_lines(spark, data_dir))
    )
    return relational.invoices(
        headers, broadcast_if_small(relational.countries(headers))
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the export for violations of the relational schema's key constraints."""
    return relational.audit_keys(_load_valid_lines(spark, data_dir))


def _publish_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], rejected: DataFrame
) -> tuple[Snapshot, dict[str, int]]:
    """Atomically replace the five tables and the quarantine table, only if the key integrity checks pass.

    The checks already read the written tables, so their row counts are returned with the snapshot.
    """
    row_counts = {}
    snapshot = warehouse.publish(
        **tables,
        rejected_lines=rejected,
        audit=lambda pending: row_counts.update(
            relational.require_integrity({name: pending.read(name) for name in tables})
        ),
    )
    return snapshot, row_counts


def load_staged(warehouse: Warehouse) -> Snapshot:
    """Normalise the staged lines into the five relational tables and publish them."""
    staged = warehouse.latest()
    snapshot, _ = _publish_tables(
        warehouse,
        relational.build_relational_tables(_read_accepted_lines(staged)),
        _read_rejected_lines(staged),
    )
    return snapshot


def relational_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the raw export into five CSV tables that other tools can also read, load them and return row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = stage_export(read_table(spark, data_dir, "raw_lines"), warehouse)
    tables = relational.build_relational_tables(_read_accepted_lines(staged))
    csv_snapshot = warehouse.publish(
        *(Replace(f"staged_{name}", df, as_csv=True) for name, df in tables.items())
    )
    snapshot, row_counts = _publish_tables(
        warehouse,
        {name: csv_snapshot.read(f"staged_{name}") for name in tables},
        _read_rejected_lines(staged),
    )
    loaded_counts = create_local_df(
        spark, row_counts.items(), "table_name string not null, n_rows bigint not null"
    )
    rejected_counts = snapshot.read("rejected_lines").selectExpr(
        "'rejected_lines' as table_name", "count(*) as n_rows"
    )
    return union_by_name([loaded_counts, rejected_counts])


def _parse_and_materialise(records: DataFrame) -> DataFrame:
    return materialise(deliveries.parse_records(spread(records, "record_id")))


def csv_typed_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV records into typed columns, publish valid records and quarantine malformed ones."""
    parsed = _parse_and_materialise(read_table(spark, data_dir, "late_records"))
    Warehouse(spark, warehouse_dir).publish(
        delivered_lines=parsed.where("status = 'ok'").select(
            "record_id", "file_date", *RAW_COLUMNS
        ),
        malformed_records=parsed.where("status = 'malformed'").select(
            "record_id", "file_date", "csv_text"
        ),
    )
    return parsed.drop("csv_text")


def merge_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> Snapshot:
    """Upsert late and corrected invoices into the warehouse, bootstrapping missing tables from ``data_dir``.

    After the bootstrap, only delivered invoices are written. Headers and lines are committed atomically, so a rerun
    cannot lose or duplicate lines. Any job that reads the relational tables can use the warehouse as its ``data_dir``.
    """
    records = read_table(spark, data_dir, "late_records")
    missing_tables = [name for name in RELATIONAL_TABLES if not warehouse.has(name)]
    bootstrap_tables = dict(
        zip(missing_tables, read_tables(spark, data_dir, *missing_tables))
    )
    parsed, snapshot = run_concurrently(
        spark,
        lambda: _parse_and_materialise(records),
        lambda: warehouse.publish(**bootstrap_tables),
    )
    latest_lines = materialise(deliveries.get_latest_delivered_lines(parsed))
    countries = deliveries.with_delivered_countries(
        snapshot.read("countries"), snapshot.read("customers"), latest_lines
    )
    header_changes = materialise(
        deliveries.build_header_changes(
            latest_lines, snapshot.read("invoices"), countries
        )
    )
    line_changes = deliveries.build_line_changes(
        latest_lines, header_changes, snapshot.read("invoice_lines")
    )
    return warehouse.publish(
        Upsert("invoices", header_changes, ["invoice_no"]),
        Upsert("invoice_lines", line_changes, ["invoice_no"]),
        Upsert(
            "quarantined_records", deliveries.quarantined_records(parsed), ["record_id"]
        ),
        countries=countries,
    )


def late_invoice_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected invoices into the warehouse and return each invoice's merge action and line totals."""
    merged = merge_deliveries(spark, data_dir, Warehouse(spark, warehouse_dir))
    return deliveries.with_line_totals(
        merged.read("invoices"), merged.read("invoice_lines")
    ).selectExpr(
        "invoice_no",
        "customer_id",
        "invoice_ts",
        "invoice_type",
        "coalesce(merge_action, 'kept') as merge_action",
        "n_lines",
        "revenue",
    )
