"""Data quality checks for the relational, feature and label tables, and a breakdown of excluded lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tillmark.functions.aggregates import total
from tillmark.operators.guards import find_duplicate_keys
from tillmark.operators.reshape import (
    aggregate_to_rows,
    broadcast_if_small,
    union_by_name,
)
from tillmark.operators.trade import TransactionTables
from tillmark.runtime import create_local_df
from tillmark.settings import ChurnDefinition

CHECK_NAMES = {
    1: "Lines belong to a stored invoice",
    2: "Lines name a stored product",
    3: "Invoices name a stored customer or none",
    4: "Line count equals the expected one",
    5: "Invoice count equals the expected one",
    6: "Customer count equals the expected one",
    7: "An invoice has at most one customer",
    8: "A customer has one feature row per cutoff",
    9: "Credit notes have no positive quantity",
    10: "Sales to identified customers have no negative quantity",
    11: "No last order lies after the cutoff",
    12: "No last order lies before the first",
    13: "Labelled customers ordered within their lookback",
    14: "Features and labels hold the same customers",
    15: "Spend is positive",
    16: "Every customer has an order",
    17: "Orders in 30 days are among those in 90",
    18: "Orders in 90 days are among all orders",
    19: "Active days do not outnumber orders",
    20: "Both churned and retained customers occur",
}

# Violations that were inspected and traced to the source data: one credit line has a positive quantity.
KNOWN_VIOLATIONS = {9: 1}

_COUNT_CHECKS = {"invoice_lines": 4, "invoices": 5, "customers": 6}
_LINE_CHECKS = {
    1: "without_invoice",
    2: "without_product",
    9: "positive_credit",
    10: "negative_sale",
}
_FEATURE_CHECKS = {
    11: "recency_days < 0",
    12: "recency_days > tenure_days",
    13: "recency_days > shortest_lookback",
    15: "monetary_total <= 0",
    16: "frequency < 1",
    17: "orders_last_30d > orders_last_90d",
    18: "orders_last_90d > frequency",
    19: "active_days > frequency",
}

EXCLUSION_REASONS = (
    "all_lines",
    "anonymous",
    "credit",
    "adjustment",
    "non_merchandise",
    "non_positive_quantity",
    "non_positive_price",
)


def compute_line_stats(tables: TransactionTables) -> DataFrame:
    """Return one row of line counts by category. Lines are aggregated per invoice before joining to invoices."""
    invoice_stats_df = (
        tables.lines.join(
            broadcast_if_small(tables.products.select("stock_code", "item_type")),
            "stock_code",
            "left",
        )
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("lines"),
            expr("count_if(item_type is null) as unknown_codes"),
            expr("count_if(item_type != 'PRODUCT') as services"),
            expr("count_if(quantity > 0) as positive"),
            expr("count_if(quantity < 0) as negative"),
            expr("count_if(unit_price <= 0) as unpriced"),
        )
    )
    invoice_type = col("invoice_type")
    has_customer = col("customer_id").isNotNull()
    return invoice_stats_df.join(tables.invoices, "invoice_no", "left").agg(
        total("lines").alias("all_lines"),
        total("lines", invoice_type.isNotNull() & ~has_customer).alias("anonymous"),
        total("lines", invoice_type == "CREDIT").alias("credit"),
        total("lines", invoice_type == "ADJUSTMENT").alias("adjustment"),
        total("services").alias("non_merchandise"),
        total(col("lines") - col("positive")).alias("non_positive_quantity"),
        total("unpriced").alias("non_positive_price"),
        total("lines", invoice_type.isNull()).alias("without_invoice"),
        total("unknown_codes").alias("without_product"),
        total("positive", invoice_type == "CREDIT").alias("positive_credit"),
        total("negative", (invoice_type == "SALE") & has_customer).alias(
            "negative_sale"
        ),
    )


def excluded_lines(line_stats_df: DataFrame) -> DataFrame:
    """Return counts of lines excluded from features, by reason. A line counts under every reason that applies."""
    return line_stats_df.unpivot([], list(EXCLUSION_REASONS), "reason", "n_lines")


def _count_violations(df: DataFrame, count_exprs: Mapping[int, Column]) -> DataFrame:
    """Count violations in a single aggregation, returning one row per check."""
    return aggregate_to_rows(
        df,
        [
            {"check_id": lit(check_id), "violations": count.cast("bigint")}
            for check_id, count in count_exprs.items()
        ],
    )


def count_store_violations(
    invoices_df: DataFrame,
    customers_df: DataFrame,
    line_stats_df: DataFrame,
    expected_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run referential integrity, sign and key checks. ``expected_rows``, keyed by table name, adds row count checks."""
    unknown_customers_df = (
        invoices_df.where("customer_id is not null")
        .groupBy("customer_id")
        .count()
        .join(customers_df, "customer_id", "left_anti")
    )
    invoice_flags_df = invoices_df.groupBy("invoice_no").agg(
        expr("min(customer_id) < max(customer_id) as is_shared")
    )
    violation_dfs = [
        _count_violations(
            line_stats_df,
            {check_id: F.sum(column) for check_id, column in _LINE_CHECKS.items()},
        ),
        _count_violations(unknown_customers_df, {3: total("count")}),
        _count_violations(invoice_flags_df, {7: count_if("is_shared")}),
    ]
    row_count_sources = {
        "invoice_lines": (line_stats_df, F.sum("all_lines")),
        "invoices": (invoices_df, F.count("*")),
        "customers": (customers_df, F.count("*")),
    }
    for table, expected in (expected_rows or {}).items():
        df, row_count = row_count_sources[table]
        violation_dfs.append(
            _count_violations(df, {_COUNT_CHECKS[table]: F.abs(row_count - expected)})
        )
    return union_by_name(violation_dfs)


def count_snapshot_violations(
    features_df: DataFrame, labels_df: DataFrame, definition: ChurnDefinition
) -> DataFrame:
    """Run leakage and sanity checks. A feature computed from post-cutoff data would be inconsistent with another."""
    key_cols = ["customer_id", "cutoff_date"]
    lookbacks_df = labels_df.groupBy(key_cols).agg(
        F.min("eligibility_lookback_days").alias("shortest_lookback")
    )
    row_checks = {
        check_id: count_if(expr(predicate))
        for check_id, predicate in _FEATURE_CHECKS.items()
    }

    at_cutoff = col("cutoff_date") == definition.cutoff
    coverage_df = (
        features_df.where(at_cutoff)
        .selectExpr("customer_id", "true as is_feature_row")
        .union(labels_df.where(at_cutoff).selectExpr("customer_id", "false"))
        .groupBy("customer_id")
        .agg(expr("min(is_feature_row) = max(is_feature_row) as is_one_sided"))
    )
    return union_by_name(
        [
            _count_violations(
                find_duplicate_keys(features_df, key_cols), {8: F.count("*")}
            ),
            _count_violations(
                features_df.join(lookbacks_df, key_cols, "left"), row_checks
            ),
            _count_violations(coverage_df, {14: count_if("is_one_sided")}),
            _count_violations(
                labels_df.where(at_cutoff),
                {20: expr("if(min(is_churned) < max(is_churned), 0, 1)")},
            ),
        ]
    )


def build_validation_report(
    violations_df: DataFrame, known_violations: Mapping[int, int] = KNOWN_VIOLATIONS
) -> DataFrame:
    """Build the validation report, listing failures first, then known violations, then passes."""
    checks_df = create_local_df(
        violations_df.sparkSession,
        [
            (check_id, name, known_violations.get(check_id, 0))
            for check_id, name in CHECK_NAMES.items()
        ],
        "check_id int, check_name string, tolerated bigint",
    )
    status = expr(
        "case when violations = 0 then 'PASS' when violations <= tolerated then 'KNOWN' else 'FAIL' end"
    )
    return (
        violations_df.join(checks_df, "check_id")
        .select("check_id", "check_name", "violations", status.alias("status"))
        .orderBy("status", "check_id")
    )
