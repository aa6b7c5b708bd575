"""Data quality reports for the raw export, store tables and partner features."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillmark.operators import profiling
from tillmark.operators.cleaning import (
    INTERPURCHASE_COLUMNS,
    MISSING_FLAGS,
    clean_features,
    summarise_cleaning,
)
from tillmark.operators.correlation import pairwise_correlations, target_correlations
from tillmark.operators.guards import require_same_customers
from tillmark.operators.labels import training_table
from tillmark.operators.reshape import union_by_name
from tillmark.operators.trade import merchandise
from tillmark.plans.inputs import load_labelled_partner_features, load_transactions
from tillmark.runtime import run_concurrently_by_name, materialise
from tillmark.settings import (
    DEFAULT_DEFINITION,
    FIRST_TRADING_DAY,
    LAST_TRADING_DAY,
    ChurnDefinition,
)
from tillmark.sources.schemas import MEASURES, RAW_COLUMNS
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Warehouse

RAW_RULES = {
    "zero_quantity": "quantity = 0",
    "negative_quantity": "quantity < 0",
    "non_positive_price": "price <= 0",
    "negative_price": "price < 0",
    "missing_date": "invoice_date is null",
}
# The last rule is intentionally invalid, to show that rule evaluation failures appear in the report.
REPORTED_RULES = {**RAW_RULES, "unknown_column": "nonexistent_column < 0"}

# Placeholder values and non-standard country names.
AMBIGUOUS_COUNTRIES = ("Unspecified", "European Community", "RSA", "Channel Islands")

RAW_KEYS = {
    "raw_full_row": RAW_COLUMNS,
    "raw_line_key": (
        "invoice",
        "stock_code",
        "quantity",
        "price",
        "invoice_date",
        "customer_id",
    ),
}
FEATURE_KEYS = {
    "feature_key": ("customer_id", "cutoff_date"),
    "feature_customer": ("customer_id",),
}


def _run_duplicate_checks(
    df: DataFrame, keys: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return one row of duplicate counts per key. The first key must be a superset of all the others."""
    (name, key), *subkeys = keys.items()
    return profiling.count_duplicates(df, key, name, dict(subkeys))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw export and feature table, omitting columns with no nulls."""
    table_names = ("raw_lines", "partner_features")
    return union_by_name(
        map(
            profiling.missing_values,
            read_tables(spark, data_dir, *table_names),
            table_names,
        )
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys in the raw export and feature table."""
    raw_lines, features = read_tables(spark, data_dir, "raw_lines", "partner_features")
    return _run_duplicate_checks(raw_lines, RAW_KEYS).union(
        _run_duplicate_checks(features, FEATURE_KEYS)
    )


def column_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw column's declared type with the type inferred from its values."""
    return profiling.profile_column_types(read_table(spark, data_dir, "raw_lines"))


def rule_violation_report(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = REPORTED_RULES
) -> DataFrame:
    """Count the raw lines that violate each rule. Rules are SQL predicates that match suspect rows."""
    return profiling.count_rule_violations(
        read_table(spark, data_dir, "raw_lines"), rules
    )


def category_counts(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Rank a raw column's values by frequency to help identify placeholders and spelling variants."""
    return profiling.value_frequencies(read_table(spark, data_dir, "raw_lines"), column)


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    earliest: date = FIRST_TRADING_DAY,
    latest: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Report the raw export's row count, date range and number of out-of-range timestamps."""
    return profiling.profile_date_range(
        read_table(spark, data_dir, "raw_lines"), "invoice_date", earliest, latest
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of raw quantities, prices and amounts in one scan."""
    measures = {
        "quantity": col("quantity"),
        "price": col("price"),
        "amount": expr("quantity * price"),
    }
    return profiling.approximate_percentiles(
        read_table(spark, data_dir, "raw_lines"), measures, (1, 25, 50, 75, 99)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, order and product counts per month and overall."""
    return profiling.approximate_monthly_distinct_counts(
        merchandise(load_transactions(spark, data_dir))
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure at each cutoff."""
    return profiling.numeric_profile(
        read_table(spark, data_dir, "partner_features"), MEASURES, ["cutoff_date"]
    )


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's values outside the Tukey fences at each cutoff."""
    return profiling.tukey_outliers(
        read_table(spark, data_dir, "partner_features"), MEASURES, ["cutoff_date"]
    )


def near_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-constant feature columns, where a single value accounts for almost all rows."""
    return profiling.dominant_values(
        read_table(spark, data_dir, "partner_features"), ["cutoff_date"]
    )


def feature_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures at each cutoff and flag redundant pairs."""
    return pairwise_correlations(
        read_table(spark, data_dir, "partner_features"), MEASURES, ["cutoff_date"]
    )


def target_correlation_screen(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Flag measures whose correlation with the churn label suggests target leakage."""
    return target_correlations(
        load_labelled_partner_features(spark, data_dir, definition), MEASURES
    )


def target_distribution(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Report the training table's class balance, used to decide whether class weights are sufficient."""
    return profiling.class_balance(
        load_labelled_partner_features(spark, data_dir, definition)
    )


def cleaning_log(
    spark: SparkSession, data_dir: str, definition: ChurnDefinition = DEFAULT_DEFINITION
) -> DataFrame:
    """Count the training rows that each cleaning step would affect."""
    return summarise_cleaning(
        load_labelled_partner_features(spark, data_dir, definition)
    )


def data_quality_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Publish profiles of the raw export and training table, along with the cleaned table and its cleaning summary."""
    raw_lines, features, labels = read_tables(
        spark, data_dir, "raw_lines", "partner_features", "partner_labels"
    )
    training_df = materialise(training_table(features, labels, definition))
    quartiles = materialise(profiling.column_quartiles(training_df, MEASURES))
    is_ambiguous = col("country").isin(*AMBIGUOUS_COUNTRIES)
    profiles = run_concurrently_by_name(
        spark,
        raw_missing_values=lambda: profiling.missing_values(raw_lines, "raw_lines"),
        raw_duplicates=lambda: _run_duplicate_checks(raw_lines, RAW_KEYS),
        raw_rule_violations=lambda: profiling.count_rule_violations(
            raw_lines, RAW_RULES
        ),
        raw_countries=lambda: profiling.value_frequencies(
            raw_lines, "country"
        ).withColumn("is_ambiguous", is_ambiguous),
        raw_dates=lambda: profiling.profile_date_range(
            raw_lines, "invoice_date", FIRST_TRADING_DAY, LAST_TRADING_DAY
        ),
        feature_missing_values=lambda: profiling.missing_values(
            training_df, "training_table"
        ),
        feature_distributions=lambda: profiling.numeric_profile(
            training_df, MEASURES, quartiles=quartiles
        ),
        feature_outliers=lambda: profiling.tukey_outliers(
            training_df, MEASURES, quartiles=quartiles
        ),
        feature_class_balance=lambda: profiling.class_balance(training_df),
        feature_target_correlations=lambda: target_correlations(training_df, MEASURES),
        feature_pair_correlations=lambda: pairwise_correlations(training_df, MEASURES),
        feature_constant_columns=lambda: profiling.dominant_values(training_df),
    )
    release = Warehouse(spark, warehouse_dir).publish(
        **profiles,
        validated_features=clean_features(training_df),
        treatment_log=summarise_cleaning(training_df),
        audit=lambda staged: require_same_customers(
            training_df, staged.read("validated_features"), "cleaning"
        ),
    )
    return release.read("validated_features").select(
        "customer_id",
        *INTERPURCHASE_COLUMNS,
        *MISSING_FLAGS,
        "return_rate",
        "return_rate_raw",
        "is_churned",
    )
