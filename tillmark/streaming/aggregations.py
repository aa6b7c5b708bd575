"""Aggregations used by the streaming jobs. Results are identical in streaming and batch mode."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lag,
    lead,
    lit,
    to_date,
    unix_date,
)

from tillmark.functions.bands import bucketise, inner_bin_edges
from tillmark.functions.exact import MONEY
from tillmark.operators.drift import PSI_BINS, psi_term
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.trade import filter_sales

_RUN_KEY_COLUMNS = ["model_name", "cutoff_date"]


def aggregate_invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines into one header row per invoice, with its line count and revenue."""
    return lines.groupBy("invoice_no", "invoice_type").agg(
        *(
            F.min(name).alias(name)
            for name in ("invoice_ts", "customer_id", "country_name")
        ),
        count("*").alias("n_lines"),
        F.sum("line_revenue").cast(MONEY).alias("revenue"),
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Compute each customer's first and last order dates, order count, total spend and total items."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        count("*").alias("frequency"),
        F.sum("order_value").cast(MONEY).alias("monetary_total"),
        F.sum("order_items").alias("total_items"),
    )


def aggregate_activity_periods(invoices: DataFrame, max_gap_days: int) -> DataFrame:
    """Aggregate each customer's sales into tumbling windows too short to contain a gap over ``max_gap_days``.

    This limits state to two rows per customer per year, and a late invoice can only extend one row's date range.
    """
    period = floor(unix_date("day") / (max_gap_days + 1)).alias("period")
    return (
        filter_sales(invoices)
        .groupBy("customer_id", period)
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("n_invoices"),
        )
    )


def sessionize_periods(periods: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge ``aggregate_activity_periods`` output into sessions, split by inactivity longer than ``max_gap_days``."""
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    is_new_session = (
        datediff("first_date", lag("last_date").over(customer_window)) > max_gap_days
    )
    return (
        periods.withColumn("is_comeback", is_new_session)
        .withColumn("spell", count_if("is_comeback").over(customer_window))
        .withColumn("is_last_period", lead("period").over(customer_window).isNull())
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_invoices").alias("n_invoices"),
            bool_or("is_last_period").alias("is_latest"),
        )
        .drop("spell")
    )


def with_lapse_status(sessions: DataFrame, max_gap_days: int, as_of: date) -> DataFrame:
    """Add the ``has_lapsed`` flag. It is computed at read time because a session can lapse without new data."""
    has_lapsed = ~col("is_latest") | (datediff(lit(as_of), "last_date") >= max_gap_days)
    return sessions.withColumn("has_lapsed", has_lapsed).drop("is_latest")


def aggregate_daily_quality(raw_lines: DataFrame) -> DataFrame:
    """Count data quality issues per trading day, grouping lines with a null timestamp under 'unknown'."""
    quality_rules = {
        "n_anonymous": "customer_id is null",
        "n_missing_description": "description is null",
        "n_zero_quantity": "quantity = 0",
        "n_negative_quantity": "quantity < 0",
        "n_non_positive_price": "price <= 0",
    }
    return (
        raw_lines.groupBy(to_date("invoice_date").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(expr(rule)).alias(name) for name, rule in quality_rules.items()),
        )
        .selectExpr(
            "coalesce(string(day), 'unknown') as trade_day", "n_rows", *quality_rules
        )
    )


def compute_reference_bin_edges(reference_scores: DataFrame) -> DataFrame:
    """Compute each model's decile ``edges`` from its reference run."""
    deciles = exact_quantiles(reference_scores, "score", PSI_BINS, ["model_name"])
    return deciles.select(
        "model_name", inner_bin_edges(col("quantiles")).alias("edges")
    )


def count_scores_by_bin(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each run's scores per fixed reference bin, omitting empty bins."""
    bin_no = bucketise(col("score"), col("edges"), PSI_BINS - 1).alias("bin_no")
    return scores.join(edges, "model_name").groupBy(*_RUN_KEY_COLUMNS, bin_no).count()


def compute_drift_by_bin(
    current_counts: DataFrame, reference_counts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each run's current and reference bin counts, including empty bins, and its population stability index."""
    run_window = Window.partitionBy(*_RUN_KEY_COLUMNS)
    proportions = [
        col(name) / F.sum(name).over(run_window)
        for name in ("n_reference", "n_current")
    ]
    return (
        current_counts.groupBy(_RUN_KEY_COLUMNS)
        .agg(expr("map_from_entries(collect_list(struct(bin_no, count))) as sizes"))
        .join(edges, "model_name")
        .selectExpr(
            *_RUN_KEY_COLUMNS, "sizes", "explode(sequence(0, size(edges))) as bin_no"
        )
        .join(reference_counts.drop("cutoff_date"), ["model_name", "bin_no"], "left")
        .selectExpr(
            *_RUN_KEY_COLUMNS,
            "bin_no",
            "coalesce(count, 0) as n_reference",
            "coalesce(try_element_at(sizes, bin_no), 0) as n_current",
        )
        .withColumn("psi", psi_term(*proportions))
        .withColumn("psi", F.sum("psi").over(run_window))
    )
