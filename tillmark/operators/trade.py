"""Aggregate invoice lines into orders and into daily ledgers with one row per customer and day.

The daily ledgers protect customer features from data skew: however many lines a customer has,
partial aggregation reduces them to at most one row per calendar day before anything is grouped by
customer alone. Ledgers do not depend on a cutoff, so one can be reused for any number of snapshots.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, stack, when

from tillmark.functions.aggregates import total
from tillmark.functions.calendar import in_time_range
from tillmark.functions.exact import MONEY
from tillmark.operators.reshape import broadcast_if_small

TRANSACTION_TABLES = ("invoices", "invoice_lines", "products")

_IS_CHARGED = "quantity > 0 and unit_price > 0"

# Entry types in the activity ledger.
_ORDER, _CREDIT_NOTE, _PRODUCT = range(3)


class TransactionTables(NamedTuple):
    """The invoice, invoice line and product tables."""

    invoices: DataFrame
    lines: DataFrame
    products: DataFrame


def line_revenue() -> Column:
    return col("quantity") * col("unit_price")


def _merchandise_products(products_df: DataFrame) -> DataFrame:
    """Return merchandise stock codes, broadcast if small because lines can be heavily skewed on stock code."""
    return broadcast_if_small(
        products_df.where("item_type = 'PRODUCT'").select("stock_code")
    )


def _customer_invoices(
    invoices_df: DataFrame,
    invoice_types: list[str],
    start: date | None,
    end: date | None,
) -> DataFrame:
    predicate = (
        col("invoice_type").isin(invoice_types)
        & col("customer_id").isNotNull()
        & in_time_range("invoice_ts", start, end)
    )
    return invoices_df.where(predicate).selectExpr(
        "invoice_no", "customer_id", "date(invoice_ts) as day", "invoice_type"
    )


def filter_sales(
    invoices_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return identified customers' sale invoices in ``[start, end)`` with their ``day``, regardless of their lines."""
    return _customer_invoices(invoices_df, ["SALE"], start, end).drop("invoice_type")


def filter_merchandise_lines(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Keep charged merchandise lines, excluding postage, fees, free items, returns and unknown stock codes."""
    return lines_df.where(_IS_CHARGED).join(
        _merchandise_products(products_df), "stock_code", "left_semi"
    )


def merchandise(trade: TransactionTables) -> DataFrame:
    """Return the charged merchandise lines of sales to identified customers."""
    return filter_merchandise_lines(trade.lines, trade.products).join(
        filter_sales(trade.invoices), "invoice_no"
    )


def aggregate_merchandise_by_invoice(
    lines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Sum charged merchandise lines into ``order_value`` and ``order_items`` per invoice number."""
    return (
        filter_merchandise_lines(lines_df, products_df)
        .groupBy("invoice_no")
        .agg(
            F.sum(line_revenue()).alias("order_value"),
            F.sum("quantity").alias("order_items"),
        )
    )


def build_orders(invoice_totals_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Inner join ``aggregate_merchandise_by_invoice`` totals to ``filter_sales`` rows, adding customer and date."""
    return invoice_totals_df.join(sales_df, "invoice_no").selectExpr(
        "invoice_no",
        "customer_id",
        "day as order_date",
        f"cast(order_value as {MONEY}) as order_value",
        "order_items",
    )


def orders(
    trade: TransactionTables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row per invoice with merchandise in ``[start, end)``.

    Lines are aggregated before joining to invoices, so the join is one-to-one and reuses that shuffle.
    """
    return build_orders(
        aggregate_merchandise_by_invoice(trade.lines, trade.products),
        filter_sales(trade.invoices, start, end),
    )


def build_credit_notes(
    invoices_df: DataFrame, lines_df: DataFrame, end: date | None = None
) -> DataFrame:
    """Return one row per identified customer's non-empty credit note, summing the absolute value of all its lines."""
    totals_df = lines_df.groupBy("invoice_no").agg(
        count("*").alias("n_lines"), F.sum(F.abs(line_revenue())).alias("value")
    )
    return totals_df.join(
        _customer_invoices(invoices_df, ["CREDIT"], None, end), "invoice_no"
    ).selectExpr(
        "invoice_no",
        "customer_id",
        "day as credit_date",
        "n_lines",
        f"cast(value as {MONEY}) as credit_value",
    )


def purchase_ledger(trade: TransactionTables, end: date | None = None) -> DataFrame:
    """Aggregate orders before ``end`` into ``n_orders``, ``spend`` and ``items`` per customer and day."""
    return (
        orders(trade, end=end)
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(
            count("*").alias("n_orders"),
            F.sum("order_value").alias("spend"),
            F.sum("order_items").alias("items"),
        )
    )


def activity_ledger(trade: TransactionTables, end: date | None = None) -> DataFrame:
    """Build the purchase ledger plus ``n_credits``, ``credit_value`` and ``new_products`` in one scan of the lines.

    A product is counted on the day the customer first bought it, so the distinct product count up to
    any cutoff is a simple sum. Days with only credit notes have zero orders.
    """
    charged_product = when(expr(f"is_goods and {_IS_CHARGED}"), col("stock_code"))
    is_credit = col("invoice_type") == "CREDIT"
    product = col("product")
    activity_lines_df = (
        trade.lines.join(
            _merchandise_products(trade.products).withColumn("is_goods", lit(True)),
            "stock_code",
            "left",
        )
        .select(
            charged_product.alias("product"), "invoice_no", "quantity", "unit_price"
        )
        .join(
            _customer_invoices(trade.invoices, ["SALE", "CREDIT"], None, end),
            "invoice_no",
        )
        .where(is_credit | product.isNotNull())
    )
    # Each line yields an invoice entry and, for sales, a product entry, which needs only a day and has no amounts.
    invoice_entry = (
        when(is_credit, _CREDIT_NOTE).otherwise(_ORDER),
        "invoice_no",
        "quantity",
        F.abs(line_revenue()),
    )
    product_entry = lit(_PRODUCT), when(~is_credit, product), lit(None), lit(None)
    stacked_entries = stack(lit(2), *invoice_entry, *product_entry).alias(
        "kind", "code", "quantity", "value"
    )
    entries_df = (
        activity_lines_df.select("customer_id", "day", stacked_entries)
        .where("code is not null")
        .groupBy("kind", "code", "customer_id")
        .agg(
            F.min("day").alias("day"),
            F.sum("quantity").alias("quantity"),
            F.sum("value").alias("value"),
        )
    )
    is_order, is_credit_note, is_product = (
        col("kind") == kind for kind in (_ORDER, _CREDIT_NOTE, _PRODUCT)
    )
    return entries_df.groupBy("customer_id", "day").agg(
        count_if(is_order).alias("n_orders"),
        total("value", is_order).alias("spend"),
        total("quantity", is_order).alias("items"),
        count_if(is_credit_note).alias("n_credits"),
        total("value", is_credit_note).alias("credit_value"),
        count_if(is_product).alias("new_products"),
    )
