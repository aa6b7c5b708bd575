"""Clean and cast raw invoice lines, and reject rows that violate the relational schema."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    rint,
    struct,
    upper,
    when,
)

from tillmark.functions.calendar import in_time_range
from tillmark.functions.codes import invoice_type, strip_whitespace
from tillmark.sources.schemas import RAW_COLUMNS

# Timestamps outside this range indicate a misconfigured clock.
MIN_VALID_DATE = date(2009, 1, 1)
MAX_VALID_DATE_EXCLUSIVE = date(2012, 1, 1)

# Below this price no 32-bit quantity can overflow line revenue, so the overflow check can be skipped.
_OVERFLOW_SAFE_LIMIT = 10_000


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a raw row must satisfy, keyed by reject reason."""
    revenue_sql = (
        "try_cast(quantity * try_cast(price as decimal(12,2)) as decimal(16,2))"
    )
    customer_id = col("customer_id")
    return {
        "invoice_number": length(upper(strip_whitespace("invoice"))).isin(6, 7),
        "stock_code": strip_whitespace("stock_code") != "",
        "country": strip_whitespace("country") != "",
        "quantity": col("quantity") != 0,
        "invoice_date": in_time_range(
            "invoice_date", MIN_VALID_DATE, MAX_VALID_DATE_EXCLUSIVE
        ),
        "price": expr(
            f"abs(price) < {_OVERFLOW_SAFE_LIMIT} or {revenue_sql} is not null"
        ),
        "customer_id": customer_id.isNull()
        | (
            (customer_id > 0)
            & (customer_id < 2.0**63)
            & (customer_id == rint(customer_id))
        ),
    }


def _cleaned_columns() -> list[Column]:
    invoice_no = upper(strip_whitespace("invoice"))
    unit_price = col("price").try_cast("decimal(12,2)")
    return [
        invoice_no.alias("invoice_no"),
        invoice_type(invoice_no).alias("invoice_type"),
        upper(strip_whitespace("stock_code")).alias("stock_code"),
        strip_whitespace("description").alias("description"),
        col("quantity"),
        col("invoice_date").alias("invoice_ts"),
        unit_price.alias("unit_price"),
        (col("quantity") * unit_price).try_cast("decimal(16,2)").alias("line_revenue"),
        col("customer_id").try_cast("bigint").alias("customer_id"),
        strip_whitespace("country").alias("country_name"),
    ]


def _reject_reason() -> Column:
    """Return the name of the first validation rule a raw row fails, or null if the row is valid."""
    violations = (
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in _validation_rules().items()
    )
    return coalesce(*violations).alias("reject_reason")


def clean_valid_lines(raw: DataFrame) -> DataFrame:
    """Return valid lines, cleaned. Duplicates are kept because tills log each scan. Extra columns pass through."""
    extra_columns = (name for name in raw.columns if name not in RAW_COLUMNS)
    return raw.where(reduce(and_, _validation_rules().values())).select(
        *_cleaned_columns(), *extra_columns
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with the first failed rule as ``reject_reason``."""
    return raw.where(
        ~reduce(and_, _validation_rules().values()).eqNullSafe(True)
    ).select("*", _reject_reason())


def validate_lines(raw: DataFrame) -> DataFrame:
    """Clean and validate all rows in one pass. Rows with a ``reject_reason`` keep their original values in ``raw``."""
    validated = raw.select(
        *_cleaned_columns(), _reject_reason(), struct(*RAW_COLUMNS).alias("raw")
    )
    return validated.withColumn(
        "raw", when(col("reject_reason").isNotNull(), col("raw"))
    )


def count_rejections(raw: DataFrame) -> DataFrame:
    """Count rejected rows by the first rule they fail."""
    return rejected_lines(raw).groupBy("reject_reason").agg(count("*").alias("n_rows"))
