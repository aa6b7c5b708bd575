"""Data quality assertions that fail a job before it publishes invalid output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import DataError


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once."""
    return df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)


def require_unique(df: DataFrame, key_cols: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataError`` with an example if any key is duplicated."""
    duplicate = find_duplicate_keys(df, key_cols).first()
    if duplicate:
        raise DataError(f"{dataset_name} repeats {duplicate.asDict()}")


def require_same_customers(before: DataFrame, after: DataFrame, step_name: str) -> None:
    """Raise ``DataError`` if a step added, dropped or duplicated a customer."""
    deltas = before.selectExpr("customer_id", "-1 as change").union(
        after.selectExpr("customer_id", "1 as change")
    )
    mismatch = (
        deltas.groupBy("customer_id")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .first()
    )
    if mismatch:
        raise DataError(
            f"{step_name} changed the rows of customer {mismatch.customer_id} by {mismatch.change:+d}"
        )
