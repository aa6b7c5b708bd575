"""Feature cleaning applied before modelling. No customers are added or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillmark.operators.reshape import aggregate_to_rows

# Null for customers with too few purchase days. These nulls are informative, not a data quality issue.
INTERPURCHASE_COLUMNS = ("avg_interpurchase_days", "std_interpurchase_days")
MISSING_FLAGS = tuple(f"{name}_is_missing" for name in INTERPURCHASE_COLUMNS)

# Returns can exceed spend when the original purchase predates the available history.
MAX_RETURN_RATE = 1


def clean_features(features: DataFrame) -> DataFrame:
    """Flag null interpurchase statistics and cap ``return_rate``, keeping the original as ``return_rate_raw``."""
    return_rate = col("return_rate")
    cap = lit(MAX_RETURN_RATE).cast(features.schema["return_rate"].dataType)
    return features.withColumns(
        {
            **{
                flag: isnull(name)
                for flag, name in zip(MISSING_FLAGS, INTERPURCHASE_COLUMNS)
            },
            "return_rate_raw": return_rate,
            "return_rate": when(return_rate > cap, cap).otherwise(return_rate),
        }
    )


def summarise_cleaning(features: DataFrame) -> DataFrame:
    """Report the rule that ``clean_features`` applies to each cleaned column and the number of rows affected."""
    rules = {
        name: (isnull(name), f"left null and flagged in {flag}")
        for name, flag in zip(INTERPURCHASE_COLUMNS, MISSING_FLAGS)
    }
    rules["return_rate"] = (
        col("return_rate") > MAX_RETURN_RATE,
        f"capped at {MAX_RETURN_RATE}, with the original in return_rate_raw",
    )
    row_exprs = [
        {
            "column_name": lit(name),
            "n_affected": count_if(is_affected),
            "treatment": lit(description),
        }
        for name, (is_affected, description) in rules.items()
    ]
    return aggregate_to_rows(features, row_exprs)
