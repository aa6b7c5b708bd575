"""Detect how corrections to historical transactions change published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

_KEY = ["customer_id", "cutoff_date"]


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of the labelled features, adding ``previous_is_churned`` and ``change_type`` to every row.

    The change type is added, removed, changed or unchanged, using null-safe comparison. Only removed rows keep
    their old values.
    """
    value_struct = struct(*(name for name in new_df.columns if name not in _KEY))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
    )
    return (
        old_df.select(*_KEY, value_struct.alias("old"))
        .join(new_df.select(*_KEY, value_struct.alias("new")), _KEY, "full")
        .withColumns(
            {
                "shown": coalesce(new, old),
                "change_type": change_type.otherwise("changed"),
            }
        )
        .select(
            *_KEY,
            "shown.*",
            old["is_churned"].alias("previous_is_churned"),
            "change_type",
        )
    )
