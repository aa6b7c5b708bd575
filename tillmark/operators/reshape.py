"""Helpers to union DataFrames, unpivot columns and join small aggregates back onto large tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from tillmark.runtime import create_local_df

MAX_BROADCAST_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot columns into ``feature`` and ``value`` rows, so that one aggregation covers all columns."""
    cast_df = df.selectExpr(
        *id_columns,
        *(f"cast(`{name}` as {as_type}) as `cell {name}`" for name in columns),
    )
    return cast_df.unpivot(
        list(id_columns),
        [col(f"`cell {name}`").alias(name) for name in columns],
        "feature",
        "value",
    )


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several rows per group in one aggregation. Without ``by``, rows are returned even for empty input."""
    structs = [
        struct(*(expr.alias(name) for name, expr in row.items())) for row in row_exprs
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )


def with_missing_features(report_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature that is missing from a per-feature report."""
    feature_names_df = create_local_df(
        report_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(report_df, "feature", "left")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect ``df`` and add a broadcast hint. Above ``max_rows``, return it unchanged for a shuffle join."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def null_safe_left_join(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join on the ``by`` columns, treating null join keys as equal."""
    key_aliases = {name: f"_group_{name}" for name in by}
    join_conditions: list[Column] = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def with_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's summary columns to its rows. Without ``by``, they are added as literals."""
    if by:
        return null_safe_left_join(df, broadcast_if_small(summary_df), by)
    row = summary_df.first()
    return df.withColumns(
        {
            field.name: lit(row[field.name] if row else None).cast(field.dataType)
            for field in summary_df.schema
        }
    )
