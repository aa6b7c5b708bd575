"""Distributed ranks and running totals over groups of any size.

A window over a whole group or table runs in a single task. These operators instead range-partition
the rows, aggregate each partition independently, and add the totals of preceding partitions as an
offset. The partitioned data is checkpointed first: range bounds are sampled, so recomputing it could
produce different boundaries and invalidate the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillmark.operators.reshape import with_group_summary, null_safe_left_join
from tillmark.runtime import materialise

Order = Sequence[str | Column]


def _running_totals_within_partitions(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"cum_{name}")
            for name in count_columns
        ),
        *(
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in count_columns
        ),
    )


def with_running_totals(
    frame: DataFrame, by: Sequence[str], order_by: Order, count_columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``cum_<name>`` and the group total ``total_<name>`` for each count column.

    ``order_by`` must be unique within a group, which also allows otherwise tied rows to be split across partitions.
    """
    partitioned = materialise(
        frame.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = ["_slice", *by]
    window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(
            *keys,
            count("*").over(full_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in count_columns
            ),
            *(
                F.sum(name).over(full_window).alias(f"_all_{name}")
                for name in count_columns
            ),
        )
        .where("_slices > 1")
    )
    return null_safe_left_join(
        _running_totals_within_partitions(partitioned, keys, order_by, count_columns),
        broadcast(offsets),
        keys,
    ).selectExpr(
        *frame.columns,
        *(
            f"cum_{name} + coalesce(_before_{name}, 0) as cum_{name}"
            for name in count_columns
        ),
        *(
            f"coalesce(_all_{name}, total_{name}) as total_{name}"
            for name in count_columns
        ),
    )


def with_rank(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Order,
    rank_column: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, if ``size`` names a column, the group's row count.

    Rows in each sorted partition get consecutive ids, so they are shuffled only once. End ``order_by`` with a
    unique column to make the numbering deterministic.
    """
    partitioned = materialise(
        frame.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    keys = ["_slice", *by]
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(keys)
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            *keys,
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - col("_last_id")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    output_exprs = [
        f"_id + _offset as {rank_column}",
        *([f"_size as {size}"] if size else []),
    ]
    return with_group_summary(partitioned, offsets, keys).selectExpr(
        *frame.columns, *output_exprs
    )
