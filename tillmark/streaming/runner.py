"""Run streaming queries over all available input, so that a scheduler can call a job at any frequency.

Each query's checkpoint is stored in the warehouse alongside its table, and later runs resume from it. The
aggregations emit full values rather than increments, so replaying a micro-batch after a restart is
idempotent. No query uses a watermark, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillmark.operators.reshape import broadcast_if_small
from tillmark.runtime import materialise
from tillmark.sources.warehouse import Upsert, Warehouse

# Use RocksDB to keep state that grows with invoices or customers on disk rather than on the executor heap.
LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_foreach_batch_writer(
    aggregated_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "update",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's changed rows (all rows in 'complete' mode) to ``process_batch``."""
    return aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def upserts(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_columns: Sequence[str],
) -> DataStreamWriter:
    """Declare a warehouse table and build a writer that upserts a streaming aggregation's changed rows into it."""
    warehouse.declare(table, aggregated_df.schema)
    return build_foreach_batch_writer(
        aggregated_df,
        lambda batch_df: warehouse.publish(Upsert(table, batch_df, key_columns)),
    )


def upsert_customer_summaries(
    warehouse: Warehouse,
    detail_upsert: Upsert,
    summary_table: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert changed detail rows, then recompute the affected customers' summaries from all their detail rows.

    This is the second stage of an aggregation that a stream cannot do in one, such as counting distinct orders. The
    detail table's key starts with ``customer_id``, so only the buckets of the affected customers are read.
    """
    changed_rows = materialise(detail_upsert.rows)
    affected_customers = changed_rows.select("customer_id").distinct()
    stored_details = warehouse.publish(
        Upsert(detail_upsert.table, changed_rows, detail_upsert.key)
    ).read_buckets_of(detail_upsert.table, affected_customers)
    # Spark pushes a broadcast join below the aggregation. A shuffle join stays above it, avoiding customer skew.
    summaries = summarise(stored_details).join(
        broadcast_if_small(affected_customers), "customer_id", "left_semi"
    )
    warehouse.publish(Upsert(summary_table, summaries, ["customer_id"]))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that streaming queries copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    warehouse: Warehouse, *, large_state: bool = True, **writers: DataStreamWriter
) -> None:
    """Run the named streaming queries concurrently until they have processed all available files."""
    queries = []
    try:
        with _temporary_conf_defaults(
            warehouse.spark, LARGE_STATE_DEFAULTS if large_state else {}
        ):
            for name, writer in writers.items():
                checkpoint_path = warehouse.folder.path(f"_streams/{name}")
                queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(availableNow=True)
                    .start()
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
