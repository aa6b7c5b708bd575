"""Test that streaming results match batch results regardless of arrival order and after a crash."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.samples import Invoice
from tests.support import assert_same_table, run_sql, write_tables
from tillmark.runtime import create_local_df
from tillmark.sources.warehouse import Upsert, Warehouse
from tillmark.streaming import jobs, jobs_sql
from tillmark.streaming.runner import upsert_customer_summaries

STREAMED_TABLES = {
    "stream_invoice_upsert": "raw_lines",
    "stream_customer_rfm": "invoice_lines",
    "stream_churn_lapses": "invoices",
    "stream_quality_monitor": "raw_lines",
    "stream_prediction_drift": "churn_scores",
}


def append_input_file(data_dir, table, part_number, rows):
    """Add a Parquet part file to a table's input directory."""
    table_dir = data_dir / f"{table}.parquet"
    write_tables(table_dir, **{table: rows})
    (table_dir / f"{table}.parquet").rename(table_dir / f"part-{part_number}.parquet")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch, name
):
    tables = samples.build_all_tables()
    source_table = STREAMED_TABLES[name]
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "warehouse"
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    early_rows, late_rows = rows[::2], rows[1::2]
    if source_table == "churn_scores":
        # The reference run must be complete when its bins are frozen. The second batch redelivers it.
        early_rows = [row for row in rows if row[1] == samples.CUTOFF]
        late_rows = rows
    write_tables(data_dir, **tables)

    def run_job():
        return getattr(jobs, name)(spark, str(data_dir), str(warehouse_dir))

    def publish_then_crash(*args, publish=Warehouse.publish, **kwargs):
        publish(*args, **kwargs)
        raise OSError("crashed")

    append_input_file(data_dir, source_table, 0, early_rows)
    run_job()
    append_input_file(data_dir, source_table, 1, late_rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Warehouse, "publish", publish_then_crash)
        run_job()
    assert_same_table(
        run_job().toArrow(), run_sql(odd_data, getattr(jobs_sql, name.upper()))
    )
    if name == "stream_invoice_upsert":
        assert spark.read.parquet(
            str(warehouse_dir / jobs.QUARANTINE_FOLDER)
        ).count() == len(samples.INVALID_LINES)


def test_late_invoice_merges_two_activity_periods(spark, tmp_path, warehouse_dir):
    def compute_activity_periods():
        rows = (
            jobs.stream_churn_lapses(spark, str(tmp_path), warehouse_dir)
            .orderBy("first_date")
            .collect()
        )
        return [
            (str(row.first_date), str(row.last_date), row.n_invoices, row.has_lapsed)
            for row in rows
        ]

    invoices = samples.build_store_tables(
        [Invoice(1, day) for day in ("2010-06-09", "2011-06-10", "2010-12-09")]
    )["invoices"]
    append_input_file(tmp_path, "invoices", 0, invoices[:2])
    assert compute_activity_periods() == [
        ("2010-06-09", "2010-06-09", 1, True),
        ("2011-06-10", "2011-06-10", 1, False),
    ]
    append_input_file(tmp_path, "invoices", 1, invoices[2:])
    assert compute_activity_periods() == [("2010-06-09", "2011-06-10", 3, False)]


def test_late_reference_run_backfills_drift_rows(
    spark, odd_data, tmp_path, warehouse_dir
):
    rows = samples.churn_scores()
    reference_rows = [row for row in rows if row[1:3] == (samples.CUTOFF, "final")]
    append_input_file(
        tmp_path, "churn_scores", 0, [row for row in rows if row not in reference_rows]
    )
    initial_df = jobs.stream_prediction_drift(spark, str(tmp_path), warehouse_dir)
    assert {row.model_name for row in initial_df.collect()} == {"baseline", "flat"}
    append_input_file(tmp_path, "churn_scores", 1, reference_rows)
    final_df = jobs.stream_prediction_drift(spark, str(tmp_path), warehouse_dir)
    assert_same_table(
        final_df.toArrow(), run_sql(odd_data, jobs_sql.STREAM_PREDICTION_DRIFT)
    )


def test_small_batches_read_and_rewrite_only_affected_buckets(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    files_read = set()

    def count_orders(orders_df):
        files_read.update(orders_df.inputFiles())
        return orders_df.groupBy("customer_id").count()

    def upsert_orders(orders):
        batch_df = create_local_df(spark, orders, "customer_id long, number int")
        upsert_customer_summaries(
            warehouse,
            Upsert("orders", batch_df, ["customer_id", "number"]),
            "totals",
            count_orders,
        )

    def get_stored_files() -> set[str]:
        return {
            *warehouse.read("orders").inputFiles(),
            *warehouse.read("totals").inputFiles(),
        }

    def extract_buckets(files: set[str]) -> set[str]:
        return {re.search(r"bucket=\d+", path)[0] for path in files}

    upsert_orders([(customer_id, 0) for customer_id in range(200)])
    initial_files = get_stored_files()
    files_read.clear()
    for order_number in range(20):
        upsert_orders([(7, order_number)])
    assert (
        len(extract_buckets(initial_files))
        > 1
        == len(extract_buckets(files_read | (get_stored_files() ^ initial_files)))
    )
    assert len(get_stored_files() - initial_files) < 20
    assert dict(warehouse.read("totals").collect()) == {
        **dict.fromkeys(range(200), 1),
        7: 20,
    }
