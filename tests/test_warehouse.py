"""Test that publishing is atomic and modifies only the targeted tables, partitions and keys."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from tillmark.errors import DataError, MissingInputError, TillmarkError
from tillmark.runtime import create_local_df, map_concurrently, get_shared_folder
from tillmark.sources import warehouse as warehouse_module
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Replace, ReplaceSlices, Upsert, Warehouse


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(spark, rows, "key int, value string")


def read_sorted_rows(warehouse, table_name="notes", where=None):
    return sorted(map(tuple, warehouse.read(table_name, where).collect()))


def test_failed_write_leaves_all_tables_unchanged(warehouse, table):
    warehouse.publish(notes=table((1, "old")), others=table((2, "old")))
    failing_df = (
        table((2, "new"))
        .repartition(2)
        .withColumn("value", raise_error("stopped").cast("string"))
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish(notes=table((1, "new")), others=failing_df)
    assert read_sorted_rows(warehouse) + read_sorted_rows(warehouse, "others") == [
        (1, "old"),
        (2, "old"),
    ]


def test_audit_reads_staged_rows_and_can_abort_publish(warehouse, table):
    def reject_release(release):
        raise DataError(release.read("notes").first().value)

    warehouse.publish(notes=table((1, "old")))
    with pytest.raises(DataError, match="new"):
        warehouse.publish(notes=table((1, "new")), audit=reject_release)
    assert read_sorted_rows(warehouse) == [(1, "old")]


def test_overwrites_only_target_partitions_even_with_empty_input(warehouse, table):
    warehouse.publish(
        ReplaceSlices(
            "notes",
            table((1, "a"), (2, "b"), (3, "c")),
            [{"key": key} for key in (1, 2, 3)],
        )
    )
    warehouse.publish(
        Replace("notes", table((1, "z")), {"key": 1}),
        ReplaceSlices("notes", table(), [{"key": 2}]),
    )
    assert read_sorted_rows(warehouse) == [(1, "z"), (3, "c")]
    assert read_sorted_rows(warehouse, where={"key": 2}) == []


def test_row_outside_target_partitions_raises(warehouse, table):
    with pytest.raises(Exception, match="none of the slices"):
        warehouse.publish(
            ReplaceSlices("notes", table((1, "a"), (2, "b")), [{"key": 1}])
        )


def test_upserts_replace_all_rows_for_key_before_and_after_compaction(
    spark, warehouse_dir, table, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "BUCKETS_PER_CORE", 1000)
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 3)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.publish(notes=table((1, "a"), (1, "b"), (2, "c")))
    warehouse.publish(Upsert("notes", table((1, "d"), (3, "e")), ["key"]))
    warehouse.publish(Upsert("notes", table((3, "f"), (3, "f")), ["key"]))
    assert read_sorted_rows(warehouse) == [(1, "d"), (2, "c"), (3, "f"), (3, "f")]
    release = warehouse.publish(
        Upsert("notes", table((2, "g"), (3, "h"), (3, "h")), ["key"])
    )
    assert {
        len(folders) for folders in release.tables["notes"]["upserts"].values()
    } == {1}
    assert read_sorted_rows(warehouse) == [(1, "d"), (2, "g"), (3, "h"), (3, "h")]


def test_overwrite_clears_basis_of_replaced_partition(warehouse, table):
    warehouse.publish(
        ReplaceSlices("notes", table((1, "a")), [{"key": 1}, {"key": 2}]),
        basis="strict",
    )
    warehouse.publish(Replace("notes", table((2, "b")), {"key": 2}))
    assert warehouse.has("notes", {"key": 1}, "strict") and warehouse.has(
        "notes", {"key": 2}
    )
    assert not warehouse.has("notes", {"key": 1}, "loose") and not warehouse.has(
        "notes", {"key": 2}, "strict"
    )


def test_concurrent_publishes_preserve_all_tables(spark, warehouse, table):
    table_names = [f"notes_{i}" for i in range(6)]
    map_concurrently(
        spark, lambda name: warehouse.publish(**{name: table((1, name))}), table_names
    )
    assert sorted(warehouse.latest().tables) == table_names


def test_warehouse_can_be_read_as_input_directory(spark, warehouse, warehouse_dir):
    warehouse.publish(
        crm_segments=spark.sql(
            "select 'New' as segment_name, 1 as other, 7L as customer_id"
        )
    )
    assert read_table(spark, warehouse_dir, "crm_segments").collect() == [(7, "New")]
    with pytest.raises(MissingInputError, match="invoices, products"):
        read_tables(spark, warehouse_dir, "invoices", "crm_segments", "products")


def test_unpublished_table_or_model_raises_missing_input_error(warehouse):
    with pytest.raises(MissingInputError, match="notes"):
        warehouse.read("notes")
    with pytest.raises(MissingInputError, match="model final"):
        warehouse.load_model("final")


def test_warehouse_defaults_to_shared_folder(spark):
    assert Warehouse(spark).folder.location.startswith(get_shared_folder(spark))


def test_missing_checkpoint_dir_falls_back_to_spark_warehouse_only_in_local_mode(
    spark, tmp_path
):
    def make_mock_session(master: str) -> SimpleNamespace:
        context = Mock(master=master, getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda folder: setattr(
            context, "getCheckpointDir", lambda: folder
        )
        conf = {"spark.sql.warehouse.dir": str(tmp_path)}
        return SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )

    with pytest.raises(TillmarkError, match="set spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))
    local_session = make_mock_session("local[2]")
    assert {get_shared_folder(local_session), get_shared_folder(local_session)} == set(
        map(str, tmp_path.iterdir())
    )
    assert len(list(tmp_path.iterdir())) == 1
