"""Tests that shared passes limit resource usage: small blocks, minimal replication and one checkpoint at a time."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import RDD

from tillmark.models import blocks
from tillmark.models.blocks import Blocks
from tillmark.runtime import get_shared_folder


def make_row_count_blocks(spark, n_rows, n_fits, **options):
    df = spark.range(n_rows).toDF("customer_id")
    return Blocks(
        df, n_rows, n_fits, lambda batch: {"n_rows": batch.num_rows}, **options
    )


def test_large_shard_is_split_into_small_blocks_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_SHARD_ROWS", 100_000)
    with make_row_count_blocks(spark, 100_000, 1) as count_blocks:
        ((sizes,),) = count_blocks.aggregate(
            {0: None}, lambda block, *_: [[block["n_rows"]]]
        ).values()
    assert sum(sizes) == 100_000 and max(sizes) < 40_000


def test_updates_retain_only_one_checkpoint(spark):
    def count_update(block, fit_id, _):
        block[fit_id] = block.get(fit_id, 0) + 1

    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_checkpoints = set(shared_dir.rglob("rdd-*"))
    with make_row_count_blocks(spark, 10, 1) as count_blocks:
        for _ in range(3):
            count_blocks.update({0: None}, count_update)
    assert count_blocks.aggregate(
        {0: None}, lambda block, fit_id, _: [block[fit_id]]
    ) == {0: [3]}
    assert len(set(shared_dir.rglob("rdd-*")) - initial_checkpoints) == 1


def test_search_with_many_fits_limits_shard_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_SHARD_ROWS", 10)
    with make_row_count_blocks(spark, 160, 250) as count_blocks:
        assert count_blocks.n_shards <= 2
        totals = count_blocks.aggregate(
            dict.fromkeys(range(250)),
            lambda block, *_: [block["n_rows"]],
            lambda _, sums: sums,
        )
    assert totals == dict.fromkeys(range(250), [160])


def test_stateless_fits_do_not_replicate_rows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_SHARD_ROWS", 1)
    with make_row_count_blocks(spark, 1000, 100, keeps_state=False) as count_blocks:
        assert count_blocks.n_lanes == 1


def test_aggregate_and_discard_clean_up_shuffle_and_checkpoint_files(
    spark, monkeypatch
):
    def list_temp_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        shuffle_files = {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }
        return shuffle_files | set(
            Path(urlparse(get_shared_folder(spark)).path).rglob("rdd-*")
        )

    original_clean = RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD, "cleanShuffleDependencies", lambda rdd: original_clean(rdd, blocking=True)
    )
    monkeypatch.setattr(blocks, "MAX_SHARD_ROWS", 50)
    initial_files = list_temp_files()
    with make_row_count_blocks(spark, 100, 1) as count_blocks:
        assert count_blocks.aggregate(
            {0: None}, lambda block, *_: [block["n_rows"]], lambda _, sums: sums
        ) == {0: [100]}
        count_blocks.discard()
    assert list_temp_files() <= initial_files


@pytest.mark.parametrize(("n_partitions", "stays"), [(4, True), (1, False)])
def test_prepartitioned_input_is_shuffled_only_with_too_few_partitions(
    spark, monkeypatch, n_partitions, stays
):
    def build_block(batch):
        return {"ids": batch["customer_id"].to_pylist()}

    monkeypatch.setattr(blocks, "MAX_SHARD_ROWS", 50)
    df = spark.range(0, 100, 1, n_partitions).toDF("customer_id")
    with Blocks(df, 100, 1, build_block, is_spread=True) as id_blocks:
        first_ids, second_ids = sorted(
            id_blocks.aggregate({0: None}, lambda block, *_: [[block["ids"]]])[0][0]
        )
    assert (
        sorted(first_ids + second_ids) == list(range(100))
        and (first_ids == list(range(50))) == stays
    )
