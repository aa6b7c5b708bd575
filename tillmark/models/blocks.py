"""Run many iterative fits over the same customers, sharing each pass over the data.

A cross-validated search or clustering with restarts needs dozens of fits. MLlib would run a chain of Spark
jobs for each; here one job advances them all. Customers are hash-partitioned into shards and cached as small
NumPy blocks. In each pass, every task streams its blocks and reduces them to a few sums per fit, and only these
sums, or results derived from them, are collected. Tasks are stateless between passes and the blocks are
checkpointed, so losing an executor costs one task. Blocks are stored in an RDD because a fit makes hundreds
of short passes, and query planning would take longer than each pass.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillmark.runtime import get_shared_folder

Block = dict[Any, Any]
Sums = Sequence[np.ndarray]

# Shard size bounds. The minimum is the smallest shard that justifies its own task.
MIN_SHARD_ROWS = 25_000
MAX_SHARD_ROWS = 500_000

# Rows a task holds in Python at a time, regardless of shard size.
BLOCK_ROWS = 32_768

# Maximum number of fits whose per-row state is stored in one block.
MAX_LANE_FITS = 32

# Maximum number of partial aggregates a task merges per fit.
MERGE_FAN_IN = 32


def shard_count(
    df: DataFrame, n_rows: int, min_rows: int | None = None, cores: int | None = None
) -> int:
    """Return a partition count that uses ``cores`` (default: all) while avoiding oversized or tiny partitions."""
    cores = cores or df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(n_rows / MAX_SHARD_ROWS),
        min(cores, math.ceil(n_rows / (min_rows or MIN_SHARD_ROWS))),
    )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``n_rows``. The last batch may be smaller."""
    buffer, remaining = [], n_rows
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = n_rows
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < n_rows:
        yield pa.concat_batches(buffer)


def _checkpoint_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _release_blocks(blocks: RDD) -> None:
    """Unpersist the blocks and delete the checkpoint files written by ``_checkpoint_blocks``."""
    blocks.unpersist()
    path = getattr(blocks.context._jvm, "org.apache.hadoop.fs.Path")(
        blocks.getCheckpointFile()
    )
    path.getFileSystem(blocks.context._jsc.hadoopConfiguration()).delete(path, True)


def add_sums(first: Sums, second: Sums) -> Sums:
    return [left + right for left, right in zip(first, second)]


def _merge_by_key(
    entries: Iterable[tuple[Any, Sums]], merge: Callable[[Sums, Sums], Sums]
) -> dict[Any, Sums]:
    totals: dict[Any, Sums] = {}
    for key, sums in entries:
        totals[key] = merge(totals[key], sums) if key in totals else sums
    return totals


class Blocks:
    """Packed rows shared by ``n_fits`` fits, indexed from 0. Use as a context manager to unpersist them on exit.

    With fewer shards than cores, each shard is replicated into lanes that each handle a subset of the fits. Shards
    are also replicated if many fits will ``update`` the blocks; pass ``keeps_state=False`` if none will. Instances
    used concurrently should each take only their ``core_share`` of the cluster. Set ``is_spread`` to allow skipping
    the shuffle when the input partitions are balanced and no result depends on which shard holds a row.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        n_fits: int,
        pack: Callable[[pa.RecordBatch], Block],
        keeps_state: bool = True,
        core_share: float = 1.0,
        block_rows: int | None = None,
        is_spread: bool = False,
    ):
        self._spark, block_rows = df.sparkSession, block_rows or BLOCK_ROWS
        cores = math.ceil(self._spark.sparkContext.defaultParallelism * core_share)
        min_lanes = max(1, math.ceil(n_fits / MAX_LANE_FITS)) if keeps_state else 1
        # Every shard emits sums for every fit, so use fewer, larger shards when lanes already provide parallelism.
        self.n_shards = shard_count(df, n_rows, MIN_SHARD_ROWS * min_lanes, cores)
        self.n_lanes = max(min_lanes, min(n_fits, cores // self.n_shards))
        self.is_one_block = self.n_shards == 1 and n_rows <= block_rows

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, block_rows):
                yield pa.record_batch(
                    {
                        "content": [
                            pickle.dumps((batch["_lane"][0].as_py(), pack(batch)))
                        ]
                    }
                )

        replicated = df.selectExpr(
            "*", f"explode(sequence(0, {self.n_lanes - 1})) as _lane"
        )
        if (
            is_spread
            and self.n_lanes == 1
            and df.rdd.getNumPartitions() >= self.n_shards
        ):
            replicated = replicated.coalesce(self.n_shards)
        else:
            shard = expr(f"int(pmod(xxhash64(customer_id), {self.n_shards}))")
            replicated = replicated.repartitionById(
                self.n_shards * self.n_lanes, shard * self.n_lanes + col("_lane")
            )
        get_shared_folder(self._spark)
        packed = replicated.mapInArrow(pack_batches, "content binary").rdd
        self._blocks = _checkpoint_blocks(
            packed.map(lambda row: pickle.loads(row.content))
        )
        packed.cleanShuffleDependencies()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def discard(self) -> None:
        """Unpersist the blocks and delete their checkpoint. Call only when nothing will read them again."""
        _release_blocks(self._blocks)

    def aggregate(
        self,
        fits: Mapping[int, Any],
        compute_sums: Callable[[Block, int, Any], Sums],
        finalise: Callable[[Any, Sums], Any] | None = None,
        merge: Callable[[Sums, Sums], Sums] = add_sums,
    ) -> dict[int, Any]:
        """Run one pass: call ``compute_sums`` per block and fit, ``merge`` the results and ``finalise`` each total.

        Without ``finalise``, the totals themselves are returned. They must be small, because up to
        ``MERGE_FAN_IN`` partial aggregates per fit are collected to the driver to avoid the last shuffle.
        """
        n_lanes, fan_in = self.n_lanes, MERGE_FAN_IN

        def aggregate_partition(
            partition_id: int, blocks: Iterable[tuple[int, Block]]
        ) -> Iterable[tuple[tuple[int, int], Sums]]:
            entries = (
                ((fit_id, partition_id // n_lanes), compute_sums(block, fit_id, fit))
                for lane, block in blocks
                for fit_id, fit in fits.items()
                if fit_id % n_lanes == lane
            )
            return _merge_by_key(entries, merge).items()

        def rekey(entry: tuple[tuple[int, int], Sums]) -> tuple[tuple[int, int], Sums]:
            (fit_id, group_id), sums = entry
            return (fit_id, group_id // fan_in), sums

        def finalise_entry(
            entry: tuple[tuple[int, int], Sums],
        ) -> tuple[tuple[int, int], Any]:
            (fit_id, group_id), sums = entry
            return (fit_id, group_id), finalise(fits[fit_id], sums)

        partials = self._blocks.mapPartitionsWithIndex(aggregate_partition)
        n_groups = self.n_shards
        while n_groups > (1 if finalise else fan_in):
            n_groups = math.ceil(n_groups / fan_in)
            partials = partials.map(rekey).reduceByKey(
                merge, max(1, min(len(fits) * n_groups, self.n_shards * n_lanes))
            )
        results = (partials.map(finalise_entry) if finalise else partials).collect()
        if n_groups < self.n_shards:
            # Spark would otherwise keep every pass's shuffle files until the driver runs garbage collection.
            partials.cleanShuffleDependencies()
        return _merge_by_key(((fit_id, sums) for (fit_id, _), sums in results), merge)

    def update(
        self, fits: Mapping[int, Any], update_fn: Callable[[Block, int, Any], None]
    ) -> None:
        """Apply ``update_fn`` to each fit's state in every block, replacing the previous checkpoint."""
        n_lanes = self.n_lanes

        def update_block(entry: tuple[int, Block]) -> tuple[int, Block]:
            lane, block = entry
            for fit_id, fit in fits.items():
                if fit_id % n_lanes == lane:
                    update_fn(block, fit_id, fit)
            return entry

        previous_blocks, self._blocks = self._blocks, _checkpoint_blocks(
            self._blocks.map(update_block)
        )
        _release_blocks(previous_blocks)

    def unpack(
        self, to_batches: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Convert the blocks back to a DataFrame, which is valid until the next ``update``."""

        def unpickle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(content.as_buffer())
                for batch in batches
                for content in batch["content"]
            )

        pickled = (
            self._blocks.values()
            .flatMap(to_batches)
            .map(lambda batch: (pickle.dumps(batch),))
        )
        return self._spark.createDataFrame(pickled, "content binary").mapInArrow(
            unpickle_batches, schema
        )


def arrays_to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row; the inverse of ``arrays_to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
