"""Executor-side Arrow helpers for limiting batch size and converting between list arrays and flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def cuts(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with total weight up to ``max_weight``. An oversized item gets its own range."""
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, cum_weights[start] + max_weight, "right"))
            - 1,
        )
        yield start, stop
        start = stop


def slice_text_batches(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Split text batches into size-limited slices, preserving order and replacing nulls with empty strings."""
    for batch in batches:
        texts = batch.fill_null("")
        for start, stop in cuts(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[start:stop]


def make_text_udf(
    return_type: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    max_bytes: int,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``make_batch_fn`` once per task and applies the result to size-limited slices."""

    @arrow_udf(return_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_batch_fn(), slice_text_batches(batches, max_bytes))

    return process_texts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign batch boundaries so that no group spans two batches. The input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        last_group_start = int(run_bounds(*(table[key].to_numpy() for key in keys))[-2])
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:]
    if pending is not None and pending.num_rows:
        yield pending
