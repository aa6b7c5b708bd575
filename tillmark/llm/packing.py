"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillmark.errors import DataError
from tillmark.llm.batches import slice_text_batches, lengths_to_offsets, concat_ranges
from tillmark.llm.bin_packing import plan_bins, assign_slots
from tillmark.llm.frames import get_shuffle_partitions
from tillmark.llm.tokenising import TEXT_BYTES_PER_STEP, SharedTokenizer, TextEncoder
from tillmark.runtime import collect_bounded, create_local_df, materialise

SHARDS_PER_PARTITION = 4

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "size long, first_rank long, end_rank long, per_bin long, first_bin long, first_offset long"


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_offsets(end - start)),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into the fewest pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). The first piece holds the remainder, so all others are full.

    Null or empty text produces one piece containing only ``eos_id``. Rows with a null or duplicate id are processed
    like any other, and empty input returns no pieces. Other columns are ignored.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer)
        for batch in batches:
            row_offset = 0
            for texts in slice_text_batches([batch["text"]], TEXT_BYTES_PER_STEP):
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], encode(texts), capacity, eos_id
                )
                row_offset += len(texts)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenise_batches, _PIECES_SCHEMA
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign a 0-based rank to the rows of each length, sharding frequent lengths to avoid skew.

    Each length is split into shards in proportion to its row count. This gives at most one shard per length plus a
    few per shuffle partition, which bounds the size of both broadcasts.
    """
    spark = df.sparkSession
    rows_per_shard = sum(histogram.values()) / (
        SHARDS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    shard_counts = [
        (length, math.ceil(count / rows_per_shard))
        for length, count in histogram.items()
    ]
    shards = broadcast(create_local_df(spark, shard_counts, "length long, shards long"))
    sharded = df.join(shards, "length").withColumn("shard", pmod("draw", "shards"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("ahead", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw", "row.doc_id", "row.piece")
    )
    return sharded.join(broadcast(offsets), ["length", "shard"]).withColumn(
        "rank", col("ahead") + row_number - 1
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Bin packing is solved globally, so partitioning adds no extra sequences. Spark builds a histogram of piece
    lengths, with at most ``capacity`` entries, which is packed using dominance reduction and best fit. Spark then
    ranks the pieces of each length and joins them to the planned slots. The plan has a few patterns per length
    regardless of the piece count, so it is broadcast. Pieces of equal length are ordered by a hash, which mixes the
    documents and keeps task retries deterministic.

    Duplicate rows each get their own slot, and empty input returns no rows. Other columns are passed through, so
    drop ``ids`` first if only the layout is needed. Raises ``DataError`` for a length outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in pieces.dtypes
        if "map<" not in dtype
    ]
    length = when(col("length").between(1, capacity), col("length").cast("long")).alias(
        "length"
    )
    rows = materialise(
        pieces.select(
            struct("*").alias("row"), length, xxhash64(*hashable_cols).alias("draw")
        )
    )
    histogram = dict(
        collect_bounded(rows.groupBy("length").count(), capacity + 1, "piece lengths")
    )
    if None in histogram:
        raise DataError(f"{histogram[None]} pieces have no length from 1 to {capacity}")

    slots = broadcast(
        create_local_df(
            pieces.sparkSession,
            assign_slots(plan_bins(histogram, capacity)),
            _SLOTS_SCHEMA,
        )
    )
    join_condition = expr("length = size and rank >= first_rank and rank < end_rank")
    return (
        _rank_within_length(rows, histogram)
        .join(slots, join_condition)
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) div per_bin as sequence_id",
            "first_offset + (rank - first_rank) % per_bin * size as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks.

    A sequence has at most as many pieces as tokens, so the group size is bounded.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
