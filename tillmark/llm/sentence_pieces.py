"""SentencePiece encoding and decoding. A parallel max-plus scan distributes large documents across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillmark.llm import max_plus
from tillmark.llm.batches import to_list_array, cuts, make_text_udf
from tillmark.llm.frames import collect_in_order, text_or_empty
from tillmark.llm.piece_lattice import Chunk, PieceLattice, load_lattice

CHUNK_CHARS = 1 << 14
CHUNKS_PER_BLOCK = 512
TEXT_BYTES_PER_BATCH = 2 << 20

_CHUNK_ARROW_TYPE = pa.struct(
    [("window", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_MATRIX_ARROW_TYPE = pa.list_(pa.list_(pa.float64()))
_BOUNDARY_STATES_ARROW_TYPE = pa.list_(
    pa.struct([("entry", pa.int32()), ("exit", pa.int32())])
)


def _to_id_lists(encodings: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(encodings), [len(ids) for ids in encodings])


def _max_plus_product(matrices: Column) -> Column:
    @arrow_udf("array<array<double>>")
    def product(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                max_plus.product(list(map(np.array, seq.as_py()))).tolist()
                for seq in sequences
            ],
            _MATRIX_ARROW_TYPE,
        )

    return product(matrices)


def _boundary_states(
    matrices: Column, entry_state: Column, exit_state: Column
) -> Column:
    """Return each matrix's ``entry`` and ``exit`` state on the Viterbi path from ``entry_state`` to ``exit_state``."""

    @arrow_udf("array<struct<entry: int, exit: int>>")
    def find_boundary_states(
        sequences: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        paths = (
            max_plus.viterbi_path(
                list(map(np.array, seq.as_py())), start_state, end_state
            )
            for seq, start_state, end_state in zip(
                sequences, start_states.to_pylist(), end_states.to_pylist()
            )
        )
        return pa.array(
            [list(zip(states, states[1:])) for states in paths],
            _BOUNDARY_STATES_ARROW_TYPE,
        )

    return find_boundary_states(matrices, entry_state, exit_state)


def _scan(matrices: DataFrame, chunks_per_block: int) -> DataFrame:
    """Return each chunk's boundary states (``passage``) on the Viterbi path through its document.

    The up-sweep multiplies the matrices of each block. The products determine the states between blocks, and the
    down-sweep resolves the states within each block. With the default sizes, the longest string that Spark can
    hold has 256 blocks, so two levels keep every group small.
    """
    # A nullable join key adds a null filter on one side only, which would stop Spark from reusing the shuffles below.
    block = expr(f"coalesce(int(number div {chunks_per_block}), 0)").alias("block")
    blocks = matrices.groupBy("document", block).agg(
        collect_in_order("number", "matrix").alias("matrices")
    )
    block_states = (
        blocks.select(
            "document", "block", _max_plus_product(col("matrices")).alias("matrix")
        )
        .groupBy("document")
        .agg(collect_in_order("block", "matrix").alias("matrices"))
        .select(
            "document",
            posexplode(_boundary_states(col("matrices"), lit(0), lit(0))).alias(
                "block", "passage"
            ),
        )
    )
    chunk_states = _boundary_states(
        col("matrices"), col("passage.entry"), col("passage.exit")
    )
    return (
        blocks.join(block_states, ["document", "block"])
        .select("document", "block", posexplode(chunk_states).alias("place", "passage"))
        .selectExpr(
            "document",
            f"cast(block * {chunks_per_block} + place as int) as number",
            "passage",
        )
    )


class SentencePieceCodec:
    """Codec for a BPE or unigram model with byte fallback. Tables are broadcast, so executors need no model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        lattice = load_lattice(model_path)
        broadcast_lattice = spark.sparkContext.broadcast(tuple(lattice))
        self._longest_piece = lattice.longest
        self._lattice: Callable[[], PieceLattice] = lambda: PieceLattice(
            *broadcast_lattice.value
        )

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        chunks_per_block: int = CHUNKS_PER_BLOCK,
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_chunks`` and the SentencePiece ``ids`` of each row's full text.

        Texts are split every ``chunk_chars`` characters, even mid-word, and the chunks are repartitioned across the
        cluster. Each chunk yields a transfer matrix, a scan over the matrices selects the pieces that span chunk
        boundaries, and each chunk is then backtraced independently. A single-chunk text has one state at each end,
        so it needs no scan or shuffle. If two segmentations tie under a unigram model, either may be returned.

        Null text is treated as empty and has no ids. Each input row produces one output row, even with a null or
        duplicate id, and empty input gives empty output. Other columns are ignored.
        """
        if chunk_chars < 2 * self._longest_piece:
            raise ValueError(
                f"a chunk must have room for two pieces of {self._longest_piece} characters"
            )
        text = text_or_empty()
        document_key = struct("doc_id", xxhash64(text).alias("text_hash"))
        keyed_docs = docs.select(document_key.alias("document"), text.alias("text"))
        is_long = length("text") > chunk_chars
        encoded_short = keyed_docs.where(~is_long).select(
            "document.*", lit(1).alias("n_chunks"), self._only_chunk().alias("ids")
        )

        chunks = (
            keyed_docs.where(is_long)
            .select(
                "document",
                posexplode(self._chunks(chunk_chars)).alias("number", "chunk"),
            )
            .repartition("document", "number")
            .groupBy("document", "number", "chunk")
            .agg(count("*").cast("int").alias("copies"))
        )
        chunk_states = _scan(
            chunks.withColumn("matrix", self._transfer_matrix()), chunks_per_block
        )
        encoded_long = (
            chunks.join(chunk_states.hint("shuffle_hash"), ["document", "number"])
            .withColumn("ids", self._backtrace())
            .groupBy("document", "copies")
            .agg(collect_in_order("number", "ids").alias("parts"))
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                "document.*",
                size("parts").alias("n_chunks"),
                flatten("parts").alias("ids"),
            )
        )
        return encoded_short.unionByName(encoded_long)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. A null array gives null; null, control and unknown ids are skipped.

        The result is the normalised text. For a model without normalisation, that is the original, except that
        SentencePiece reads a literal U+2581 as a space.
        """
        get_lattice = self._lattice

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start, stop in cuts(
                    4 * pc.list_value_length(batch).fill_null(0).to_numpy(),
                    TEXT_BYTES_PER_BATCH,
                ):
                    yield get_lattice().decode(batch[start:stop])

        return decode(ids)

    def _only_chunk(self) -> Column:
        get_lattice = self._lattice

        def backtrace(texts: pa.Array) -> pa.Array:
            lattice = get_lattice()
            return _to_id_lists(
                [
                    lattice.backtrace(*lattice.chunks(text), 0, 0)
                    for text in texts.to_pylist()
                ]
            )

        return make_text_udf("array<int>", lambda: backtrace, TEXT_BYTES_PER_BATCH)(
            "text"
        )

    def _chunks(self, chunk_chars: int) -> Column:
        get_lattice = self._lattice

        def split(texts: pa.Array) -> pa.Array:
            return pa.array(
                [get_lattice().chunks(text, chunk_chars) for text in texts.to_pylist()],
                pa.list_(_CHUNK_ARROW_TYPE),
            )

        return make_text_udf(
            "array<struct<window: string, start: int, end: int>>",
            lambda: split,
            TEXT_BYTES_PER_BATCH,
        )("text")

    def _transfer_matrix(self) -> Column:
        get_lattice = self._lattice

        @arrow_udf("array<array<double>>")
        def transfer_matrix(chunks: pa.Array) -> pa.Array:
            return pa.array(
                [
                    get_lattice().transfer_matrix(Chunk(**chunk.as_py())).tolist()
                    for chunk in chunks
                ],
                _MATRIX_ARROW_TYPE,
            )

        return transfer_matrix("chunk")

    def _backtrace(self) -> Column:
        get_lattice = self._lattice

        @arrow_udf("array<int>")
        def backtrace(
            chunks: pa.Array, entry_states: pa.Array, exit_states: pa.Array
        ) -> pa.Array:
            parsed = (Chunk(**chunk.as_py()) for chunk in chunks)
            return _to_id_lists(
                list(
                    map(
                        get_lattice().backtrace,
                        parsed,
                        entry_states.to_pylist(),
                        exit_states.to_pylist(),
                    )
                )
            )

        return backtrace("chunk", "passage.entry", "passage.exit")
