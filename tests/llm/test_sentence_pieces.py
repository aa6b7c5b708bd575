from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_by_key
from tillmark.llm import max_plus, queries
from tillmark.llm.piece_lattice import PieceLattice, load_lattice
from tillmark.llm.sentence_pieces import SentencePieceCodec
from tillmark.llm.tokenising import resolve_tokenizer_path
from tillmark.runtime import create_local_df

MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "a" * 23,
    "=" * 37,
    " " * 19,
    "thetion",
    "▁",
]


@cache
def bpe_lattice() -> PieceLattice:
    return load_lattice(resolve_tokenizer_path(MODEL))


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))


@pytest.fixture(scope="module")
def codec(spark) -> SentencePieceCodec:
    return SentencePieceCodec(spark, resolve_tokenizer_path(MODEL))


def encode_in_chunks(lattice: PieceLattice, text: str, chunk_chars: int) -> list[int]:
    chunks = lattice.chunks(text, chunk_chars)
    states = max_plus.viterbi_path(
        [lattice.transfer_matrix(chunk) for chunk in chunks], 0, 0
    )
    return np.concatenate(
        list(map(lattice.backtrace, chunks, states, states[1:]))
    ).tolist()


def test_max_plus_product_and_viterbi_path_match_brute_force():
    sizes = [2, 3, 1, 4, 3, 2]
    matrices = [
        np.random.default_rng(seed).normal(size=shape)
        for seed, shape in enumerate(zip(sizes, sizes[1:]))
    ]

    def score_path(path) -> float:
        return sum(matrix[step] for matrix, step in zip(matrices, zip(path, path[1:])))

    best_path = max(product([1], *map(range, sizes[1:-1]), [0]), key=score_path)
    assert max_plus.viterbi_path(matrices, 1, 0) == list(best_path)
    partial_products = [max_plus.product(matrices[:2]), max_plus.product(matrices[2:])]
    assert max_plus.product(partial_products)[1, 0] == pytest.approx(
        score_path(best_path)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14), st.integers(32, 50))
def test_chunked_bpe_encoding_matches_sentencepiece(fragments, chunk_chars):
    text = "".join(fragments)
    assert encode_in_chunks(bpe_lattice(), text, chunk_chars) == library().encode(text)


def test_chunked_unigram_encoding_matches_sentencepiece(tmp_path):
    # Build a unigram model from the same vocabulary with random scores.
    model = ModelProto.FromString(library().serialized_model_proto())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(
        model.pieces, np.random.default_rng(0).uniform(-14, -2, len(model.pieces))
    ):
        piece.score = score if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    lattice = load_lattice(str(tmp_path / "unigram.model"))
    for text in (
        generate_prose(1, 150),
        generate_prose(2, 60).replace(" ", ""),
        "x\U0001f9ec数y " * 20,
    ):
        assert encode_in_chunks(lattice, text, 33) == lattice.normaliser.encode(text)


def test_edge_case_rows_match_sentencepiece_and_round_trip(
    spark, many_partitions, codec
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 3000),
        "ab" * 200,
        "=" * 301,
        "x" * 39,
        "y" * 40,
        "z" * 41,
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, texts[10]),
        (None, texts[11]),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["ids", "chunk", "document"], lit(1))
    )
    encoded_df = codec.encode(docs, chunk_chars=40, chunks_per_block=7)
    actual = encoded_df.select("doc_id", codec.decode("ids"), "ids").collect()
    expected = [
        (doc_id, text or "", library().encode(text or "")) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_decode_skips_control_tokens_and_invalid_ids(spark, codec):
    hello_ids = library().encode("hello")
    lead_byte_id = library().piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -5, 10**6],
        [lead_byte_id],
    ]
    decoded_df = create_local_df(
        spark, [(ids,) for ids in id_lists], "ids array<int>"
    ).select(codec.decode("ids"))
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "hello",
        "hello",
        "�",
    ]


def test_query_matches_sentencepiece_on_sample_documents(spark, medium_data):
    texts = dict(
        queries.read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_by_key(queries.document_pieces(spark, medium_data), "doc_id")
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        key: library().encode(texts[key]) for key in texts
    }
    assert all(row.round_trip for row in actual.values())


def test_empty_input_returns_no_rows_and_undersized_chunks_are_rejected(spark, codec):
    assert codec.encode(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two pieces"):
        codec.encode(documents(spark, []), chunk_chars=20)
