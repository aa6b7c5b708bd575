from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, to_string_array
from tillmark.errors import MissingInputError
from tillmark.llm import tokenising
from tillmark.llm.tokenising import SharedTokenizer, TextEncoder, resolve_tokenizer_path

# Synthetic fragments chosen so that random concatenations cover every type of character boundary.
TEXT_FRAGMENTS = [
    *" \n\r\t.,!'sdAzéÉß×÷ÿя5<|>_\u00a0\u0085\u2003\u0301\x1c",
    *"İΣ🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(spark, request) -> SharedTokenizer:
    return SharedTokenizer.load(spark, resolve_tokenizer_path(request.param))


def assert_equals_library(
    encoder: TextEncoder, tokenizer: SharedTokenizer, texts: list[str]
) -> None:
    expected = [
        tokenizer.library.value.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder(to_string_array(["left out", *texts])[1:]).to_pylist() == expected


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(tokenizer, texts):
    assert tokenizer.words is not None
    assert_equals_library(TextEncoder(tokenizer), tokenizer, texts)


def test_latin_and_cyrillic_letters_match_reference_tokenizer(tokenizer):
    letters = [chr(code) for code in (*range(0x41, 0x180), *range(0x400, 0x460))]
    assert_equals_library(
        TextEncoder(tokenizer),
        tokenizer,
        [f"{char}a {char}{char}. b{char}" for char in letters],
    )


def test_cache_hits_and_eviction_do_not_change_output(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenising, "MAX_REMEMBERED_BYTES", 9000)
    encoder = TextEncoder(tokenizer)
    for seed in (1, 1, 2, 3, 1, 4, 2):
        assert_equals_library(
            encoder, tokenizer, [generate_prose(seed, 100), *EDGE_CASE_TEXTS[1:]]
        )


def test_unrecognised_tokenizer_encodes_whole_texts_without_truncation(spark, tmp_path):
    custom_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = custom_tokenizer.encode(generate_prose(1)).ids
    custom_tokenizer.enable_truncation(5)
    custom_tokenizer.save(str(tmp_path / "altered.json"))
    shared_tokenizer = SharedTokenizer.load(
        spark, resolve_tokenizer_path("altered.json", str(tmp_path))
    )
    assert shared_tokenizer.words is None
    assert TextEncoder(shared_tokenizer)(
        to_string_array([generate_prose(1)])
    ).to_pylist() == [expected]


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
