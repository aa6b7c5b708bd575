"""Compute token ids from a ``tokenizers`` definition, several times faster than encoding each text separately.

Words repeat often in prose, and common BPE tokenizers never merge across words. Each task therefore splits its
texts into fragments, encodes each distinct fragment once with the library, and gathers the ids with Arrow.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillmark.errors import MissingInputError
from tillmark.llm.batches import to_list_array

TEXT_BYTES_PER_STEP = 4 << 20
MAX_REMEMBERED_BYTES = 32 << 20

# The split pattern of word-level BPE vocabularies: contractions, letters, single digits, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_KEEPING_SPACE = [{**_BYTES, "use_regex": True}]
_SPLIT_DROPPING_SPACE = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTES, "use_regex": False},
]
_LOWERCASE = {"type": "Lowercase"}
_WORD_NORMALISERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A single word of Latin or Cyrillic letters, unaffected by pre-tokenizer splits and Unicode normalisation.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class WordPreprocessing:
    """Per-word preprocessing applied before the model, for tokenizers that encode words independently."""

    drops_space: bool
    lowercases: bool


def _infer_word_preprocessing(definition: dict) -> WordPreprocessing | None:
    """Infer the word preprocessing, or return None unless encoding by fragment is known to give the same ids."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            []
            if definition[component] is None
            else definition[component].get(sequence_key, [definition[component]])
        )

    def is_never_split(token: dict) -> bool:
        is_context_sensitive = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return (
            bool(re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII))
            and not is_context_sensitive
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    normalisers = get_steps("normalizer", "normalizers")
    if not all(map(is_never_split, definition["added_tokens"])):
        return None
    if pre_tokenizers == _SPLIT_KEEPING_SPACE and not normalisers:
        return WordPreprocessing(drops_space=False, lowercases=False)
    if pre_tokenizers == _SPLIT_DROPPING_SPACE and all(
        step in _WORD_NORMALISERS for step in normalisers
    ):
        return WordPreprocessing(drops_space=True, lowercases=_LOWERCASE in normalisers)
    return None


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need the tokenizer file.

    ``version`` is a digest of the tokenizer definition and the library version. If ``words`` is None, texts are
    encoded without being split into fragments.
    """

    library: Broadcast
    version: str
    words: WordPreprocessing | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        serialised = tokenizer.to_str()
        version = sha256(f"{tokenizers.__version__}\n{serialised}".encode()).hexdigest()
        return cls(
            spark.sparkContext.broadcast(tokenizer),
            version,
            _infer_word_preprocessing(json.loads(serialised)),
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent UTF-8 byte pairs that both supported tokenizer types always split.

    Boundaries fall between a visible character and a space, between a letter and punctuation, and between a single
    newline and a letter. A missed boundary, as in most other scripts, only makes a fragment longer.
    """

    def between(low: int, high: int) -> np.ndarray:
        return (data >= low) & (data <= high)

    is_latin_lead = data == 0xC3
    ends_letter = between(ord("a"), ord("z")) | between(ord("A"), ord("Z"))
    starts_word = ends_letter | is_latin_lead
    ends_letter[1:] |= (
        is_latin_lead[:-1]
        & (data[1:] != "×".encode()[1])
        & (data[1:] != "÷".encode()[1])
    )
    ends_visible = between(ord("!"), ord("~"))
    ends_visible[1:] |= between(0xC3, 0xDF)[:-1]
    is_boundary = (ends_visible[:-1] & (data[1:] == ord(" "))) | (
        ends_letter[:-1] & between(ord("!"), ord("."))[1:]
    )
    is_boundary[1:] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_word[2:]
    return is_boundary


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning all fragments and the index of each text's first fragment."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, offsets)


def _to_byte_level_symbols(words: pa.Array) -> list[str]:
    """Map words to the byte-level alphabet: printable bytes are unchanged, and the rest map to U+0100 onwards."""
    alphabet = np.arange(256, dtype="<u2")
    unprintable = (
        (alphabet <= 0x20)
        | ((alphabet >= 0x7F) & (alphabet <= 0xA0))
        | (alphabet == 0xAD)
    )
    alphabet[unprintable] = 256 + np.arange(unprintable.sum())
    joined = "\0".join([*words.to_numpy(zero_copy_only=False), ""]).encode()
    return (
        alphabet[np.frombuffer(joined, np.uint8)]
        .tobytes()
        .decode("utf-16-le")
        .split(chr(alphabet[0]))[:-1]
    )


def _to_id_lists(encodings: Iterable[list[int]]) -> pa.ListArray:
    ids, lengths = [], []
    for encoding in encodings:
        ids += encoding
        lengths.append(len(encoding))
    return to_list_array(np.array(ids, np.uint32), lengths)


class TextEncoder:
    """Per-task encoder that caches token ids by fragment, up to a fixed number of bytes."""

    def __init__(self, tokenizer: SharedTokenizer):
        self._library = tokenizer.library.value
        self._rule = tokenizer.words
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, identical to the library's output without added special tokens."""
        if self._rule is None:
            return self._encode_texts(texts)
        fragments, text_starts = split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(text_starts), ids.values)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(fragments, self._known).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            fragments.take(misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_texts),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            new_fragments = fragments.take(indices)
            self._known = pa.concat_arrays([self._known, new_fragments])
            self._known_ids = pa.concat_arrays([self._known_ids, encode(new_fragments)])
        return cache_indices

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Call the model directly, skipping the normaliser and pre-tokenizer, which cost four times as much."""
        words = pc.utf8_ltrim(words, " ") if self._rule.drops_space else words
        words = pc.utf8_lower(words) if self._rule.lowercases else words
        tokenised = map(self._library.model.tokenize, _to_byte_level_symbols(words))
        return _to_id_lists([token.id for token in tokens] for tokens in tokenised)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return _to_id_lists(
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
