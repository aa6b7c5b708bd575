"""Compute one chunk's contribution to a text's SentencePiece segmentation, independently of the other chunks.

The state at a chunk boundary is the piece that covers the next character. A chunk's transfer matrix holds the
weight of each transition from a state at its start to a state at its end:

* For a unigram model, the weight is the maximum sum of piece scores.
* For a BPE model, it is 0 if encoding the span from the source piece through the target piece preserves both, and
  negative infinity otherwise. Merges never cross a boundary of the final result, and spans that overlap in a whole
  piece are consistent with their union. So exactly one path has weight 0: SentencePiece's encoding of the full text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

Span = tuple[int, int]


class Chunk(NamedTuple):
    """The characters [start, end) of ``window``, which also holds one piece's length of context on either side."""

    window: str
    start: int
    end: int


class PieceLattice(NamedTuple):
    """A model's lookup tables. ``bare`` encodes the output of ``normaliser``, and arrays are indexed by token id."""

    normaliser: SentencePieceProcessor
    bare: SentencePieceProcessor
    is_bpe: bool
    adds_prefix: bool
    pieces: frozenset[str]
    inner_pairs: frozenset[str]
    longest: int
    widths: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array

    def chunks(self, text: str, chunk_chars: int | None = None) -> list[Chunk]:
        """Normalise the text and split it into fixed-size chunks, ignoring token boundaries. Defaults to one chunk."""
        text = self.normaliser.normalize(text).replace("▁", " ")
        if chunk_chars is None or not text:
            return [Chunk(text, 0, len(text))]
        chunks = []
        for start in range(0, len(text), chunk_chars):
            window_start = max(0, start - self.longest)
            end = min(len(text), start + chunk_chars)
            chunks.append(
                Chunk(
                    text[window_start : end + self.longest],
                    start - window_start,
                    end - window_start,
                )
            )
        return chunks

    def states(self, window: str, boundary: int) -> list[Span]:
        """Return the piece spans that could cover the character at ``boundary``, or one empty span at a text's ends."""
        if boundary in (0, len(window)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(0, boundary + 1 - self.longest), boundary + 1)
            for end in range(boundary + 1, min(len(window), start + self.longest) + 1)
            if end - start == 1 or window[start:end] in self.pieces
        ]

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the transition weights from each entry state to each exit state, up to a common constant.

        Every path passes through any split point that no piece can span, such as the end of a word. The text between
        the first and last split point adds the same weight to all paths, so only the two margins are encoded here.
        """
        window = chunk.window
        encode = cache(self.bare.encode_as_numpy)
        entries = self.states(window, chunk.start)
        exits = self.states(window, chunk.end)

        def compute_weights(sources: list[Span], targets: list[Span]) -> np.ndarray:
            return np.array(
                [
                    [self._weight(window, src, dst, encode) for dst in targets]
                    for src in sources
                ]
            )

        def is_split_point(pos: int) -> bool:
            return (
                pos in (0, len(window))
                or window[pos - 1 : pos + 1] not in self.inner_pairs
            )

        interior = range(
            max(end for _, end in entries), min(start for start, _ in exits) + 1
        )
        first = next(filter(is_split_point, interior), None)
        if first is None:
            return compute_weights(entries, exits)
        last = next(filter(is_split_point, reversed(interior)))
        return compute_weights(entries, [(first, first)]) + compute_weights(
            [(last, last)], exits
        )

    def _weight(
        self,
        window: str,
        source: Span,
        target: Span,
        encode: Callable[[str], np.ndarray],
    ) -> float:
        if self.is_bpe:
            ids = encode(window[source[0] : target[1]])
            endpoints = ((source, 0), (target, -1))
            preserved = all(
                start == end or self.widths[ids[idx]] == end - start
                for (start, end), idx in endpoints
            )
            return 0.0 if preserved else -np.inf
        return self.scores[self._path(window, source, target[0], encode)].sum()

    def _path(
        self, window: str, entry: Span, stop: int, encode: Callable[[str], np.ndarray]
    ) -> np.ndarray:
        """Return the token ids of the entry piece, followed by the best segmentation from there to ``stop``."""
        piece = window[entry[0] : entry[1]]
        entry_ids = (
            [self.bare.piece_to_id(piece.replace(" ", "▁"))]
            if len(piece) > 1
            else encode(piece)
        )
        return np.concatenate(
            [entry_ids, encode(window[entry[1] : stop])], dtype=np.int32
        )

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the chunk's token ids from the given entry piece (inclusive) to the given exit piece (exclusive)."""
        entry = self.states(chunk.window, chunk.start)[entry_state]
        stop, _ = self.states(chunk.window, chunk.end)[exit_state]
        return self._path(chunk.window, entry, stop, self.bare.encode_as_numpy)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        values = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(values, mask=(values < 0) | (values >= len(self.surfaces)))
        )
        lists = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), surfaces.fill_null(b"")
        )
        prefix = " " if self.adds_prefix else ""
        texts = [
            data.decode(errors="replace").removeprefix(prefix)
            for data in pc.binary_join(lists, b"").to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


def load_lattice(path: str) -> PieceLattice:
    normaliser = SentencePieceProcessor(model_file=path)
    model = ModelProto.FromString(normaliser.serialized_model_proto())
    model_type = model.trainer_spec.model_type
    spec = model.normalizer_spec
    if (
        model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not model.trainer_spec.byte_fallback
    ):
        raise ValueError(
            "a lossless encoding needs a BPE or unigram model with byte fallback"
        )
    adds_prefix = spec.add_dummy_prefix
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    unknown_score = min(entry.score for entry in model.pieces) - UNKNOWN_PENALTY

    def parse_piece(entry: ModelProto.SentencePiece) -> tuple[str, bytes, float]:
        if entry.type == entry.BYTE:
            value = int(entry.piece.strip("<>"), 16)
            return "", bytes([value]), 0.0 if 0x80 <= value < 0xC0 else unknown_score
        text = (
            entry.piece.replace("▁", " ")
            if entry.type in (entry.NORMAL, entry.USER_DEFINED)
            else ""
        )
        return text, text.encode(), entry.score

    texts, surfaces, scores = zip(*map(parse_piece, model.pieces))
    return PieceLattice(
        normaliser=normaliser,
        bare=SentencePieceProcessor(model_proto=model.SerializeToString()),
        is_bpe=model_type == TrainerSpec.BPE,
        adds_prefix=adds_prefix,
        pieces=frozenset(texts),
        inner_pairs=frozenset(
            text[pos : pos + 2] for text in texts for pos in range(len(text) - 1)
        ),
        longest=max(map(len, texts)),
        widths=np.array([max(1, len(text)) for text in texts]),
        scores=np.array(scores),
        surfaces=pa.array(surfaces, pa.binary()),
    )
