"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

V. Satuluri and S. Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from tillmark.llm.batches import lengths_to_offsets

MAX_BAND_VALUES, MAX_BANDS = 6, 40
VALUES_PER_COMPARISON = 32
WORDS_PER_POPCOUNT = 1 << 20

# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lower-cased ``width``-word shingles.

    Words are split on ASCII whitespace. A text shorter than ``width`` words has one shingle, or none if it has no words.
    """
    tokenised = [text.lower().encode().split() for text in texts]
    tokenised = [
        words + [b""] * (width - len(words)) if words else words for words in tokenised
    ]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenised)), np.uint64
    )
    shingles = hashes
    for shift in range(1, width):
        shingles = _mix(shingles[:-1]) + hashes[shift:]
    offsets = lengths_to_offsets([len(words) for words in tokenised])
    sorted_shingles = (
        np.sort(shingles[start : max(start, stop - width + 1)])
        for start, stop in zip(offsets, offsets[1:])
    )
    return [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in sorted_shingles
    ]


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each given pair, using bitmaps of the elements found in multiple sets."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_ids]
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared
    ]
    word, bit = np.divmod((np.cumsum(counts > 1) - 1)[element_ids[is_shared]], 64)
    bitmaps = np.zeros((len(sets), word.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + word,
        np.uint64(1) << bit.astype(np.uint64),
    )
    step = max(1, WORDS_PER_POPCOUNT // bitmaps.shape[1])
    intersections = (
        bitmaps[left[i : i + step]] & bitmaps[right[i : i + step]]
        for i in range(0, len(left), step)
    )
    return np.concatenate(
        [np.bitwise_count(batch).sum(axis=1, dtype=np.int64) for batch in intersections]
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    The band count is chosen so that a pair exactly at the threshold shares no band with probability at most
    ``tolerance``. A pair is pruned once its posterior probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance lie strictly between 0 and 1, and a shingle has words"
            )

    def _bands_needed(self, band_values: int) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**band_values))
        )

    @cached_property
    def band_values(self) -> int:
        """The largest (most selective) band width that needs at most ``MAX_BANDS`` bands, falling back to 1."""
        return next(
            (
                width
                for width in range(MAX_BAND_VALUES, 1, -1)
                if self._bands_needed(width) <= MAX_BANDS
            ),
            1,
        )

    @cached_property
    def bands(self) -> int:
        return self._bands_needed(self.band_values)

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures as one row of bytes per set. Empty sets get all-zero rows."""
        non_empty = [i for i, shingles in enumerate(sets) if len(shingles)]
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])[non_empty]
        elements = (np.concatenate(sets) >> 32).astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.values, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.array(
            [
                np.minimum.reduceat(elements * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(sets), self.values), np.uint8)
        signatures[non_empty] = _mix(min_hashes.T.astype(np.uint64)) >> 56
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band's values and index into one integer bucket key, so equal keys imply identical bands."""
        packed = np.zeros((len(signatures), self.bands, 8), np.uint8)
        packed[:, :, -self.band_values :] = signatures.reshape(
            len(signatures), self.bands, self.band_values
        )
        return packed.view(">i8")[:, :, 0] | (
            np.arange(self.bands) << (8 * MAX_BAND_VALUES)
        )

    @staticmethod
    def band_of(buckets: np.ndarray) -> np.ndarray:
        return buckets >> (8 * MAX_BAND_VALUES)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, given its signature matches and a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        weights = np.exp(log_likelihood - log_likelihood.max())
        return weights[similarity >= self.threshold].sum() / weights.sum()

    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Return the signature slice to compare at each step and the minimum cumulative matches needed to pass it."""
        schedule, min_matches = [], 0
        for start in range(0, self.values, VALUES_PER_COMPARISON):
            n_compared = min(self.values, start + VALUES_PER_COMPARISON)
            while (
                min_matches < n_compared
                and self.posterior(min_matches, n_compared) < self.tolerance
            ):
                min_matches += 1
            schedule.append((slice(start, n_compared), min_matches))
        return schedule


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass every step of ``schedule``. Pruned pairs are skipped in later steps."""
    n_matches = np.zeros(len(left), np.int64)
    for columns, min_matches in schedule:
        n_matches += np.count_nonzero(
            signatures[left, columns] == signatures[right, columns], axis=1
        )
        is_candidate = n_matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right
