"""Cross-polytope locality-sensitive hashing (LSH): rotate a unit vector and hash it to the nearest signed axis.

A. Andoni, P. Indyk, T. Laarhoven, I. Razenshteyn and L. Schmidt, "Practical and optimal LSH for angular
distance", 2015.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROTATION_STEPS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform in O(d log d) to each column of length d, a power of two."""
    dim, stride = len(matrix), 1
    while stride < dim:
        pairs = matrix.reshape(dim // (2 * stride), 2, -1)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        ).reshape(matrix.shape)
        stride *= 2
    return matrix / np.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Independent LSH tables, with bucket ids numbered consecutively across all tables.

    Each table concatenates one hash per entry of ``axes``, each with its own pseudo-random rotation: three rounds
    of random ``signs`` and a Hadamard transform. The last hash may use fewer axes to control the bucket count.
    ``centre`` is subtracted first, so vectors with a large common component still spread across the buckets.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, tables: int, max_buckets: int, seed: int
    ) -> CrossPolytopeHash:
        """Create random tables with as many buckets as ``max_buckets`` allows, but at least one full polytope."""
        padded_dim = 1 << (len(centre) - 1).bit_length()
        axes = [padded_dim]
        bucket_budget = max_buckets // (2 * padded_dim)
        while bucket_budget >= 2:
            axes.append(min(padded_dim, bucket_budget // 2))
            bucket_budget //= 2 * axes[-1]
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(axes), ROTATION_STEPS, padded_dim, 1)
        )
        return cls(centre, signs, tuple(axes))

    @property
    def buckets_per_table(self) -> int:
        return int(np.prod([2 * n_axes for n_axes in self.axes]))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        buckets = np.tile(np.arange(len(self.signs)), (len(vectors), 1))
        for table, projections in enumerate(self._closenesses(vectors)):
            for projection in projections:
                buckets[:, table] = buckets[:, table] * projection.shape[
                    1
                ] + projection.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets per table most likely to hold each vector's neighbours, own bucket first.

        A bucket's score is the sum of the vector's projections onto its signed axes. The top scores can only extend
        the top partial sums, so pruning to ``n_probes`` candidates after each hash is exact.
        """
        probes_by_table = []
        for table, projections in enumerate(self._closenesses(vectors)):
            scores = np.zeros((len(vectors), 1))
            buckets = np.full((len(vectors), 1), table)
            for projection in projections:
                candidate_scores = (
                    scores[:, :, None] + projection[:, None, :]
                ).reshape(len(vectors), -1)
                top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :n_probes
                ]
                parent, vertex = np.divmod(top_indices, projection.shape[1])
                scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
                buckets = (
                    np.take_along_axis(buckets, parent, axis=1) * projection.shape[1]
                    + vertex
                )
            probes_by_table.append(buckets)
        return np.stack(probes_by_table, axis=1)

    def _closenesses(self, vectors: np.ndarray) -> list[list[np.ndarray]]:
        """Return the projections of the rotated unit vectors onto every signed axis, indexed by table and hash."""
        unit_vectors = np.zeros((self.signs.shape[-2], len(vectors)))
        unit_vectors[: len(self.centre)] = (vectors - self.centre).T
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=0), np.finfo(float).tiny
        )

        def project(rotation_signs: np.ndarray, n_axes: int) -> np.ndarray:
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard(rotated * signs)
            return np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T

        return [
            list(map(project, table_signs, self.axes)) for table_signs in self.signs
        ]
