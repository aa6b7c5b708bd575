"""Matrix operations over the max-plus semiring, where a matrix product gives the maximum path weights."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None]).max(axis=1)


def product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the max-plus product. It is associative, so consecutive chunks can be reduced separately and combined."""
    return reduce(multiply, matrices)


def viterbi_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the best path from ``start_state`` to ``end_state``: the state before each matrix and after the last."""
    forward_scores = [matrices[0][start_state]]
    for matrix in matrices[1:-1]:
        forward_scores.append((forward_scores[-1][:, None] + matrix).max(axis=0))
    states = [end_state]
    for scores, matrix in reversed(list(zip(forward_scores, matrices[1:]))):
        states.append(int((scores + matrix[:, states[-1]]).argmax()))
    return [start_state, *reversed(states)]
