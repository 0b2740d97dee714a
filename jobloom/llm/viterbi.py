"""Exact, batched Viterbi decoding of variable-length sequences.

The sequences are concatenated and split into equal chunks. One cursor per chunk starts from an initial
guess, and all cursors advance in lockstep, one numpy call per step. Each continues into the next chunk,
correcting it, until its output matches the stored values. With integer scores this converges quickly,
and the result is identical to sequential decoding (Maleki et al., "Parallelizing Dynamic Programming
through Rank Convergence", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Low enough to rule out a state, but summing a few of these cannot overflow int32.
IMPOSSIBLE_SCORE = -(1 << 26)


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring state path. Ties go to the lower state, resolved from the end backwards.

    `scores[state, position]` and `transitions[previous, next]` are 32-bit integers. `is_start` marks
    the first position of each sequence, where no transition score applies.
    """
    num_states, length = scores.shape
    has_previous = ~is_start
    has_previous[:1] = False
    penalty = -transitions.min()
    has_uniform_penalty = (
        transitions == (np.eye(num_states, dtype=np.int32) - 1) * penalty
    ).all()
    # Best path score for each state and position, normalized by subtracting the maximum at that position.
    trellis = np.ones((num_states, length), np.int32)

    def forward_step(positions: np.ndarray) -> np.ndarray:
        previous = trellis.take(positions - 1, axis=1)
        incoming = (
            np.maximum(previous, -penalty)
            if has_uniform_penalty
            else (previous[:, None] + transitions[:, :, None]).max(0)
        )
        total = incoming * has_previous[positions] + scores.take(positions, axis=1)
        return total - total.max(0)

    path = np.full((1, length), -1, np.int32)

    def backtrack_step(positions: np.ndarray) -> np.ndarray:
        next_positions = (positions + 1) % length
        outgoing = (
            transitions.take(path[0, next_positions], axis=1)
            * has_previous[next_positions]
        )
        return (trellis.take(positions, axis=1) + outgoing).argmax(0, keepdims=True)

    _solve_recurrence(trellis, forward_step, 1)
    _solve_recurrence(path, backtrack_step, -1)
    return path[0]


def _solve_recurrence(
    values: np.ndarray, recurrence: Callable[[np.ndarray], np.ndarray], direction: int
) -> None:
    """Update `values` in place until every column equals `recurrence` at its position.

    `values` must be initialized with sentinels that `recurrence` cannot produce.
    """
    length = values.shape[1]
    chunk_size = math.isqrt(length) // 4 | 7
    positions = np.arange(length)[:: direction * chunk_size]
    steps = 0
    while len(positions):
        computed = recurrence(positions)
        if steps >= chunk_size:
            changed = (computed != values.take(positions, axis=1)).any(0)
            positions = positions[changed]
            computed = computed[:, changed]
        values[:, positions] = computed
        positions = positions + direction
        steps = steps + 1
        positions = positions[(positions >= 0) & (positions < length)]
