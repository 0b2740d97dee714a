import itertools

import numpy as np
import pytest

from jobloom.llm.viterbi import viterbi_decode


def reference_viterbi(scores, transitions):
    trellis = [scores[:, 0]]
    for emission_scores in scores.T[1:]:
        trellis.append((trellis[-1][:, None] + transitions).max(0) + emission_scores)
    path = [trellis[-1].argmax()]
    for prev_scores in trellis[-2::-1]:
        path.append((prev_scores + transitions[:, path[-1]]).argmax())
    return path[::-1]


@pytest.mark.parametrize(
    "spread, penalty", [(20, None), (2, None), (20, 30), (2, 500), (1, 5)]
)
def test_batched_decoding_matches_sequential_decoding(spread, penalty):
    rng = np.random.default_rng(spread)
    lengths = [1, 2, 3000, 1, 40, 700, 5]
    scores = rng.integers(0, spread, (4, sum(lengths)), np.int32)
    transitions = rng.integers(-30, 30, (4, 4), np.int32)
    if penalty:
        transitions = (np.eye(4, dtype=np.int32) - 1) * penalty
    starts = np.cumsum([0, *lengths[:-1]])
    expected = [
        state
        for sequence in np.split(scores, starts[1:], axis=1)
        for state in reference_viterbi(sequence, transitions)
    ]
    assert (
        viterbi_decode(
            scores, transitions, np.isin(np.arange(sum(lengths)), starts)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length", range(7))
def test_decoded_path_has_maximum_score(length):
    rng = np.random.default_rng(length)
    scores = rng.integers(-9, 9, (3, length), np.int32)
    transitions = rng.integers(-9, 9, (3, 3), np.int32)

    def score_path(path):
        transition_score = sum(
            transitions[state_pair] for state_pair in itertools.pairwise(path)
        )
        return transition_score + sum(
            scores[state, step] for step, state in enumerate(path)
        )

    decoded_path = viterbi_decode(scores, transitions, np.zeros(length, bool))
    assert score_path(decoded_path) == max(
        map(score_path, itertools.product(range(3), repeat=length))
    )
