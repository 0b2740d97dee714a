"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

A token's state is scored from the word-shape features of the token and its neighbours, and from the previous state.
Training maximises the conditional likelihood of a small labelled table (Lafferty et al., 2001).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from jobloom.llm.batches import concat_ranges, split_by_group
from jobloom.llm.viterbi import IMPOSSIBLE_SCORE, viterbi_decode
from jobloom.llm.word_shapes import (
    NUM_FEATURES,
    CONTEXT_RADIUS,
    SHAPE_FEATURES,
    TokenBatch,
    character_classes,
)
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# For decoding, scores are quantized to integers with this many units per nat.
_QUANTIZATION_SCALE = 64
# Transition scores are clipped to this many nats, so ordinary words can be pruned on their emission scores alone.
_TRANSITION_LIMIT = 1.5
# Training margin in nats for the true state, since a corpus has far more ordinary words than any training set.
_CONTEXT_MARGIN = 4
# Long training examples are split into segments of this many tokens.
_TRAINING_SEGMENT_LENGTH = 256
_SEGMENTS_PER_BATCH = 128
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF. State 0 is "outside"; span kind k has "begin" state 2k + 1 and "inside" state 2k + 2."""

    kinds: tuple[str, ...]
    classes: np.ndarray
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(
        self, texts: pa.Array, file_types: np.ndarray | None = None
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's `(kind, start, end)` spans, as code point offsets, from the Viterbi path."""
        tokens = TokenBatch(texts, self.classes)
        states = self.decode(*tokens.symbols(self.lexicon, file_types))[tokens.places]
        tagged = np.flatnonzero(states)
        kinds = (states[tagged] - 1) // 2
        text_indices = tokens.owners[tagged]
        adjacent_same_kind = (np.diff(tokens.places[tagged], prepend=-1) == 1) & (
            np.diff(kinds, prepend=-1) == 0
        )
        is_continuation = adjacent_same_kind & (states[tagged] % 2 == 0)
        bounds = np.flatnonzero(np.append(~is_continuation, True))
        first, last = bounds[:-1], bounds[1:] - 1
        text_starts = tokens.text_offsets[text_indices[first]]
        starts = tokens.starts[tagged[first]] - text_starts
        ends = tokens.ends[tagged[last]] - text_starts
        spans = zip(
            [self.kinds[kind] for kind in kinds[first]], starts.tolist(), ends.tolist()
        )
        return split_by_group(list(spans), text_indices[first], len(texts))

    def decode(
        self, symbols: np.ndarray, features: np.ndarray, prune: bool = True
    ) -> np.ndarray:
        """Return the Viterbi path for a sequence of symbols, where symbol 0 is padding between texts.

        If a token's "outside" score leads by more than any other state could gain from transitions, the token
        is "outside" on every optimal path. Pruning assigns those tokens first and does not change the result.
        """
        emission_tables = np.rint(
            self.weights[:, features].sum(2) * _QUANTIZATION_SCALE
        ).astype(np.int32)
        emission_tables -= emission_tables[:, :, :1]
        num_positions = len(symbols) - 2 * CONTEXT_RADIUS
        is_candidate = symbols[CONTEXT_RADIUS:-CONTEXT_RADIUS] != 0
        transitions = self.transitions
        # Upper bound on what each state can gain over "outside" from its incoming and outgoing transitions.
        max_gain = (transitions - transitions[:, :1]).max(0) + (
            transitions - transitions[:1]
        ).max(1)
        if prune:
            # A single bound across all states is cheap, and avoids per-state scoring for most tokens.
            upper_bounds = emission_tables[:, :, 1:].max(2, initial=IMPOSSIBLE_SCORE)
            upper_bounds[CONTEXT_RADIUS] = (emission_tables[CONTEXT_RADIUS] + max_gain)[
                :, 1:
            ].max(1, initial=IMPOSSIBLE_SCORE)
            is_candidate &= (
                sum(
                    bound[symbols[shift : shift + num_positions]]
                    for shift, bound in enumerate(upper_bounds)
                )
                >= 0
            )
        positions = np.flatnonzero(is_candidate)
        scores = sum(
            table.take(symbols[positions + shift], axis=0)
            for shift, table in enumerate(emission_tables)
        )
        if prune:
            keep_mask = ((scores + max_gain)[:, 1:] >= 0).any(1)
            positions, scores = positions[keep_mask], scores[keep_mask]

        # Decode all runs of candidate tokens in one lattice, separated by one position forced to "outside".
        lattice_positions = np.arange(len(positions)) + np.cumsum(
            np.diff(positions, prepend=-2) > 1
        )
        lattice = np.full(
            (len(transitions), lattice_positions.max(initial=0) + 2),
            IMPOSSIBLE_SCORE,
            np.int32,
        )
        lattice[0] = 0
        lattice[:, lattice_positions] = scores.T
        states = np.zeros(len(symbols), np.int32)
        states[positions + CONTEXT_RADIUS] = viterbi_decode(
            lattice, transitions, np.zeros(lattice.shape[1], bool)
        )[lattice_positions]
        return states


def train_tagger(
    training_df: DataFrame,
    file_type: Column | None = None,
    max_examples: int = 5_000,
    epochs: int = 5,
    seed: int = 0,
) -> CrfTagger:
    """Train a CRF on a table with the columns `text` and `spans` (`kind, start, end`, as code point offsets).

    At most `max_examples` distinct rows are used, sampled by hash. Null texts and spans are ignored, and a
    model trained without any spans tags nothing. If `file_type` (an integer below `word_shapes.NUM_FILE_TYPES`)
    is given, the file's type and style are also used as features.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    examples_df = training_df.filter(col("text").isNotNull()).select(
        "text",
        valid_spans.alias("spans"),
        (lit(0) if file_type is None else file_type).alias("file_kind"),
    )
    examples = (
        examples_df.distinct()
        .orderBy(xxhash64(*examples_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    spans = [text_spans or [] for text_spans in examples["spans"].to_pylist()]
    kinds = tuple(sorted({span["kind"] for text_spans in spans for span in text_spans}))
    classes = character_classes()
    tokens = TokenBatch(examples["text"].combine_chunks(), classes)
    lexicon = tokens.lexicon()
    symbols, features = tokens.symbols(
        lexicon, None if file_type is None else examples["file_kind"].to_numpy()
    )
    states = np.zeros(len(symbols), np.intp)
    states[tokens.places] = _spans_to_states(tokens, spans, kinds)
    weights, transitions = _fit(
        features[symbols],
        states,
        2 * len(kinds) + 1,
        _training_batches(tokens, epochs, seed),
    )
    return CrfTagger(
        kinds,
        classes,
        lexicon,
        weights,
        np.rint(transitions * _QUANTIZATION_SCALE).astype(np.int32),
    )


def _spans_to_states(
    tokens: TokenBatch, spans: Sequence[Sequence[dict]], kinds: Sequence[str]
) -> np.ndarray:
    """Convert each text's spans to per-token BIO states, tagging every token that a span overlaps."""
    states = np.zeros(len(tokens.starts), np.intp)
    for text_start, text_end, text_spans in zip(
        tokens.text_offsets, tokens.text_offsets[1:], spans
    ):
        for span in text_spans:
            first = np.searchsorted(
                tokens.ends, text_start + max(span["start"], 0), "right"
            )
            span_states = states[
                first : np.searchsorted(
                    tokens.starts, min(text_start + span["end"], text_end)
                )
            ]
            span_states[:] = 2 * kinds.index(span["kind"]) + 2
            span_states[:1] -= 1
    return states


def _training_batches(
    tokens: TokenBatch, epochs: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of segment start positions and lengths, bucketed by length and shuffled each epoch."""
    index_in_text = np.arange(len(tokens.owners)) - np.searchsorted(
        tokens.owners, tokens.owners
    )
    segment_starts = np.flatnonzero(index_in_text % _TRAINING_SEGMENT_LENGTH == 0)
    lengths = np.diff(segment_starts, append=len(index_in_text))
    length_order = np.argsort(lengths, kind="stable")
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for start in rng.permutation(
            np.arange(0, len(segment_starts), _SEGMENTS_PER_BATCH)
        ):
            batch = length_order[start : start + _SEGMENTS_PER_BATCH]
            yield tokens.places[segment_starts[batch]], lengths[batch]


def _fit(
    features: np.ndarray, states: np.ndarray, num_states: int, batches: Iterable[tuple]
) -> tuple[np.ndarray, ...]:
    """Fit `weights[neighbour, feature, state]` and `transitions[previous, next]` by AdaGrad on the log likelihood."""
    window = 2 * CONTEXT_RADIUS + 1
    weights, transitions = parameters = np.zeros(
        (window * NUM_FEATURES, num_states)
    ), np.zeros((num_states, num_states))
    accumulators = [np.ones_like(param) for param in parameters]
    # Initialise with a bias towards "outside" so the first batches do not have to learn it.
    weights[SHAPE_FEATURES, 0] = 2.5 * _CONTEXT_MARGIN
    for starts, lengths in batches:
        positions = concat_ranges(starts, lengths)
        active_features = np.hstack(
            [
                features[positions + shift - CONTEXT_RADIUS] + shift * NUM_FEATURES
                for shift in range(window)
            ]
        )
        scores = sum(weights.take(column, axis=0) for column in active_features.T)
        scores[np.arange(len(positions)), states[positions]] -= _CONTEXT_MARGIN
        emission_grad, transition_grad = _likelihood_gradient(
            scores, transitions, states[positions], lengths
        )
        # Most tokens are soon predicted correctly, and skipping them saves most of the work.
        has_error = np.abs(emission_grad).max(1) > 1e-2
        error_features, errors = active_features[has_error].ravel(), emission_grad[
            has_error
        ].T.repeat(active_features.shape[1], axis=1)
        weight_grad = np.column_stack(
            [
                np.bincount(error_features, state_errors, len(weights))
                for state_errors in errors
            ]
        )
        for param, accumulator, gradient in zip(
            parameters, accumulators, (weight_grad, transition_grad)
        ):
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        np.clip(transitions, -_TRANSITION_LIMIT, _TRANSITION_LIMIT, out=transitions)
    return (
        weights.reshape(window, NUM_FEATURES, num_states).astype(np.float32),
        transitions,
    )


def _likelihood_gradient(
    scores: np.ndarray, transitions: np.ndarray, states: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients (observed minus expected counts), using forward-backward.

    Each example is padded with positions forced to "outside", which contribute nothing to either gradient.
    """
    steps = np.arange(lengths.max() + 2)
    is_token = (steps > 0) & (steps <= lengths[:, None])
    observed = np.zeros((*is_token.shape, len(transitions)))
    observed[..., 0] = 1
    potentials = observed.copy()
    observed[is_token] = np.eye(len(transitions))[states]
    potentials[is_token] = np.exp(scores - scores.max(1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in steps[1:]:
        for messages, target, source, matrix in (
            (forward, step, step - 1, exp_transitions),
            (backward, -step - 1, -step, exp_transitions.T),
        ):
            unnormalised = messages[:, source] @ matrix * potentials[:, target]
            messages[:, target] = unnormalised / unnormalised.sum(1, keepdims=True)
    incoming = forward[:, :-1] @ exp_transitions
    scaled_backward = backward[:, 1:] / (incoming * backward[:, 1:]).sum(
        2, keepdims=True
    )

    def count_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.tensordot(left, right, ((0, 1), (0, 1)))

    transition_grad = (
        count_pairs(observed[:, :-1], observed[:, 1:])
        - count_pairs(forward[:, :-1], scaled_backward) * exp_transitions
    )
    return (observed[:, 1:] - incoming * scaled_backward)[
        is_token[:, 1:]
    ], transition_grad
