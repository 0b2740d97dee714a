"""Vectorized tokenization and word-shape feature extraction for batches of texts.

A token is a run of letters and digits, or one other visible character or line feed. It has four features:

* shape: its character classes, whether it is capitalised, and whether it directly follows the previous token;
* length, combined with whether it has no digits, some digits or only digits;
* the lowercased word, if it is in the lexicon;
* the type and style of its file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm import characters
from jobloom.llm.batches import code_points, lengths_to_offsets
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_FILE_TYPES = 8
# Tokens of context available to a tagger on each side. Texts are separated by the same amount of padding.
CONTEXT_RADIUS = 3

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _SIGN, _CAPITALISED, _TOUCHING = (
    np.uint8(1 << bit) for bit in range(8)
)
_LENGTH_CLASSES = np.searchsorted(
    [*range(2, 14), 15, 17, 20, 24, 32], np.arange(33), "right"
).astype(np.int32)
_LEXICON_SIZE = 1_000
_LEXICON_MIN_COUNT = 4
_PROSE, _SETTINGS, _CODE = _STYLES = range(3)
# Cardinality of each of the four features.
_FEATURE_SIZES = (256, 64, _LEXICON_SIZE + 1, NUM_FILE_TYPES * len(_STYLES))

NUM_FEATURES = sum(_FEATURE_SIZES)
SHAPE_FEATURES = slice(_FEATURE_SIZES[0])


def character_classes() -> np.ndarray:
    """Build a lookup table of class flags per code point. Whitespace other than line feed has no flags."""
    is_letter = characters.letters() | characters.marks()
    classes = np.full(characters.NUM_CODE_POINTS, _SIGN)
    classes[is_letter] = _LOWER | _NOT_HEX
    classes[
        is_letter & (characters.lower_case() != np.arange(characters.NUM_CODE_POINTS))
    ] = (_UPPER | _NOT_HEX)
    classes[128:][is_letter[128:]] |= _NOT_ASCII
    classes[list(b"abcdefABCDEF")] &= ~_NOT_HEX
    classes[list(b"0123456789")] = _DIGIT
    classes[[space for space in characters.WHITE_SPACE if space != ord("\n")]] = 0
    return classes


class TokenBatch:
    """A tokenized batch of texts. `owners` holds each token's row index and `places` its padded-sequence index."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        self._points, self.text_offsets = code_points(texts)
        self._flags = flags = classes.take(self._points)
        prev_flags = np.roll(flags, 1)
        is_boundary = ((flags | prev_flags) >= _SIGN) | (flags == 0) | (prev_flags == 0)
        self.starts = np.flatnonzero(is_boundary & (flags != 0))
        self.ends = np.flatnonzero(is_boundary & (prev_flags != 0))
        self._counts = np.diff(np.searchsorted(self.starts, self.text_offsets))
        self.owners = np.repeat(np.arange(len(texts)), self._counts)
        self.places = np.arange(len(self.starts)) + CONTEXT_RADIUS * (self.owners + 1)

    def lexicon(self) -> np.ndarray:
        """Return the keys of the most frequent words."""
        word_keys, counts = np.unique(self._word_keys(), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
        return word_keys[top_indices[counts[top_indices] >= _LEXICON_MIN_COUNT]]

    def symbols(
        self, lexicon: np.ndarray, file_types: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode tokens by their features. Return the padded ids (0 is padding) and each id's features."""
        token_flags = np.bitwise_or.reduceat(self._flags, self.starts)
        is_capitalised = self._flags[self.starts] & _UPPER != 0
        is_adjacent = self._flags[self.starts - 1] != 0
        codes = (
            token_flags | is_capitalised * _CAPITALISED | is_adjacent * _TOUCHING
        ).astype(np.int32)
        digit_classes = (token_flags & _DIGIT != 0).astype(np.int32) + (
            token_flags == _DIGIT
        )
        length_ids = (
            3 * _LENGTH_CLASSES.take(self.ends - self.starts, mode="clip")
            + digit_classes
        )
        word_ids = (
            pc.index_in(self._word_keys(), pa.array(lexicon, pa.uint64()))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        file_classes = (
            0
            if file_types is None
            else (len(_STYLES) * file_types + self._styles()).astype(np.int32)[
                self.owners
            ]
        )
        for feature, size in zip(
            (length_ids, word_ids, file_classes), _FEATURE_SIZES[1:]
        ):
            codes = codes * size + feature

        padded = np.zeros(
            len(codes) + CONTEXT_RADIUS * (len(self._counts) + 2), np.int32
        )
        padded[self.places] = codes
        encoded = pc.dictionary_encode(padded)
        features = np.stack(
            np.unravel_index(encoded.dictionary.to_numpy(), _FEATURE_SIZES), axis=1
        )
        return (
            encoded.indices.to_numpy().astype(np.intp),
            features + lengths_to_offsets(_FEATURE_SIZES)[:-1],
        )

    def _word_keys(self) -> np.ndarray:
        """Pack each word into a uint64: a byte for each of its first seven lowercased characters, one for length."""
        lengths = self.ends - self.starts
        lowered = self._points.astype(np.uint8) | (
            self._flags & _UPPER != 0
        ) * np.uint8(ord("a") - ord("A"))
        byte_windows = np.ndarray(
            len(lowered), np.uint64, np.pad(lowered, (0, 8)), strides=(1,)
        )
        masks = np.array([(1 << 8 * length) - 1 for length in range(8)], np.uint64)
        return (
            byte_windows[self.starts] & masks.take(lengths, mode="clip")
            | lengths.view(np.uint64) << 56
        )

    def _styles(self) -> np.ndarray:
        """Classify each text: code if over 5% of tokens are in `(){};`, else settings if over 5% are in `=:`, else prose."""
        punctuation_indices = np.flatnonzero(self._flags[self.starts] == _SIGN)

        def is_frequent(chars: bytes) -> np.ndarray:
            matches = np.isin(
                self._points[self.starts[punctuation_indices]], list(chars)
            )
            return (
                20
                * np.bincount(
                    self.owners[punctuation_indices], matches, len(self._counts)
                )
                > self._counts
            )

        return np.select(
            [is_frequent(b"(){};"), is_frequent(b"=:")], [_CODE, _SETTINGS], _PROSE
        )
