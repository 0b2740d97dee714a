"""Bit-sliced Hamming distance search.

Fingerprints are transposed in blocks of 64: plane b of a block is one word that holds bit b of
each of its fingerprints. A query is compared with a whole block at once. The mismatches in each plane
are summed by carry-save adders into counters that are themselves bit planes, and a block is pruned
as soon as all 64 of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from jobloom.llm.batches import bounded_slices, concat_ranges
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ALL_BITS = ~np.uint64(0)
# Number of (query, block) comparisons per vectorized batch.
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs (i, j) with `starts[i] <= j < stops[i]` and Hamming distance <= `radius`."""
    planes = _to_bit_planes(fingerprints)
    active_queries = np.flatnonzero(starts < stops)
    first_blocks = starts[active_queries] // 64
    block_counts = (stops[active_queries] - 1) // 64 - first_blocks + 1
    for batch in bounded_slices(block_counts, _COMPARISONS_PER_BATCH):
        queries = np.repeat(active_queries[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        skipped_below = np.maximum(starts[queries] - 64 * blocks, 0).astype(np.uint64)
        skipped_above = np.maximum(64 * (blocks + 1) - stops[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_BITS << skipped_below) & (_ALL_BITS >> skipped_above)
        match_indices, lane_masks = _compare_bit_planes(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_bits(lane_masks))
        yield queries[match_indices[rows]], 64 * blocks[match_indices[rows]] + lanes


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed as `planes[bit, block]`."""
    bits_by_block = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).reshape(
        -1, 64, 64
    )
    return np.packbits(
        bits_by_block.transpose(2, 0, 1).copy(), axis=2, bitorder="little"
    ).view(np.uint64)[:, :, 0]


def _compare_bit_planes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a match within `radius`. Queries must be signed."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_BITS if initial_count >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    candidate_indices = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[pos][blocks] ^ (queries << (63 - pos) >> 63).view(np.uint64)
            for pos in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks &= ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidate_indices, queries, blocks, lane_masks = (
                candidate_indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return candidate_indices, lane_masks
