"""Vectorised XXH64 over many slices of one buffer, following the algorithm's public specification."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The five primes of XXH64.
_PRIME64_1 = 0x9E3779B185EBCA87
_PRIME64_2 = 0xC2B2AE3D27D4EB4F
_PRIME64_3 = 0x165667B19E3779F9
_PRIME64_4 = 0x85EBCA77C2B2AE63
_PRIME64_5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of `data[start : start + length]` for every start and length."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    # Bucket by length to batch slices that take the same steps. Long slices are rare and are hashed individually.
    capped_lengths = np.minimum(lengths, 2 * _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(capped_lengths, kind="stable")
    bounds = np.searchsorted(
        capped_lengths[order], np.arange(0, 2 * _STRIPE_BYTES + 1, 4)
    )
    hashes = np.empty(len(starts), np.uint64)
    for bucket, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            indices = order[low:high]
            hashes[indices] = _hash_short_inputs(
                words, starts[indices], lengths[indices], 4 * bucket, seed
            )
    long_indices = order[bounds[-1] :]
    hashes[long_indices] = [
        xxh64_intdigest(data[start : start + length], seed)
        for start, length in zip(starts[long_indices], lengths[long_indices])
    ]
    return hashes


def _hash_short_inputs(
    words: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    base_length: int,
    seed: int,
) -> np.ndarray:
    """Hash slices sorted by ascending length, from `base_length` (a multiple of 4 below 64) to `base_length + 3`."""
    if base_length >= _STRIPE_BYTES:
        seeds = (
            seed + _PRIME64_1 + _PRIME64_2,
            seed + _PRIME64_2,
            seed,
            seed - _PRIME64_1,
        )
        lanes = [
            _round(words[starts + 8 * lane], initial % 2**64)
            for lane, initial in enumerate(seeds)
        ]
        state = sum(
            _rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))
        )
        for lane in lanes:
            state = (state ^ _round(lane)) * _PRIME64_1 + _PRIME64_4
    else:
        state = (seed + _PRIME64_5) % 2**64
    state = state + lengths.astype(np.uint64)
    for offset in range(base_length & _STRIPE_BYTES, base_length - 7, 8):
        state = (
            _rotate_left(state ^ _round(words[starts + offset]), 27) * _PRIME64_1
            + _PRIME64_4
        )
    tail = words[starts + (base_length & ~7)]
    if base_length % 8:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * _PRIME64_1, 23) * _PRIME64_2
            + _PRIME64_3
        )
        tail = tail >> 32
    for byte, first in enumerate(
        np.searchsorted(lengths, base_length + np.arange(1, 4))
    ):
        state[first:] = (
            _rotate_left(
                state[first:] ^ (tail[first:] >> 8 * byte & 0xFF) * _PRIME64_5, 11
            )
            * _PRIME64_1
        )
    state = (state ^ state >> 33) * _PRIME64_2
    state = (state ^ state >> 29) * _PRIME64_3
    return state ^ state >> 32


def _round(lane: np.ndarray, accumulator: int = 0) -> np.ndarray:
    return _rotate_left(lane * _PRIME64_2 + accumulator, 31) * _PRIME64_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
