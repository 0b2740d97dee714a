"""Unicode properties as arrays indexed by code point, from which operators build their lookup tables."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_CODE_POINTS = sys.maxunicode + 1
# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


@cache
def letters() -> np.ndarray:
    return pc.utf8_is_alpha(_all_characters()).to_numpy(zero_copy_only=False)


@cache
def numbers() -> np.ndarray:
    return pc.utf8_is_numeric(_all_characters()).to_numpy(zero_copy_only=False)


@cache
def marks() -> np.ndarray:
    return pc.match_substring_regex(_all_characters(), r"\pM").to_numpy(
        zero_copy_only=False
    )


@cache
def lower_case() -> np.ndarray:
    """Return the code point of each character's simple lowercase mapping."""
    lowered = pc.utf8_lower(_all_characters())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, NUM_CODE_POINTS], lowered), ""
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


@cache
def _all_characters() -> pa.Array:
    """Return one string per code point. Surrogates, which UTF-8 cannot encode, are replaced with U+FFFD."""
    code_points = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0xFFFD
    byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    offsets = np.concatenate([[0], np.cumsum(byte_lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(
        NUM_CODE_POINTS,
        pa.py_buffer(offsets),
        pa.py_buffer(code_points.tobytes().decode("utf-32-le").encode()),
    )
