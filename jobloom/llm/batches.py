"""Utilities for passing texts to NumPy code in size-bounded chunks.

Texts are never split across chunks, so a task's working memory scales with the chunk size or the
longest text, whichever is larger, rather than with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20


def apply_text_udf(
    func: Callable[..., Sequence],
    schema_ddl: str,
    text: Column | str,
    *extra_cols: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF, returning one struct of type `schema_ddl` per text.

    `func` takes Arrow arrays and returns one array or list per field. Null texts are passed as empty
    strings, and malformed UTF-8 is substituted with the Unicode replacement character.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch.field(0)).to_numpy(), piece_bytes
            ):
                columns = func(*batch[chunk].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(process_batches, return_type)(
        struct(make_valid_utf8(coalesce(text, lit(""))), *extra_cols)
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`; an oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_group(items: Sequence, group_ids: np.ndarray, num_groups: int) -> list:
    """Split items into one list for each of `num_groups` groups. Items must be sorted by group ID."""
    return [
        items[start:stop]
        for start, stop in pairwise(
            np.searchsorted(group_ids, np.arange(num_groups + 1)).tolist()
        )
    ]


def utf8_values(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offset of each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and their offsets."""
    strings = texts.to_pylist()
    codepoints = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return codepoints, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )
