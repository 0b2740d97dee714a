"""Line-level deduplication of boilerplate such as menus, footers and legal notices.

Lines are normalized by stripping ASCII whitespace and lowercasing A-Z. A single aggregation computes the
document frequency of each normalized line's 128-bit hash. Duplicate hashes are partitioned into shards, and
each shard is stored as a minimal perfect hash over three arrays: a fingerprint to reject unindexed lines, the
document count, and the ID of the document that retains the line. This takes about 20 bytes per line.

Documents probe this index, which avoids a line-level join. A small index is broadcast. For a larger one,
line hashes are shuffled to their shards in groups of bounded size, so frequent lines do not cause skew, and
each document is then joined with its list of hashes to drop. Both strategies give the same result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from jobloom.llm.batches import apply_text_udf, split_by_group, utf8_values
from jobloom.llm.frames import unique_column_name, with_struct_fields, with_tiles
from jobloom.llm.perfect_hash import PerfectHash
from jobloom.scratch import stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# About 1 MB of arrays per shard, and 30 MB for the largest broadcast index.
LINES_PER_SHARD = 50_000
MAX_BROADCAST_LINES = 1_500_000
PROBES_PER_GROUP = 500_000

_SHARD_ARRAY_DTYPES = {
    "level_sizes": np.int64,
    "words": np.uint64,
    "fingerprints": np.uint64,
    "counts": np.uint32,
    "keepers": np.int64,
}
_RESULT_SCHEMA = "kept_text string, n_lines long, n_dropped long"
_CHUNK_BYTES = 8 << 20
_NULL_ID = -(2**63)


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the duplicate lines in a corpus. `table` has one row of arrays per non-empty shard."""

    table: DataFrame
    shards: int
    lines: int
    min_chars: int
    min_docs: int


def dedup_lines(
    docs: DataFrame,
    min_docs: int = 5,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `kept_text` (the text without duplicate lines), `n_lines` (the original line count) and `n_dropped`.

    Texts are split on line feeds. A normalized line of at least `min_chars` code points that occurs in at
    least `min_docs` documents is removed everywhere except from the document with the largest integer ID.

    A null or empty text counts as one empty line and yields ''. Every row counts as a document, including
    duplicate rows, and all rows that share the largest ID retain the line. Null IDs sort lowest. Empty input
    returns an empty DataFrame. Texts are never truncated. Existing columns with the output names are overwritten.
    """
    index = build_line_index(docs, min_docs, min_chars, id_column, text)
    return drop_indexed_lines(docs, index, min_docs, id_column, text)


def build_line_index(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text: str = "text",
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index the distinct lines that occur in at least `min_docs` documents; `min_docs=1` indexes them all."""
    hashes_df = docs.select(
        _non_null_id(id_column).alias("id"),
        _explode_line_hashes(text, min_chars).alias("hash"),
    )
    counts_df = hashes_df.groupBy("hash").agg(
        count("*").alias("count"), F.max("id").alias("keeper")
    )
    duplicates_df = stage(counts_df.filter(col("count") >= min_docs), "repeated-lines")
    num_lines = duplicates_df.count()
    num_shards = max(1, math.ceil(num_lines / lines_per_shard))
    schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
    )
    index_df = (
        duplicates_df.withColumn("shard", _shard_id(num_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    return LineIndex(
        stage(index_df, "line-index"), num_shards, num_lines, min_chars, min_docs
    )


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    broadcast_lines: int = MAX_BROADCAST_LINES,
    probes_per_group: int = PROBES_PER_GROUP,
) -> DataFrame:
    """Like `dedup_lines`, but with a prebuilt index that can be reused for other documents or a higher `min_docs`."""
    if min_docs < index.min_docs:
        raise ValueError(
            f"the index holds only lines that occur in {index.min_docs} documents or more"
        )
    if index.lines <= broadcast_lines:
        return _probe_with_broadcast(docs, index, min_docs, id_column, text)
    return _probe_with_shuffle(docs, index, min_docs, id_column, text, probes_per_group)


class _IndexShard:
    """One shard of the index, deserialized for lookups."""

    def __init__(self, row: Mapping[str, bytes]):
        level_sizes, words, self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        self._function = PerfectHash(level_sizes, words)

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray, min_docs: int) -> np.ndarray:
        """Return a mask of the (line key, document ID) pairs whose line should be dropped."""
        slots = self._function.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_docs)
            & (self._keepers[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _hashes_to_keys(lines["hash"].to_pylist())
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(
        lines["count"].to_numpy(), np.iinfo(_SHARD_ARRAY_DTYPES["counts"]).max
    )
    keeper_ids = lines["keeper"].to_numpy()
    arrays = (
        perfect_hash.level_sizes,
        perfect_hash.words,
        keys[slot_order, 1],
        counts[slot_order],
        keeper_ids[slot_order],
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_docs: int, id_column: str, text: str
) -> DataFrame:
    """Broadcast the index and drop duplicate lines map-side, without shuffling the documents."""
    shards = {row.shard: _IndexShard(row) for row in index.table.collect()}
    num_shards = index.shards
    min_chars = index.min_chars

    def dedup_batch(texts: pa.Array, doc_ids: pa.Array) -> Sequence:
        hashed_docs = [_hash_lines(value, min_chars) for value in utf8_values(texts)]
        hashes_per_doc = [_distinct_hashes(lines) for lines in hashed_docs]
        row_indices = np.repeat(
            np.arange(len(hashes_per_doc)),
            [len(doc_hashes) for doc_hashes in hashes_per_doc],
        )
        hashes = list(chain.from_iterable(hashes_per_doc))
        keys = _hashes_to_keys(hashes)
        probe_doc_ids = doc_ids.to_numpy()[row_indices]
        shard_ids = (
            np.fromiter(map(zlib.crc32, hashes), np.int64, len(hashes)) % num_shards
        )
        drop_mask = np.zeros(len(hashes), bool)
        for shard_id, shard in shards.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                keys[in_shard], probe_doc_ids[in_shard], min_docs
            )
        return _remove_lines(
            hashed_docs,
            split_by_group(
                list(compress(hashes, drop_mask)),
                row_indices[drop_mask],
                len(hashed_docs),
            ),
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            dedup_batch,
            _RESULT_SCHEMA,
            text,
            _non_null_id(id_column),
            piece_bytes=_CHUNK_BYTES,
        ),
    )


def _probe_with_shuffle(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int,
    id_column: str,
    text: str,
    probes_per_group: int,
) -> DataFrame:
    """Shuffle line hashes to their index shards, then join the hashes to drop back onto each document."""
    doc_key = struct(
        _non_null_id(id_column).alias("id"), xxhash64(text).alias("version")
    )
    hashes_df = docs.select(
        doc_key.alias("document"),
        _explode_line_hashes(text, index.min_chars).alias("hash"),
    )
    probes_df = stage(
        hashes_df.select(
            _shard_id(index.shards).alias("shard"), struct("*").alias("probe")
        ),
        "line-probes",
    )
    salted_df = with_tiles(probes_df, ["shard"], "probe", probes_per_group).select(
        "shard", "tile", "probe.*"
    )
    replicas_df = (
        salted_df.select("shard", "tile")
        .distinct()
        .join(index.table, "shard")
        .toDF("number", "copy", *_SHARD_ARRAY_DTYPES)
    )
    min_chars = index.min_chars

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(shard_table):
            return probes.select(["document", "hash"])[:0]
        doc_ids = probes["document"].combine_chunks().field("id").to_numpy()
        drop_mask = _IndexShard(shard_table.to_pylist()[0]).drops(
            _hashes_to_keys(probes["hash"].to_pylist()), doc_ids, min_docs
        )
        return probes.select(["document", "hash"]).filter(drop_mask)

    def dedup_batch(texts: pa.Array, drop_lists: pa.Array) -> Sequence:
        return _remove_lines(
            [_hash_lines(value, min_chars) for value in utf8_values(texts)],
            drop_lists.to_pylist(),
        )

    cogrouped = salted_df.groupBy("shard", "tile").cogroup(
        replicas_df.groupBy("number", "copy")
    )
    hits_df = cogrouped.applyInArrow(probe_shard, hashes_df.schema.toNullable())
    join_key = unique_column_name(docs, "document")
    drop_list_col = unique_column_name(docs, "losses")
    drop_lists_df = hits_df.groupBy(col("document").alias(join_key)).agg(
        collect_set("hash").alias(drop_list_col)
    )
    joined_df = docs.withColumn(join_key, doc_key).join(drop_lists_df, join_key, "left")
    return with_struct_fields(
        joined_df, apply_text_udf(dedup_batch, _RESULT_SCHEMA, text, col(drop_list_col))
    ).drop(join_key, drop_list_col)


def _non_null_id(id_column: str) -> Column:
    return coalesce(col(id_column).cast("long"), lit(_NULL_ID))


def _shard_id(num_shards: int) -> Column:
    return (crc32("hash") % num_shards).cast("int")


def _explode_line_hashes(text: str, min_chars: int) -> Column:
    """Explode a text into one row per distinct line hash, skipping lines shorter than `min_chars`."""

    def hash_batch(texts: pa.Array) -> Sequence:
        return (
            [
                _distinct_hashes(_hash_lines(value, min_chars))
                for value in utf8_values(texts)
            ],
        )

    return explode(
        apply_text_udf(
            hash_batch, "hashes array<binary>", text, piece_bytes=_CHUNK_BYTES
        )["hashes"]
    )


def _hash_lines(text: bytes, min_chars: int) -> list[tuple[bytes, bytes | None]]:
    """Pair each line with the hash of its normalized form, or None if that is shorter than `min_chars`."""
    hashed_lines = []
    for line in text.split(b"\n"):
        normalized = line.strip().lower()
        # A UTF-8 code point is at most four bytes, so checking the byte length first avoids most decoding.
        is_long_enough = (
            len(normalized) >= 4 * min_chars or len(normalized.decode()) >= min_chars
        )
        hashed_lines.append(
            (line, xxh3_128_digest(normalized) if is_long_enough else None)
        )
    return hashed_lines


def _distinct_hashes(lines: Iterable[tuple[bytes, bytes | None]]) -> list[bytes]:
    return list(dict.fromkeys(digest for _, digest in lines if digest))


def _hashes_to_keys(hashes: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _remove_lines(
    hashed_docs: Sequence[list], drop_lists: Sequence[list[bytes] | None]
) -> Sequence:
    results = []
    for lines, hashes in zip(hashed_docs, drop_lists):
        hashes_to_drop = set(hashes or ())
        kept_lines = [line for line, digest in lines if digest not in hashes_to_drop]
        results.append(
            (b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return list(zip(*results))
