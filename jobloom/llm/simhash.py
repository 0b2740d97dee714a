"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

The search is exact. The 64 bits are split into more parts than the radius, so two close fingerprints
differ in at most `radius` parts; each combination of matching parts defines a hash table (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Within a bucket, distances are computed in bit-sliced
form. Only distinct fingerprints are compared, and oversized buckets are split into tiles, with tile
pairs distributed across tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from jobloom.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    utf8_values,
)
from jobloom.llm.bit_planes import find_hamming_pairs
from jobloom.llm.frames import skew_aware_left_join, filter_by_ids, with_tiles
from jobloom.llm.groups import UnionFind, component_ids
from jobloom.llm.hashing import xxh64
from jobloom.scratch import lookup_side, stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINTS_PER_TILE = 8_192
_SEED = 42
_CHUNK_BYTES = 1 << 18
_FINGERPRINT_BATCH_SIZE = 1 << 16
# Shuffling a fingerprint to one more table costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 500
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of `shingle_words` words,
    or all words if there are fewer, is joined with spaces and hashed with XXH64 (seed 42). A bit is set
    if it is set in more than half of the hashes, so ties give 0. Null or blank text has fingerprint 0.
    """
    hashed = apply_text_udf(
        lambda texts: [_fingerprints(texts, shingle_words)],
        "bits long",
        text,
        piece_bytes=_CHUNK_BYTES,
    )
    return hashed["bits"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every row, linking fingerprints within `radius` bits.

    `component_id` is the minimum id in the connected component. Null and blank texts have fingerprint 0 and
    are linked like any other. Duplicate rows are preserved. Rows with a null id are linked too, but never
    supply the component id, so it is null only if all ids in the group are null. Texts are hashed in full,
    regardless of length. Other columns are ignored, whatever their names, and empty input returns no rows.
    """
    fingerprints = docs.select(
        col(id_column).alias("doc_id"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(stage(fingerprints, "fingerprints"), radius)


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = 4,
    parts: int | None = None,
    tile_rows: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Like `simhash_groups`, for stored `doc_id, fingerprint` rows. `parts` and `tile_rows` affect only the plan."""
    if not 0 <= radius < (parts or 64) <= 64:
        raise ValueError(
            "the radius must be less than the number of parts, which is 64 at most"
        )
    doc_nodes = fingerprints.select("doc_id", col("fingerprint").alias("node"))
    node_counts = doc_nodes.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = stage(node_counts, "distinct-fingerprints")
    masks = _table_masks(radius, parts or _choose_num_parts(radius, nodes.count()))
    components = component_ids(
        nodes, _find_near_duplicate_edges(nodes, masks, radius, tile_rows)
    )
    labels = nodes.join(components, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
    # Singleton groups need no label; they fall back to their own doc_id.
    duplicate_labels = labels.filter(
        (col("copies") > 1) | ~col("component_id").eqNullSafe(col("first_id"))
    )
    return skew_aware_left_join(
        doc_nodes,
        stage(duplicate_labels.drop("first_id"), "fingerprint-groups"),
        "node",
        "doc_id",
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have the minimum id in their group; see `simhash_groups`.

    Rows that share an id are all kept if any of them is, but rows with the same id and text are deduplicated.
    """
    groups = simhash_groups(docs, shingle_words, radius, id_column, text)
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_ids = lookup_side(
        id_stats.filter(~col("stays") | (col("rows") > 1)), "near-duplicates"
    )
    unique_docs = filter_by_ids(docs, id_column, duplicate_ids, "anti")
    if duplicate_ids.filter("stays").isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(
            docs, id_column, duplicate_ids.filter("stays"), "semi"
        ).dropDuplicates([id_column, text])
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    # With exactly one space after every word, each shingle is a contiguous slice of the buffer.
    normalized = [
        value.translate(_NORMALIZATION_TABLE).strip() for value in utf8_values(texts)
    ]
    delimited = [
        (
            (b" ".join(value.split()) if b"  " in value else value) + b" "
            if value
            else value
        )
        for value in normalized
    ]
    data = np.frombuffer(b"".join(delimited), np.uint8)
    word_starts = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    word_offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(value) for value in delimited])
    )
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    first_word = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = word_starts[first_word]
    stops = (
        word_starts[
            first_word
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    bit_counts = _count_set_bits(
        xxh64(data, starts, stops - starts, _SEED), shingle_counts
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    ).view(np.int64)[:, 0]


def _count_set_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each segment of hashes. Sums eight bits at once in one-byte counters."""
    chunk_counts = -(-lengths // 255)
    segment_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    chunk_starts = lengths_to_offsets(lengths)[segment_ids] + 255 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    packed_sums = [
        np.add.reduceat(hashes >> bit & np.uint64(0x0101010101010101), chunk_starts)
        for bit in range(8)
    ]
    chunk_sums = np.stack(
        [packed.view(np.uint8).reshape(-1, 8) for packed in packed_sums], axis=2
    ).reshape(-1, 64)
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), chunk_sums.cumsum(0, dtype=np.int64)]
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)], axis=0)


def _choose_num_parts(radius: int, num_fingerprints: int) -> int:
    """Choose the part count with the lowest estimated cost.

    More parts mean more tables but smaller buckets. For radius 4, 5 parts is best up to about 14 million texts.
    """

    def estimate_cost(parts: int) -> float:
        bucket_size = num_fingerprints / 2 ** (64 * (parts - radius) / parts)
        return math.comb(parts, radius) * (_COMPARISONS_PER_ROW + bucket_size / 2)

    return min(range(radius + 1, 65), key=estimate_cost)


def _table_masks(radius: int, parts: int) -> list[int]:
    """Return the signed bitmask that selects the bucket key for each table."""
    masks = [
        sum(1 << bit for bit in range(64) if bit % parts in key_parts)
        for key_parts in itertools.combinations(range(parts), parts - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(
    nodes: DataFrame, masks: Sequence[int], radius: int, tile_rows: int
) -> DataFrame:
    """Return edges that produce the same connected components as all fingerprint pairs within `radius`."""
    buckets = array(*(col("node").bitwiseAND(mask) for mask in masks))
    bucketed = nodes.select("node", posexplode(buckets).alias("table", "bucket"))
    tiled = with_tiles(bucketed, ["table", "bucket"], "node", tile_rows)
    replicated = tiled.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    tile_pair_key = struct(
        "table", "bucket", least("tile", "partner"), greatest("tile", "partner")
    )
    # Each left-side row ("guests") is compared with each right-side row ("hosts").
    # A tile paired with itself has no right side.
    is_right_side = col("tile") > col("partner")
    tile_pairs = (
        replicated.select(
            tile_pair_key.alias("meeting"), "node", is_right_side.alias("is_host")
        )
        .repartition("meeting")
        .groupBy("meeting")
        .agg(
            collect_list(when(~col("is_host"), col("node"))).alias("guests"),
            collect_list(when(col("is_host"), col("node"))).alias("hosts"),
        )
        .select(concat("guests", "hosts").alias("members"), size("guests"))
        .filter(size("members") > 1)
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, left_sizes in (batch.columns for batch in batches):
            for chunk in bounded_slices(
                members.value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _compute_spanning_edges(
                    members[chunk], left_sizes[chunk].to_numpy(), radius
                )

    return tile_pairs.mapInArrow(compare_tile_pairs, "node long, root long")


def _compute_spanning_edges(
    tile_pairs: pa.ListArray, left_sizes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches within a batch of tile pairs.

    Each left-side fingerprint is compared with the right side or, if that is empty, with later left-side ones.
    """
    members = tile_pairs.flatten().to_numpy()
    sizes = tile_pairs.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    positions = np.arange(len(members))
    right_starts = np.repeat(offsets[:-1] + left_sizes, sizes)
    stops = np.repeat(offsets[1:], sizes)
    starts = np.select(
        [right_starts == stops, positions < right_starts],
        [positions + 1, right_starts],
        stops,
    )
    distinct, node_indices = np.unique(members, return_inverse=True)
    union_find = UnionFind(len(distinct))
    for left, right in find_hamming_pairs(members, starts, stops, radius):
        union_find.link(node_indices[left], node_indices[right])
    return pa.record_batch(
        [distinct[endpoints] for endpoints in union_find.edges()], ["node", "root"]
    )
