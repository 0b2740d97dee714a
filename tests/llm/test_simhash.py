import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobloom.llm.bit_planes import find_hamming_pairs
from jobloom.llm.hashing import xxh64
from jobloom.llm.queries import near_duplicate_texts
from jobloom.llm.simhash import drop_near_duplicates, group_fingerprints, simhash_groups
from jobloom.session import create_literal_df
from tests.helpers import collect_dicts, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    reference_connected_components,
    random_text,
    read_sample_texts,
    write_corpus,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_pairs(fingerprints, radius):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return {
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    }


def make_clustered_fingerprints(count):
    """Generate signed fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 4, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_xxh64_matches_xxhash_library_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    lengths = np.tile(np.arange(130), 2)
    starts = np.append(np.arange(130) % 7, 200 - np.arange(130))
    assert xxh64(data, starts, lengths, 42).tolist() == [
        xxh64_intdigest(data[start : start + length], 42)
        for start, length in zip(starts, lengths)
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    batches = find_hamming_pairs(
        fingerprints, np.arange(300) + 1, np.full(300, 300), radius
    )
    actual = {
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == reference_pairs(fingerprints.tolist(), radius)


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    long_text = random_text(0, 120_000)
    texts = [
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        "one two three four five",
        " A\tb\x0b\nC ",
        "a b c",
        "w" * 999,
        long_text,
        long_text + " x",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        itertools.count(),
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        reference_connected_components(len(texts), reference_pairs(fingerprints, 4)),
    )
    result = near_duplicate_texts(spark, write_corpus(tmp_path, texts))
    assert sorted(values(result, *result.columns)) == list(expected)


@pytest.mark.parametrize("parts, tile_rows", [(5, 8), (7, 1000)])
def test_grouping_matches_brute_force_across_table_and_tile_settings(
    spark, parts, tile_rows
):
    fingerprints = make_clustered_fingerprints(500).tolist()
    groups_df = group_fingerprints(
        create_literal_df(
            spark, list(enumerate(fingerprints)), "doc_id long, fingerprint long"
        ),
        4,
        parts,
        tile_rows,
    )
    assert collect_by_id(groups_df, "component_id") == dict(
        enumerate(reference_connected_components(500, reference_pairs(fingerprints, 4)))
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a = random_text(1, 900)
    text_b = random_text(2, 50)
    text_c = random_text(3, 50)
    docs = make_documents_df(
        spark,
        [
            (5, text_a),
            (4, text_a + " more"),
            (None, text_a),
            (7, text_b),
            (7, text_b),
            (8, None),
            (9, " "),
            (10, text_c),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "1 AS fingerprint", "2 AS _listed")
    )
    assert sorted(values(deduplicated_df, "doc_id", "fingerprint", "_listed")) == [
        (doc_id, 1, 2) for doc_id in (4, 7, 8, 10)
    ]


def test_handles_empty_input(spark):
    assert collect_dicts(simhash_groups(make_documents_df(spark, []))) == []
