import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobloom.llm import embedding_dedup
from jobloom.llm.cover_tree import (
    LEAF_LEVEL,
    CoverTree,
    build_tree_order,
    find_similar_spans,
)
from jobloom.llm.embedding_dedup import group_similar_embeddings
from jobloom.llm.queries import near_duplicate_vectors
from jobloom.scratch import lookup_side
from jobloom.session import create_literal_df
from tests.helpers import assert_same_rows, collect_dicts, values
from tests.llm.corpus import run_reference_sql, reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count, dimensions, seed=0):
    """Generate unit vectors around a few centroids, ranging from exact duplicates to widely scattered points."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(8, dimensions))[
        rng.integers(0, 8, count)
    ]
    points = centroids + rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 0.01, 0.1, 0.3, 1], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points):
    order, depths = build_tree_order(points)
    return CoverTree(points[order], depths)


def test_cover_tree_levels_are_nested_and_radius_bound_halves():
    tree = build_cover_tree(make_clustered_vectors(900, 6))
    for level in range(LEAF_LEVEL):
        assert set(tree.bounds[level]) <= set(tree.bounds[level + 1])
        assert tree.radii[level].max() <= math.pi / 2**level + 1e-9


@pytest.mark.parametrize(
    "dimensions, min_cosine", [(2, 0.93), (8, 0.93), (64, 0.93), (8, 0.999), (8, -0.2)]
)
def test_dual_tree_traversal_returns_each_similar_pair_once(dimensions, min_cosine):
    left = build_cover_tree(make_clustered_vectors(400, dimensions, 1))
    right = build_cover_tree(make_clustered_vectors(300, dimensions, 2))
    pair_counts = np.zeros((400, 300), int)
    num_spans = 0
    for left_spans, right_spans in find_similar_spans(left, right, min_cosine):
        num_spans += left_spans.shape[1]
        for row_span, column_span in zip(left_spans.T, right_spans.T):
            pair_counts[slice(*row_span), slice(*column_span)] += 1
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()
    assert num_spans < pair_counts.sum() / 2


def test_pivot_partitioning_and_tiling_match_brute_force(spark):
    points = make_clustered_vectors(700, 12)
    labels = (np.arange(700) % 50 == 0).astype(int)
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    vectors_df = create_literal_df(
        spark, list(zip(range(700), points.tolist(), labels.tolist())), SCHEMA
    )
    expected = zip(
        range(700),
        adjacency.sum(1).tolist(),
        reference_connected_components(700, np.argwhere(adjacency).tolist()),
    )
    groups_df = group_similar_embeddings(vectors_df, tile_rows=40)
    assert sorted(values(groups_df, "vec_id", "n_links", "component_id")) == list(
        expected
    )


def test_uniform_vectors_are_shuffled_per_tree_group_and_match_brute_force(
    spark, monkeypatch
):
    lookup_dfs = []

    def spy_lookup_side(*args):
        lookup_dfs.append(lookup_side(*args))
        return lookup_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "lookup_side", spy_lookup_side)
    rng = np.random.default_rng(5)
    points = np.tile(rng.normal(size=(400, 32)), (2, 1)) + 0.25 * rng.normal(
        size=(800, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (points @ points.T >= 0.93) & ~np.eye(800, dtype=bool)
    vectors_df = create_literal_df(
        spark,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
        SCHEMA,
    )
    expected = zip(
        range(800),
        adjacency.sum(1).tolist(),
        reference_connected_components(800, np.argwhere(adjacency).tolist()),
    )
    groups_df = group_similar_embeddings(vectors_df, tile_rows=20)
    assert sorted(values(groups_df, "vec_id", "n_links", "component_id")) == list(
        expected
    )
    shuffled_tree_ids = values(lookup_dfs[0], "tree")
    num_trees = len(set(shuffled_tree_ids))
    assert num_trees >= 36 and len(shuffled_tree_ids) <= num_trees * (
        math.sqrt(num_trees) + 2
    )


def test_query_matches_reference_sql(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None],
        [1.0, None],
        [math.nan, 1],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0],
        [2, 0],
    ]
    vectors = make_clustered_vectors(120, 4).tolist() + edge_cases
    labels = [None if i % 11 == 0 else i % 2 for i in range(120)] + [0] * len(
        edge_cases
    )
    table = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": labels,
    }
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    assert_same_rows(
        near_duplicate_vectors(spark, str(tmp_path)),
        run_reference_sql("near_duplicate_vectors", tmp_path, "embeddings"),
    )


def test_duplicate_rows_null_ids_extreme_values_and_column_name_collisions(spark):
    rows = [
        (None, [1.0, 0.0], 0),
        (4, [1e300, 0.0], 1),
        (4, [1e300, 0.0], 1),
        (6, [1e-300, -0.0], 2),
        (7, [1.0, 0.1], 3),
    ]
    vectors_df = create_literal_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS n_links"
    )
    result_df = group_similar_embeddings(
        vectors_df, min_cosine=1.0, label=None
    ).orderBy("vec_id")
    expected = [
        (None, 3, 4, False),
        (4, 3, 4, True),
        (4, 3, 4, True),
        (6, 3, 4, False),
        (7, 0, 7, True),
    ]
    assert values(result_df, *result_df.columns) == expected


def test_empty_input(spark):
    assert (
        collect_dicts(group_similar_embeddings(create_literal_df(spark, [], SCHEMA)))
        == []
    )
