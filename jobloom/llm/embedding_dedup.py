"""Group vectors by a cosine similarity threshold, using an exact dual-tree search over cover trees.

Identical vectors are deduplicated first. The top levels of each label's tree are Spark partitioning
steps: a large label is partitioned by sampled pivots, and a large pivot cell is split into tiles. Each
task builds the cover tree of one tile. A join filter prunes pairs of trees whose roots are too far apart
for their covering radii to allow a match. Consecutive trees form a tree group (the `grove` column), and
one task traverses the remaining pairs between two groups, so a tree is shuffled once per candidate
group. Tasks return link counts and a spanning forest instead of pairs.

Memory per task is bounded by the tree group size. Run time depends on the data: clusters are pruned or
linked as a whole, while vectors spread evenly over many dimensions cannot be pruned, and their cost is
quadratic in the label's size, as for any exact search.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.batches import lengths_to_offsets
from jobloom.llm.cover_tree import (
    EPSILON,
    CoverTree,
    build_tree_order,
    find_similar_spans,
)
from jobloom.llm.frames import skew_aware_left_join, with_tiles
from jobloom.llm.groups import UnionFind, component_ids
from jobloom.scratch import lookup_side, stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

VECTORS_PER_TILE = 4_096
# Cap on the expected number of pivots sampled per label. More vectors only add tiles per pivot.
_MAX_PIVOTS = 512
# Approximate cap on the vector elements in a group of several trees: 32 MB in double precision.
_MAX_TREE_GROUP_ELEMENTS = 1 << 22
# Broadcast up to about 25 MB of candidate (tree, group) pairs.
_MAX_BROADCAST_CANDIDATES = 250_000


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
    tile_rows: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return `vec_id`, `n_links` to other rows, `component_id` (minimum reachable id) and `kept` for every row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least `min_cosine`. Identical vectors always meet the threshold. If `label` is None,
    all rows are compared.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Duplicate rows link to each other and each produce an output row. A row with a
    null id can be linked, but never supplies the component id and is not kept. Other columns are
    ignored, regardless of their names. Empty input gives an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    embedding = col(vector_column)
    label_value = lit(0) if label is None else col(label)
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label_value.isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    # Identical vectors within a label share a `node`. Vectors with the same label and dimension share a `space`.
    keyed = vectors.select(
        col(id_column).alias("vec_id"),
        when(is_valid, _hash_columns(label_value, embedding)).alias("node"),
        _hash_columns(label_value, F.size(embedding)).alias("space"),
        embedding.alias("vector"),
    )
    by_node = keyed.dropna(subset=["node"]).groupBy("node", "space", "vector")
    distinct_vectors = stage(
        by_node.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "distinct-vectors",
    )

    trees = stage(
        _build_cover_trees(
            _with_pivots(distinct_vectors.drop("first_id"), tile_rows), tile_rows
        ),
        "cover-trees",
    )
    candidates = lookup_side(
        _find_candidate_groups(_summarize_trees(trees, tile_rows), min_cosine),
        "tree-visits",
        _MAX_BROADCAST_CANDIDATES,
    )
    links = stage(_traverse_group_pairs(trees, candidates, min_cosine), "vector-links")
    link_counts = links.groupBy("node").agg((F.sum("reached") - 1).alias("n_links"))
    components = component_ids(distinct_vectors, links.select("node", "root"))
    assignments = (
        distinct_vectors.join(link_counts, "node")
        .filter(col("n_links") > 0)
        .join(components, "node", "left")
    )
    assignments = assignments.select(
        "node",
        "copies",
        "n_links",
        coalesce("component_id", "first_id").alias("lowest"),
    )

    # Give invalid vectors their own non-matching join keys so that null keys do not skew one task.
    row_keys = keyed.select(
        "vec_id", coalesce("node", F.hex(xxhash64("vec_id"))).alias("node")
    )
    component_id = coalesce("lowest", "vec_id")
    return skew_aware_left_join(
        row_keys, stage(assignments, "vector-groups"), "node", "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _hash_columns(*columns: Column) -> Column:
    """Return a 128-bit hash of the column values."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (0, 1)))


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when extreme values are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_pivots(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Add `pivot`, the index of the nearest sampled vector. Large spaces sample about one per tile; others use 0."""
    tiled = with_tiles(distinct_vectors, ["space"], "node", tile_rows)
    single_tile = tiled.filter(col("tiles") == 1).select(
        *distinct_vectors.columns, lit(0).cast("long").alias("pivot")
    )
    multi_tile = tiled.filter(col("tiles") > 1)
    sample_modulus = ceil(col("tiles") / _MAX_PIVOTS) * tile_rows
    pivots = multi_tile.filter(pmod(xxhash64("node"), sample_modulus) == 0).select(
        "space", "node", "vector", explode(sequence(lit(0), col("tiles") - 1))
    )

    def assign_nearest_pivot(members: pa.Table, tile_pivots: pa.Table) -> pa.Table:
        pivot_indices = np.zeros(len(members), np.int64)
        if len(members) and len(tile_pivots):
            pivot_indices = (
                _l2_normalize(members["vector"])
                @ _l2_normalize(tile_pivots.sort_by("name")["centre"]).T
            ).argmax(1)
        return members.select(["node", "space", "vector", "copies"]).append_column(
            "pivot", pa.array(pivot_indices)
        )

    pivots_by_tile = pivots.toDF("for_space", "name", "centre", "for_tile").groupBy(
        "for_space", "for_tile"
    )
    cogrouped = multi_tile.groupBy("space", "tile").cogroup(pivots_by_tile)
    return single_tile.union(
        cogrouped.applyInArrow(assign_nearest_pivot, single_tile.schema.toNullable())
    )


def _build_cover_trees(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Build one cover tree per tile. Return each vector with its `tree`, `position`, `depth` and tree `radius`."""
    tiled = with_tiles(
        stage(distinct_vectors, "pivot-cells"), ["space", "pivot"], "node", tile_rows
    )
    tree_id = concat_ws("/", "space", "pivot", "tile")
    members = tiled.select(tree_id.alias("tree"), "space", "node", "vector", "copies")

    def build_tree(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        points = _l2_normalize(tile["vector"])
        order, depths = build_tree_order(points)
        radius = np.full(
            len(order), np.arccos((points @ points[order[0]]).min().clip(-1, 1))
        )
        tree_columns = {
            "position": np.arange(len(order)),
            "depth": depths,
            "radius": radius,
        }
        return pa.table(
            {name: tile[name].take(order) for name in tile.column_names} | tree_columns
        )

    schema = (
        members.schema.toNullable()
        .add("position", "long")
        .add("depth", "integer")
        .add("radius", "double")
    )
    return members.groupBy("tree").applyInArrow(build_tree, schema)


def _summarize_trees(trees: DataFrame, tile_rows: int) -> DataFrame:
    """Return each tree's `centre`, `norm` and `radius`, and its `number` and group (`grove`) within its space.

    With n trees, a group holds sqrt(n) of them, capped by the size limit, so the number of group pairs
    still grows with n.
    """
    space_window = Window.partitionBy("space")
    max_trees_per_group = greatest(
        floor(_MAX_TREE_GROUP_ELEMENTS / tile_rows / F.size("centre")), lit(1)
    )
    trees_per_group = least(
        floor(sqrt(count("*").over(space_window))), max_trees_per_group
    )
    scaled = transform("vector", lambda value: value / col("largest"))
    return (
        trees.filter(col("position") == 0)
        .withColumn("largest", greatest(array_max("vector"), -array_min("vector")))
        .select("space", "tree", "radius", scaled.alias("centre"))
        .withColumn("norm", sqrt(_dot_product("centre", "centre")))
        .withColumn("number", row_number().over(space_window.orderBy("tree")))
        .withColumn("grove", ceil(col("number") / trees_per_group))
    )


def _find_candidate_groups(roots: DataFrame, min_cosine: float) -> DataFrame:
    """Pair each `tree, number, grove` with every `partner` group holding a tree that the covering radii cannot prune."""
    root = struct("tree", "number", "grove", "radius", "centre", "norm")
    high_roots = roots.select(
        "space",
        root.alias("high"),
        explode(sequence(lit(1), "number")).alias("earlier"),
    )
    pairs = roots.select(
        "space", col("number").alias("earlier"), root.alias("low")
    ).join(high_roots, ["space", "earlier"])
    cosine = (
        _dot_product("low.centre", "high.centre") / col("low.norm") / col("high.norm")
    )
    max_angle = least(
        col("low.radius") + col("high.radius") + math.acos(min_cosine), lit(math.pi)
    )
    both_directions = [
        struct(
            f"{source}.tree",
            f"{source}.number",
            f"{source}.grove",
            col(f"{target}.grove").alias("partner"),
        )
        for source, target in (("low", "high"), ("high", "low"))
    ]
    return (
        pairs.filter(cosine >= cos(max_angle) - EPSILON)
        .select(inline(array(*both_directions)))
        .distinct()
    )


def _dot_product(one: str, other: str) -> Column:
    return aggregate(
        zip_with(one, other, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _traverse_group_pairs(
    trees: DataFrame, candidates: DataFrame, min_cosine: float
) -> DataFrame:
    """For each pair of tree groups, return each `node`, its matching row count (`reached`, own rows included) and `root`."""
    members = trees.join(candidates, "tree").select(
        "space",
        least("grove", "partner").alias("low"),
        greatest("grove", "partner").alias("high"),
        *("grove", "number", "position", "depth", "node", "vector", "copies"),
    )
    return members.groupBy("space", "low", "high").applyInArrow(
        lambda group_pair: _count_links(group_pair, min_cosine),
        "node string, reached long, root string",
    )


def _count_links(group_pair: pa.Table, min_cosine: float) -> pa.Table:
    group_pair, size = group_pair.sort_by(
        [("number", "ascending"), ("position", "ascending")]
    ), len(group_pair)
    row_offsets = lengths_to_offsets(group_pair["copies"].to_numpy())
    # Difference arrays update whole spans at once. All points in a linked span are connected through
    # their matches, so each is linked to its predecessor.
    count_deltas = np.zeros(size + 1, np.int64)
    chain_deltas = np.zeros(size + 1, np.int64)
    union_find = UnionFind(size)
    for (starts, stops), matched_spans in _linked_row_spans(group_pair, min_cosine):
        matched_rows = row_offsets[matched_spans[1]] - row_offsets[matched_spans[0]]
        np.add.at(count_deltas, starts, matched_rows)
        np.subtract.at(count_deltas, stops, matched_rows)
        np.add.at(chain_deltas, starts + 1, 1)
        np.subtract.at(chain_deltas, stops, 1)
        union_find.link(starts, matched_spans[0])
    chained_indices = np.flatnonzero(chain_deltas.cumsum())
    union_find.link(chained_indices - 1, chained_indices)
    counts = count_deltas.cumsum()[:-1]
    result = pa.table(
        {
            "node": group_pair["node"],
            "reached": counts,
            "root": group_pair["node"].take(union_find.roots),
        }
    )
    return result.filter(counts > 0)


def _linked_row_spans(
    group_pair: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield linked row spans of a sorted table in both directions, across its two tree groups or within its only one."""
    trees_by_group = defaultdict(list)
    for start, stop in pairwise(
        [*np.flatnonzero(group_pair["position"].to_numpy() == 0), len(group_pair)]
    ):
        tile = group_pair[start:stop]
        tree = CoverTree(_l2_normalize(tile["vector"]), tile["depth"].to_numpy())
        trees_by_group[tile["grove"][0].as_py()].append((start, tree))
    pairs = (
        product(*trees_by_group.values())
        if len(trees_by_group) == 2
        else combinations_with_replacement(*trees_by_group.values(), 2)
    )
    for (left_start, left), (right_start, right) in pairs:
        for left_spans, right_spans in find_similar_spans(left, right, min_cosine):
            yield left_spans + left_start, right_spans + right_start
            if left is not right:
                yield right_spans + right_start, left_spans + left_start
