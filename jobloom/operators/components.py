"""Compute the connected components of an undirected graph from its edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path
length. Before each iteration, every task also contracts the edges in its partition, in chunks of
bounded size, which resolves most small components immediately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from jobloom.operators.skew import salted_join
from jobloom.scratch import stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits how many edges a task contracts in memory at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edge_list: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns `node, root`, where `root` is the smallest node in the component. Roots get no row of their own.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = stage(_contract_locally(edges, chunk_edges).distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stage(_large_star(edges), "edges"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "member"))
    node_stats = endpoints.groupBy("member").agg(
        count_if(col("end") == 0).alias("roots"), F.max("end").alias("is_root")
    )
    return node_stats.filter(col("roots") + col("is_root") > 1).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to the smallest node that the root points to, if any."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], ["node"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all the roots it points to, to the smallest of those roots."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"], ["root"])
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _contract_locally(edges: DataFrame, chunk_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                buffer.append(batch.slice(start, chunk_edges))
                if sum(map(len, buffer)) >= chunk_edges:
                    yield _contract_to_stars(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    # Rebalancing co-locates each node's edges and splits partitions skewed by high-degree nodes.
    non_loop_edges = edges.filter(col("node") != col("root")).hint("rebalance", "node")
    return non_loop_edges.mapInArrow(contract_partition, edges.schema)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges with the same connectivity, each pointing to the smallest node in its component."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    non_root_indices = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "node": nodes.take(non_root_indices),
            "root": nodes.take(root[non_root_indices]),
        }
    )
