"""Connected-component helpers that turn similarity links into group ids for the near-duplicate operators.

Exact duplicates are collapsed into one graph node before the pair search. Tasks emit their links as a
spanning forest, so a clique produces only as many rows as it has members.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from jobloom.llm.frames import skew_aware_left_join
from jobloom.operators.components import connected_components
from jobloom.scratch import stage
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


class UnionFind:
    """Vectorised union-find over `range(size)` that merges whole arrays of edges at a time.

    `roots` always maps each element to the smallest element in its component.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root elements and their roots."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]


def component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `node, component_id` for the linked `nodes` (`node, first_id`), using each component's minimum id."""
    node_roots = connected_components(links)
    members = node_roots.union(
        node_roots.select(col("root").alias("node"), "root").distinct()
    )
    members_with_ids = stage(
        members.join(nodes.select("node", "first_id"), "node"), "group-members"
    )
    components = members_with_ids.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("copies")
    )
    return skew_aware_left_join(
        members_with_ids, stage(components, "group-ids"), "root", "node"
    ).select("node", "component_id")
