"""Group near-duplicate links into connected components without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from heliovine.operators.components import connected_components
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join


class UnionFind:
    """Union-find over the rows of one task, which reduces any number of edges to one per row."""

    def __init__(self, n_rows: int):
        self.roots = np.arange(n_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component_id``: the smallest ``id`` in its connected component.

    ``nodes`` must be a materialised table of distinct node numbers, and ``edges`` holds endpoints
    in columns ``a`` and ``b``. ``component`` identifies a group even if ids are null or duplicated.
    """
    joined = lookup_join(
        nodes, connected_components(edges), ["node"], "left", unshuffled=True
    )
    min_ids = aggregate_by(
        joined.filter("component IS NOT NULL"), ["component"], least="min(id)"
    )
    components = joined.withColumn("component", coalesce("component", "node"))
    labelled = lookup_join(components, min_ids, ["component"], "left")
    return labelled.withColumn("component_id", coalesce("least", "id")).drop("least")
