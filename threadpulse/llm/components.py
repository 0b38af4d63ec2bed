"""Group duplicates into connected components without shuffling every pair in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.graphs import connected_components
from threadpulse.operators.partitioning import as_lookup


class StarForest:
    """Task-local union-find that stores one edge from each node to the smallest in its component.

    This preserves connectivity with fewer edges than nodes, regardless of how many were added.
    """

    def __init__(self) -> None:
        self.leaves = self.centres = np.empty(0, np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add an edge from each node in ``src`` to the corresponding node in ``dst``."""
        if not len(src):
            return
        endpoints = np.concatenate([src, self.leaves, dst, self.centres])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        edges = edges.reshape(2, -1)
        parent = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_leaf = nodes[parent] != nodes
        self.leaves, self.centres = nodes[is_leaf], nodes[parent[is_leaf]]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    connected_nodes = nodes.select("node", "first_id").join(
        connected_components(edges), "node"
    )
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    labeled_nodes = connected_nodes.join(as_lookup(min_ids), "component").select(
        "node", "least_id"
    )
    return (
        nodes.join(labeled_nodes, "node", "left")
        .withColumn("component_id", F.coalesce("least_id", "first_id"))
        .drop("least_id")
    )
