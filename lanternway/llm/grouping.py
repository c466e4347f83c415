"""Group matching pairs into connected components without materializing every pair in a group."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from lanternway.operators.components import connected_components
from lanternway.operators.joins import adaptive_skew_join

Edges = tuple[np.ndarray, np.ndarray]

MAX_BUFFERED_EDGES = 500_000


def compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> Edges:
    """Return a spanning forest that links each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def compact_edge_stream(edge_batches: Iterable[Edges], dtype: type) -> Edges:
    """Reduce a stream of edges to a spanning forest, using memory linear in the node count."""
    buffer = [(np.empty(0, dtype), np.empty(0, dtype))]
    n_new_edges = 0
    for edges in edge_batches:
        buffer.append(edges)
        n_new_edges += len(edges[0])
        if n_new_edges > MAX_BUFFERED_EDGES:
            buffer = [compute_spanning_edges(*map(np.concatenate, zip(*buffer)))]
            n_new_edges = 0
    return compute_spanning_edges(*map(np.concatenate, zip(*buffer)))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `id` in each node's connected component.

    `nodes` must have unique `(node, id)` rows, and `edges` has the columns `(a, b)`.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return adaptive_skew_join(with_roots, component_ids, ["root"]).drop("root")
