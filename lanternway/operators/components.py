"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame

from lanternway.functions.sql import to_named_columns
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.reuse import materialize, with_reusable_shuffle


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label every node in the edges `(a, b)` with the minimum node of its component.

    Nodes may be of any orderable type. Returns `(node, root)` for all non-root nodes. Roots and
    isolated nodes are omitted, as they are their own label.
    """
    edges_df = materialize(_canonicalize_edges(input_edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(with_reusable_shuffle(_large_star(edges_df)))
        )
    return edges_df.selectExpr("a AS node", "b AS root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a > b`, and deduplicate."""
    return (
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add the minimum out-neighbour of each edge's `endpoint` as `lowest`, or null if none."""
    min_neighbours_df = (
        edges_df.groupBy("a")
        .agg(*to_named_columns(lowest="min(b)"))
        .withColumnRenamed("a", endpoint)
    )
    return adaptive_skew_join(edges_df, min_neighbours_df, [endpoint], "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, "b").selectExpr(
        "a", "coalesce(lowest, b) AS b"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = _with_min_neighbour(edges_df, "a")
    return with_min_df.selectExpr("IF(b = lowest, a, b) AS a", "lowest AS b").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, a, true, b, false) AS (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *to_named_columns(unsettled="any(points_down) AND count(*) > 1")
    )
    return nodes_df.filter("unsettled").isEmpty()
