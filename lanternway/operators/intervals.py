"""Distributed sweep-line algorithm for connecting overlapping intervals."""

from pyspark.sql import DataFrame

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.reuse import materialize

# Running aggregates of the sweep, as name: (aggregate function, expression, sort direction).
_RUNNING_AGGREGATES = {
    "reach": ("max", "high", "ASC"),
    "longest": ("max", "IF(is_hub, struct(high, node), NULL)", "ASC"),
    "next": ("min", "IF(is_hub, struct(low, high, node), NULL)", "DESC"),
}
_PAIRWISE_FUNCTIONS = {"max": "greatest", "min": "least"}
_SORT_COLUMNS = ("low", "high", "node", "is_hub")


def find_interval_edges(intervals_df: DataFrame) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all overlaps involving a hub.

    Each interval has a `track`, inclusive bounds `low` and `high`, and a `node`. Two intervals on
    the same track are connected if they overlap and either `is_hub`. Each interval emits at most
    two edges: to the preceding hub with the greatest `high`, and to the next hub. Consecutive hubs
    are connected whenever any earlier interval reaches the second, since it then overlaps both.
    All columns must be non-null.
    """
    previous_hub_sql = "IF(longest.high >= low, longest.node, NULL)"
    next_hub_sql = (
        "IF(IF(is_hub, greatest(reach, high), high) >= next.low, next.node, NULL)"
    )
    edges_df = _with_running_aggregates(intervals_df).selectExpr(
        "node AS a", f"explode(array({previous_hub_sql}, {next_hub_sql})) AS b"
    )
    return (
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _with_running_aggregates(intervals_df: DataFrame) -> DataFrame:
    """Add the running aggregates for each interval's track, excluding the interval itself.

    Intervals are range-partitioned so that a large track spans many partitions, and checkpointed to
    keep partition IDs stable. Each partition combines its local running aggregates with those of
    the partitions before it in the sweep direction.
    """

    def build_window_sql(
        agg_func: str,
        expr: str,
        partition_by: str,
        order_by: tuple[str, ...],
        direction: str,
    ) -> str:
        order_sql = ", ".join(f"{column} {direction}" for column in order_by)
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{agg_func}({expr}) OVER (PARTITION BY {partition_by} ORDER BY {order_sql} {window_frame})"

    partitioned_df = (
        intervals_df.select("track", *_SORT_COLUMNS)
        .distinct()
        .repartitionByRange("track", *_SORT_COLUMNS)
    )
    checkpointed_df = materialize(
        with_sql_columns(
            partitioned_df, slice="struct(track, spark_partition_id() AS no)"
        )
    )

    partition_aggs = {}
    prefix_aggs = {}
    running_aggs = {}
    for name, (agg_func, expr, direction) in _RUNNING_AGGREGATES.items():
        partition_aggs[name] = f"{agg_func}({expr})"
        prefix_aggs[name] = build_window_sql(
            agg_func, name, "slice.track", ("slice.no",), direction
        )
        running_aggs[name] = (
            f"{_PAIRWISE_FUNCTIONS[agg_func]}({name}, {build_window_sql(agg_func, expr, 'slice', _SORT_COLUMNS, direction)})"
        )
    prefix_df = with_sql_columns(
        checkpointed_df.groupBy("slice").agg(*to_named_columns(**partition_aggs)),
        **prefix_aggs,
    )
    return with_sql_columns(
        checkpointed_df.join(prefix_df.hint("merge"), "slice"), **running_aggs
    )
