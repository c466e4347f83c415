"""Exact Hamming-distance search over 64-bit fingerprints with vantage-point trees.

Each node splits its points by their distance from a vantage point (Yianilos, 1993). By the triangle
inequality, a query can skip any subtree whose region lies beyond the search distance.

Over all 64 bits this prunes poorly: a search radius of 4 bits crosses two in three boundaries.
However, the bits can be split into a few spans so that every match differs by at most one bit in
some span. One tree is built per span, using distances within that span, so a query crosses only one
in three boundaries.

The top of each tree is built from a sample and assigns every fingerprint to a home shard. A
fingerprint is also sent as a query to other shards within its search radius. Each shard builds the
rest of the tree from its own points and streams the queries through it. The sample affects only
shard balance, never the results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanternway.llm.batches import to_list_array, collect_sample
from lanternway.llm.grouping import Edges, compact_edge_stream

LEAF_SIZE = 64
VANTAGE_POINT_TRIALS = 4
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 16_384
QUERY_BATCH_SIZE = 65_536
COMPARISON_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class BitSpan:
    """A 64-bit mask (`bits`) and the maximum Hamming distance (`most`) of a match within it."""

    bits: np.uint64
    most: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & self.bits)


ALL_BITS = BitSpan(np.uint64(2**64 - 1), 64)


def build_covering_spans(distance: int) -> list[BitSpan]:
    """Build disjoint spans so that any pair within `distance` bits meets some span's limit."""
    limits = [min(1, distance - used_bits) for used_bits in range(0, distance + 1, 2)]
    boundaries = (math.ceil(64 * i / len(limits)) for i in range(len(limits) + 1))
    masks = (np.uint64(2**stop - 2**start) for start, stop in pairwise(boundaries))
    return list(map(BitSpan, masks, limits))


@dataclass(frozen=True)
class _Split:
    """An internal tree node. Points within `radius` of `vantage`, measured on `span`, go inside.

    Each child is another split or a leaf index.
    """

    span: BitSpan
    vantage: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantagePointTree:
    """A vantage-point tree over distinct unsigned 64-bit points, with batched queries.

    A search returns at least the matches within the limit of `span`. Points that are identical
    within the span are split on all 64 bits to keep leaves small.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int = LEAF_SIZE, span: BitSpan = ALL_BITS
    ):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.sort(points), leaf_size, span)

    def _grow(self, points: np.ndarray, leaf_size: int, span: BitSpan) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        if not span.distances(points[0], points).any():
            span = ALL_BITS
        candidates = points[:: -(-len(points) // VANTAGE_POINT_TRIALS)]
        distances = span.distances(candidates[:, None], points)
        best_index = distances.var(axis=1).argmax()
        cumulative_counts = np.cumsum(np.bincount(distances[best_index]))
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        is_inside = distances[best_index] <= radius
        children = [
            self._grow(points[mask], leaf_size, span)
            for mask in (is_inside, ~is_inside)
        ]
        return _Split(span, candidates[best_index], radius, *children)

    def reach(
        self, queries: np.ndarray, distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each reachable leaf's index with the indices of queries that may match in it."""
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            distances = node.span.distances(queries[indices], node.vantage)
            margin = min(distance, node.span.most)
            stack.append(
                (node.inside, indices.compress(distances <= node.radius + margin))
            )
            stack.append(
                (node.outside, indices.compress(distances > node.radius - margin))
            )

    def matches(self, queries: np.ndarray, distance: int) -> Iterator[Edges]:
        """Yield (query, point) pairs whose full 64-bit Hamming distance is at most `distance`."""
        for leaf, indices in self.reach(queries, distance):
            points = self.leaves[leaf]
            for start in range(0, len(indices), COMPARISON_BATCH_SIZE):
                query_batch = queries[indices[start : start + COMPARISON_BATCH_SIZE]]
                hits = np.flatnonzero(
                    np.bitwise_count(points[:, None] ^ query_batch) <= distance
                )
                if len(hits):
                    yield query_batch[hits % len(query_batch)], points[
                        hits // len(query_batch)
                    ]


def find_hamming_edges(
    nodes_df: DataFrame, distance: int, num_shards: int | None = None
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `distance` bits.

    `nodes_df` holds distinct fingerprints in the long column `node` and is read three times. More
    shards mean more cross-shard queries, so by default both the number and size of shards scale
    with the square root of the row count.
    """
    node_count = nodes_df.count()
    num_shards = min(num_shards or math.isqrt(node_count) // 16 + 1, MAX_SHARDS)
    sample = collect_sample(
        nodes_df.select("node"), "node", num_shards * SAMPLE_PER_SHARD, node_count
    )
    spans = build_covering_spans(distance)
    leaf_size = SAMPLE_PER_SHARD * 3 // 2
    routers = [
        VantagePointTree(_to_uint64(sample["node"]), leaf_size, span) for span in spans
    ]
    routed_df = nodes_df.select("node").mapInArrow(
        partial(_route_to_shards, routers, distance),
        "tree INT, shard INT, visiting BOOLEAN, points ARRAY<BIGINT>",
    )
    sharded_df = routed_df.repartitionById(
        max(len(router.leaves) for router in routers), "shard"
    )
    return sharded_df.sortWithinPartitions("tree", "shard", "visiting").mapInArrow(
        partial(_search_shards, spans, distance), "a BIGINT, b BIGINT"
    )


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _route_to_shards(
    routers: list[VantagePointTree], distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tree, batch fingerprints by their home shard and by the other shards they query."""
    for points in _coalesce_arrays(_to_uint64(batch["node"]) for batch in batches):
        home_shards = np.empty(len(points), np.int64)
        for tree_id, router in enumerate(routers):
            for shard_id, indices in router.reach(points, 0):
                home_shards[indices] = shard_id
                yield _build_shard_batch(tree_id, shard_id, False, points[indices])
            for shard_id, indices in router.reach(points, distance):
                # Matches are symmetric, so only one shard of each pair needs to query the other.
                should_send = (home_shards[indices] != shard_id) & (
                    (home_shards[indices] < shard_id)
                    == ((home_shards[indices] + shard_id) % 2 == 0)
                )
                if should_send.any():
                    yield _build_shard_batch(
                        tree_id, shard_id, True, points[indices[should_send]]
                    )


def _build_shard_batch(
    tree_id: int, shard_id: int, is_query: bool, points: np.ndarray
) -> pa.RecordBatch:
    routing_columns = {
        "tree": np.int32([tree_id]),
        "shard": np.int32([shard_id]),
        "visiting": [is_query],
    }
    return pa.record_batch(
        routing_columns
        | {"points": to_list_array(points.view(np.int64), [len(points)])}
    )


def _search_shards(
    spans: list[BitSpan], distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (
            (tree_id.as_py(), shard_id.as_py()),
            is_query.as_py(),
            _to_uint64(points.values),
        )
        for batch in batches
        for tree_id, shard_id, is_query, points in zip(*batch.columns)
    )
    for (tree_id, _), shard_records in groupby(records, itemgetter(0)):
        a, b = compact_edge_stream(
            _find_shard_matches(shard_records, spans[tree_id], distance), np.uint64
        )
        yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _find_shard_matches(
    records: Iterable[tuple], span: BitSpan, distance: int
) -> Iterator[Edges]:
    """Match a shard's own points, which must come first, with each other and incoming queries."""
    tree = VantagePointTree(np.empty(0, np.uint64))
    for is_query, group in groupby(records, itemgetter(1)):
        point_arrays = map(itemgetter(2), group)
        if not is_query:
            point_arrays = list(point_arrays)
            tree = VantagePointTree(np.concatenate(point_arrays), span=span)
        for queries in _coalesce_arrays(point_arrays):
            yield from tree.matches(queries, distance)


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about `QUERY_BATCH_SIZE` values."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= QUERY_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
