"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Based on Anh and Moffat (2006). Each dimension has a posting list, split into segments by quantised
value. A query adds whole segments to its accumulators in descending order of impact. It terminates
early once score bounds rule out all but a few candidates, which are then rescored exactly.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard for one block. Neither side is broadcast, since both grow with the data.
"""

from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform

from lanternway.functions.sql import with_sql_columns
from lanternway.llm.batches import to_padded_matrix, is_finite_vector, bucket_by_length
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.ranking import top_n_per_group
from lanternway.operators.reuse import materialize

IMPACT_LEVELS = 64
# Check for early termination after reading these fractions of all postings.
PRUNING_CHECKPOINTS = (0.5, 0.62, 0.74, 0.86, 1.0)
# Terminate once the remaining top-k candidates are at most this fraction of a shard.
RESCORE_FRACTION = 1 / 16
INT64_MAX = 2**63 - 1


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    skip_own_id: bool = True,
    shard_size: int = 16_384,
    block_size: int = 4_096,
) -> DataFrame:
    """Return the top `k` vectors for each query, or all of them if there are fewer than `k`.

    The output columns are `query_id`, `rank`, `id_col` and `score`. Each value x is quantised to
    floor(scale * x), and the score is the integer inner product. Values and scores saturate at
    64 bits. Ids must be integers, and ties go to the lower id.

    In both inputs, rows are dropped if the id or vector is null, or if the vector contains a null
    or non-finite value. Short and empty vectors are treated as zero-padded. A very long vector is
    not truncated and does not widen the others. Rows are deduplicated by id, keeping the maximum
    vector. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        _quantise_vectors(df, id_col, vector_col, scale) for df in (queries, vectors)
    )
    n_queries = queries.count()
    n_vectors = vectors.count()
    n_shards = n_vectors // shard_size + 1
    n_partitions = get_shuffle_partitions(vectors)
    n_blocks = (
        max(
            n_queries // block_size,
            min(n_queries // 32, (n_partitions - 1) // n_shards),
        )
        + 1
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, skip_own_id)

    def replicate_to_tasks(df: DataFrame, first_task: str, step: int, n_replicas: int):
        task_ids = f"explode(sequence({first_task}, {first_task} + {step * (n_replicas - 1)}, {step}))"
        # Assign tasks round-robin. Hashing so few task ids would leave many partitions empty.
        assigned = with_sql_columns(
            with_sql_columns(df, task=task_ids), slot=f"int(task % {n_partitions})"
        )
        return assigned.repartitionById(n_partitions, "slot").groupBy("slot", "task")

    by_block = replicate_to_tasks(
        queries, f"pmod(xxhash64(id), {n_blocks})", n_blocks, n_shards
    )
    by_shard = replicate_to_tasks(
        vectors, f"pmod(xxhash64(id), {n_shards}) * {n_blocks}", 1, n_blocks
    )
    candidates = by_block.cogroup(by_shard).applyInArrow(
        search, "query_id LONG, id LONG, score LONG"
    )
    top_k = top_n_per_group(candidates, ["query_id"], "score DESC, id", k, "rank")
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


def _quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    df = df.filter(is_finite_vector("vector") & col("id").isNotNull())
    quantised = transform(
        F.max("vector"), lambda value: floor(value.cast("double") * scale)
    )
    return materialize(df.groupBy("id").agg(quantised.alias("vector")))


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top `k` vectors from each length bucket of the shard.

    Each pair of buckets is truncated to the smaller width, since all products beyond it are zero.
    """

    def extract_bucket(
        table: pa.Table, row_indices: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bucket = table.take(row_indices)
        return bucket["id"].to_numpy(), to_padded_matrix(
            pc.list_slice(bucket["vector"], 0, width), width
        )

    results = [np.empty((3, 0), np.int64)]
    bucket_pairs = product(
        bucket_by_length(query_block["vector"]), bucket_by_length(shard["vector"])
    )
    for (query_rows, query_width), (vector_rows, vector_width) in bucket_pairs:
        width = min(query_width, vector_width)
        index = ImpactIndex(*extract_bucket(shard, vector_rows, width))
        for query_id, query in zip(*extract_bucket(query_block, query_rows, width)):
            ids, scores = index.search(query, k, query_id if skip_own_id else None)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


class PostingLists:
    """Posting list segments for every dimension, with each segment's size, minimum and maximum."""

    def __init__(self, vectors: np.ndarray):
        self.segments: list[np.ndarray] = []
        segment_stats = []
        for dimension, values in enumerate(vectors.T.astype(float, order="C")):
            step = max(1.0, np.ptp(values) / (IMPACT_LEVELS - 1))
            levels = ((values - values.min()) / step).astype(np.uint8)
            postings = np.argsort(levels, kind="stable")
            starts = np.flatnonzero(np.diff(levels[postings].astype(int), prepend=-1))
            self.segments += np.split(postings, starts[1:])
            min_max = (
                ufunc.reduceat(values[postings], starts)
                for ufunc in (np.minimum, np.maximum)
            )
            sizes = np.diff(starts, append=len(values))
            segment_stats.append((np.full(len(starts), dimension), sizes, *min_max))
        self.dimension, self.sizes, self.low, self.high = map(
            np.concatenate, zip(*segment_stats)
        )
        self.starts = np.flatnonzero(np.diff(self.dimension, prepend=-1))


class ImpactIndex:
    """An index of integer vectors that builds its posting lists lazily, when pruning needs them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._magnitude = np.abs(vectors, dtype=float).max(axis=0)

    @cached_property
    def _lists(self) -> PostingLists:
        return PostingLists(self._vectors)

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top `k` vectors, in descending score order."""
        candidates = self.possible_members(query, k + (skip_id is not None))
        candidates = candidates[self._ids[candidates] != skip_id]
        ids = self._ids[candidates]
        scores = self._exact(candidates, query)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the positions of the vectors that score bounds cannot exclude from the top `k`."""
        n_vectors = len(self._ids)
        if n_vectors <= k:
            return np.arange(n_vectors)
        posting_lists = self._lists
        weight = query[posting_lists.dimension]
        impact_at_low = weight * posting_lists.low
        impact_at_high = weight * posting_lists.high
        max_impact = np.maximum(impact_at_low, impact_at_high)
        order = np.argsort(-np.maximum(np.abs(impact_at_low), np.abs(impact_at_high)))
        progress = np.cumsum(posting_lists.sizes[order]) / posting_lists.sizes.sum()
        tolerance = 1e-9 * np.abs(query * self._magnitude).sum()

        bounds = np.zeros(n_vectors)
        unread_impact = max_impact.clip(min=0)
        for segments in np.split(
            order, np.searchsorted(progress, PRUNING_CHECKPOINTS[:-1])
        ):
            if not len(segments):
                continue
            postings = np.concatenate(
                [posting_lists.segments[i] for i in segments.tolist()]
            )
            bounds += np.bincount(
                postings,
                max_impact[segments].repeat(posting_lists.sizes[segments]),
                n_vectors,
            )
            unread_impact[segments] = 0
            remaining_bound = (
                np.maximum.reduceat(unread_impact, posting_lists.starts).sum()
                + tolerance
            )
            top_by_bound = np.argpartition(-bounds, min(4 * k, n_vectors - 1))[: 4 * k]
            threshold = np.sort(self._exact(top_by_bound, query))[-k]
            candidates = np.flatnonzero(
                np.maximum(bounds + remaining_bound, -INT64_MAX) >= threshold
            )
            if len(candidates) <= max(k, RESCORE_FRACTION * n_vectors):
                break
        return candidates

    def _exact(self, positions: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self._vectors[positions]
        if np.abs(query * self._magnitude).sum() < INT64_MAX / 2:
            return vectors @ query
        unclipped_scores = vectors.astype(object) @ query.astype(object)
        return unclipped_scores.clip(-INT64_MAX, INT64_MAX).astype(np.int64)
