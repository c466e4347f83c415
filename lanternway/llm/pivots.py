"""Find near-duplicate embeddings with a pivot-permutation index (Chávez et al., 2008; Amato, 2008).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the
posting lists of the first few. Two vectors that share a posting list and enough pivots form a
candidate pair, which is verified by computing its cosine similarity in double precision.

Embeddings often share a dominant direction, which would make the same few pivots nearest to every
vector. Vectors are therefore centred on the sample mean before pivots are ranked. Centring lowers
the similarity of linked pairs, so synthetic pairs built from the sample calibrate how many posting
lists each vector needs.

Pairs are never shuffled: posting lists are split into tiles of bounded size, and each tile emits
only link counts and spanning edges. Identical vectors are deduplicated before indexing. A pivot's
core is the set of vectors within half the threshold angle of it. These all link by the triangle
inequality, so a large cluster of near-duplicates is counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exists

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.llm.batches import (
    to_padded_matrix,
    collect_sample,
    is_finite_vector,
    bucket_by_length,
    matrix_to_list_array,
    slice_batches,
)
from lanternway.llm.grouping import compute_spanning_edges, with_component_ids
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.reuse import materialize

SIGNATURE_BATCH_SIZE = 256
NO_CORE = -1
TRIAL_LINKS = 1_024
# Folding vectors to this many dimensions changes a cosine similarity of 0.9 by about 0.01.
MIN_FOLDED_DIM = 256


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. Recall increases with `posted` and decreases with `min_shared`.

    The number of sampled pivots is `pivots_per_root` times the square root of the vector count,
    capped at `max_pivots`. A task compares two blocks of about `block_size` vectors at a time. If
    recall on synthetic pairs at the threshold is below `recall`, `posted` and `min_shared` are
    relaxed.
    """

    signature: int = 24
    posted: int = 8
    min_shared: int = 5
    pivots_per_root: float = 4.0
    max_pivots: int = 16_384
    block_size: int = 1_024
    recall: float = 0.97


# A single pivot compares all pairs, tile by tile. No link is missed, but the cost is quadratic.
EXACT_INDEX = PivotIndexConfig(max_pivots=1)


class Pivots:
    """Reference points drawn from a sample of unit vectors, and the centroid used to centre them.

    Near-duplicates are removed from the sample. Otherwise a large cluster would bias the centroid
    and contribute many pivots, leaving its members with no pivots in common.
    """

    def __init__(self, sample: np.ndarray, threshold: float):
        deduplicated = sample[_dissimilar_mask(sample, threshold)]
        # Shrink towards the origin so the centroid of a tiny sample doesn't coincide with a sample point.
        self.centre = deduplicated.sum(axis=0) / (len(deduplicated) + 4)
        directions = _normalize_rows(deduplicated - self.centre)
        is_dissimilar = _dissimilar_mask(
            directions, math.cos(min(2 * math.acos(threshold), math.pi / 3))
        )
        self.units = deduplicated[is_dissimilar]
        self._directions = directions[is_dissimilar]

    def nearest(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's `count` nearest pivots, nearest first."""
        similarity = (unit_vectors - self.centre) @ self._directions.T
        count = min(count, len(self.units))
        top_k = np.argpartition(-similarity, count - 1)[:, :count]
        order = np.argsort(-np.take_along_axis(similarity, top_k, axis=1))
        return np.take_along_axis(top_k, order, axis=1).astype(np.int32)

    def suited(
        self, index: PivotIndexConfig, trial_vectors: np.ndarray, threshold: float
    ) -> PivotIndexConfig:
        """Relax the index settings to reach the target recall on synthetic pairs.

        Each trial unit vector is paired with a copy rotated about the centroid until their
        similarity is at the threshold.
        """
        if len(trial_vectors) < 2 or trial_vectors.shape[1] < 3:
            return index
        centred = trial_vectors - self.centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        noise = np.random.default_rng(0).normal(size=centred.shape) * centred.std(
            axis=0
        ).clip(1e-9)
        orthogonal = _normalize_rows(
            noise - (noise * centred).sum(axis=1, keepdims=True) * centred / norms**2
        )
        cos_angle = (1 - (1 - threshold) / norms**2).clip(0, 1)
        rotated = (
            self.centre
            + cos_angle * centred
            + np.sqrt(1 - cos_angle**2) * norms * orthogonal
        )
        trial_pivots, rotated_pivots = (
            self.nearest(side, index.signature) for side in (trial_vectors, rotated)
        )
        matches = trial_pivots[:, :, None] == rotated_pivots[:, None, :]

        max_miss_rate = (1 - index.recall) / 2
        n_shared = int(np.quantile(matches.sum(axis=(1, 2)), max_miss_rate))
        for n_postings in range(index.posted, max(index.posted, index.signature) + 1):
            if (
                matches[:, :n_postings, :n_postings].any(axis=(1, 2)).mean()
                >= 1 - max_miss_rate
            ):
                break
        return replace(
            index, posted=n_postings, min_shared=max(1, min(index.min_shared, n_shared))
        )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold` and find connected components.

    Returns one row per input row: the id, `n_links` (number of directly linked rows),
    `component_id` (the component's lowest id) and `kept` (whether the row has that id). There are
    no false positives; a link near the threshold may rarely be missed unless `index` is
    `EXACT_INDEX`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Short vectors are treated as zero-padded. A very long vector does not increase the padding of
    the others: it is folded to fewer dimensions for pivot lookup and verified at full length.
    Duplicate rows link to each other and get the same result; a row with a null id can link but is
    never kept. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors_df = embeddings.select(
        col(id_col).alias("id"), col(vector_col).alias("vector")
    )
    is_valid = is_finite_vector("vector") & exists("vector", lambda value: value != 0)
    keyed_df = with_sql_columns(
        vectors_df.filter(is_valid), node="unhex(md5(string(vector)))"
    )
    distinct_df = materialize(
        keyed_df.groupBy("node").agg(
            *to_named_columns(id="min(id)", copies="count(*)", vector="first(vector)")
        )
    )
    max_width_sql = f"greatest(ceil(2 * avg(size(vector))), {MIN_FOLDED_DIM})"
    n_vectors, width = collect_aggregates(
        distinct_df, "count(*)", f"least(ifnull(max(size(vector)), 1), {max_width_sql})"
    )
    n_pivots = min(
        index.max_pivots, math.ceil(index.pivots_per_root * math.sqrt(n_vectors))
    )
    sample = collect_sample(
        distinct_df.select("node", "vector"), "node", n_pivots + TRIAL_LINKS, n_vectors
    )
    unit_vectors = _to_unit_vectors(sample["vector"], width)
    pivots = Pivots(unit_vectors[:n_pivots], threshold)
    index = pivots.suited(index, unit_vectors[n_pivots:], threshold)
    signatures_df = materialize(
        _with_pivot_signatures(distinct_df.drop("id"), pivots, threshold, index)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold, index)

    tile_keys = ("pivot", "row_block", "column_block")
    tiles = (
        _tiles(signatures_df, index)
        .repartition(get_shuffle_partitions(signatures_df), *tile_keys)
        .groupBy(*tile_keys)
    )
    tile_links_df = tiles.applyInArrow(
        compare_tile, "node BINARY, n_links BIGINT, joins BINARY"
    )
    links_df = materialize(
        tile_links_df.unionByName(_compute_core_links(signatures_df))
    )

    edges_df = links_df.selectExpr("node AS a", "joins AS b")
    counts_df = links_df.groupBy("node").agg(*to_named_columns(n_links="sum(n_links)"))
    components_df = with_component_ids(
        distinct_df.drop("vector").join(counts_df, "node", "left"), edges_df
    )
    clustered_df = adaptive_skew_join(
        keyed_df.drop("vector"), components_df.drop("id"), ["node"]
    ).selectExpr("id", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id")
    invalid_df = vectors_df.filter(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    result_df = with_sql_columns(
        clustered_df.unionByName(invalid_df), kept="coalesce(id = component_id, false)"
    )
    return result_df.withColumnRenamed("id", id_col)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Cast to doubles and scale each row by a power of two so squares don't overflow or underflow."""
    matrix = to_padded_matrix(vectors, width).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return unit vectors of the given width. Longer vectors are folded, so their angles are approximate."""
    fits = _fits_width(vectors, width)
    matrix = np.empty((len(vectors), width))
    matrix[fits] = _rescale_vectors(vectors.filter(fits), width)
    for row in np.flatnonzero(~fits):
        matrix[row] = _fold_dimensions(
            _rescale_vectors(vectors.slice(row, 1), len(vectors[row]))[0], width
        )
    return _normalize_rows(matrix)


def _fits_width(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy() <= width


def _fold_dimensions(values: np.ndarray, width: int) -> np.ndarray:
    """Add values beyond `width` into the leading dimensions, with random signs shared by all vectors."""
    indices = np.arange(len(values))
    is_flipped = (np.random.default_rng(0).random(len(values)) < 0.5) & (
        indices >= width
    )
    folded = np.bincount(indices % width, np.where(is_flipped, -values, values))
    return folded / np.abs(folded).max() if folded.any() else np.ones(width)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dissimilar_mask(unit_vectors: np.ndarray, limit: float) -> np.ndarray:
    """Return a mask of the vectors whose cosine similarity to every earlier one is below `limit`."""
    mask = np.ones(len(unit_vectors), bool)
    for start in range(0, len(unit_vectors), SIGNATURE_BATCH_SIZE):
        stop = start + SIGNATURE_BATCH_SIZE
        is_similar = unit_vectors[start:stop] @ unit_vectors[:stop].T >= limit
        mask[start:stop] = ~np.tril(is_similar, start - 1).any(axis=1)
    return mask


def _with_pivot_signatures(
    distinct_df: DataFrame, pivots: Pivots, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Add each vector's ordered `nearest` pivots and the `core` it belongs to, if any."""
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    @arrow_udf("nearest ARRAY<INT>, core INT")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in slice_batches(batches, SIGNATURE_BATCH_SIZE):
            unit_vectors = _to_unit_vectors(vectors, len(pivots.centre))
            nearest = pivots.nearest(unit_vectors, index.signature)
            cosines = (unit_vectors * pivots.units[nearest[:, 0]]).sum(axis=1)
            in_core = (cosines >= core_threshold) & _fits_width(
                vectors, len(pivots.centre)
            )
            core = np.where(in_core, nearest[:, 0], NO_CORE)
            yield pa.StructArray.from_arrays(
                [matrix_to_list_array(nearest), core], ["nearest", "core"]
            )

    return distinct_df.withColumn("signature", compute_signatures("vector")).select(
        *distinct_df.columns, "signature.*"
    )


def _compute_core_links(signed: DataFrame) -> DataFrame:
    """Count the links within each core, whose members all link to each other.

    There is at most one core per pivot, so the core table is small enough to broadcast.
    """
    members_df = signed.filter(f"core <> {NO_CORE}")
    cores_df = members_df.groupBy("core").agg(
        *to_named_columns(size="sum(copies)", joins="min(node)")
    )
    joined_df = members_df.join(broadcast(cores_df), "core")
    return joined_df.selectExpr("node", "size - copies AS n_links", "joins")


def _tiles(signed: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Build posting lists, split them into blocks, and replicate each block to its tiles.

    If a list's largest core exceeds a quarter of `block_size`, it is assigned the last blocks,
    which are not compared with each other.
    """
    postings_df = signed.selectExpr(
        "*", f"explode(slice(nearest, 1, {index.posted})) AS pivot"
    )
    large_core_size = (
        f"IF(core <> {NO_CORE} AND count > {index.block_size // 4}, count, 0)"
    )
    block_counts_df = (
        postings_df.groupBy("pivot", "core")
        .count()
        .groupBy("pivot")
        .agg(
            *to_named_columns(
                crowd=f"IF(max({large_core_size}) > 0, max_by(core, struct({large_core_size}, core)), NULL)",
                crowd_blocks=f"ceil(max({large_core_size}) / {index.block_size})",
                blocks=f"ceil((sum(count) - max({large_core_size})) / {index.block_size})",
            )
        )
    )
    block_hash = "xxhash64(node, pivot)"
    blocked_df = with_sql_columns(
        postings_df.join(broadcast(block_counts_df), "pivot").filter("blocks > 0"),
        block=f"IF(core <=> crowd, blocks + pmod({block_hash}, crowd_blocks), pmod({block_hash}, blocks))",
    )
    paired_blocks = "explode(sequence(0, blocks - 1 + IF(block < blocks, crowd_blocks, 0))) AS other"
    return blocked_df.selectExpr("*", paired_blocks).selectExpr(
        *signed.columns,
        "pivot",
        "least(block, other) AS row_block",
        "greatest(block, other) AS column_block",
        "block <= other AS is_row",
        "block >= other AS is_column",
    )


def _compute_tile_links(
    tile: pa.Table, threshold: float, index: PivotIndexConfig
) -> pa.Table:
    """Return the number of linked rows and a spanning edge for each linked vector in a tile."""
    rows, columns = (np.flatnonzero(tile[side]) for side in ("is_row", "is_column"))
    nearest = to_padded_matrix(tile["nearest"], len(tile["nearest"][0]))
    posted_pivots = nearest[:, : index.posted]
    core = tile["core"].to_numpy()
    is_lower_pivot = posted_pivots < tile["pivot"][0].as_py()
    min_shared = min(index.min_shared, nearest.shape[1])
    # A pair that shares several posting lists is only compared in the list of the lowest pivot.
    candidates = (
        (_count_shared_pivots(nearest, True, rows, columns) >= min_shared)
        & (_count_shared_pivots(posted_pivots, is_lower_pivot, rows, columns) == 0)
        & ((core[rows, None] != core[columns]) | (core[columns] == NO_CORE))
    )
    if tile["row_block"][0] == tile["column_block"][0]:
        candidates = np.triu(candidates, 1)

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    rows, columns = rows[row_mask], columns[column_mask]
    side_vectors = (tile["vector"].take(side) for side in (rows, columns))
    row_indices, column_indices = _verify_candidates(
        *side_vectors, candidates[row_mask][:, column_mask], threshold
    )
    src = rows[row_indices]
    dst = columns[column_indices]

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(tile)).astype(
        np.int64
    )
    parents = np.arange(len(tile))
    children, roots = compute_spanning_edges(src, dst)
    parents[children] = roots
    links = {
        "node": tile["node"],
        "n_links": n_links,
        "joins": tile["node"].take(parents),
    }
    return pa.table(links).filter(n_links > 0)


def _verify_candidates(
    rows: pa.ChunkedArray,
    columns: pa.ChunkedArray,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the row and column indices of the candidate pairs that meet the threshold.

    Vectors are bucketed by length and compared one pair of buckets at a time.
    """

    def iter_length_buckets(
        vectors: pa.ChunkedArray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (indices, _rescale_vectors(vectors.take(indices), width))
            for indices, width in bucket_by_length(vectors)
        )

    verified = [np.empty((2, 0), np.intp)]
    for (row_indices, left), (column_indices, right) in product(
        iter_length_buckets(rows), iter_length_buckets(columns)
    ):
        i, j = np.nonzero(candidates[row_indices][:, column_indices])
        squared_norm_products = (left * left).sum(axis=1)[i] * (right * right).sum(
            axis=1
        )[j]
        width = min(left.shape[1], right.shape[1])
        left, right = left[:, :width], right[:, :width]
        is_sparse = len(i) * width <= len(left) * len(right)
        dot_products = (
            (left[i] * right[j]).sum(axis=1) if is_sparse else (left @ right.T)[i, j]
        )
        is_similar = dot_products / np.sqrt(squared_norm_products) >= threshold
        verified.append([row_indices[i[is_similar]], column_indices[j[is_similar]]])
    return np.hstack(verified)


def _count_shared_pivots(
    nearest: np.ndarray,
    pivot_mask: np.ndarray | bool,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Count the pivots in `pivot_mask` that each row shares with each column by summing posting lists."""
    unique_pivots, local_ids = np.unique(nearest, return_inverse=True)
    posting_lists = np.zeros((len(unique_pivots), len(columns)), np.uint8)
    indicators = np.broadcast_to(pivot_mask, nearest.shape)[columns]
    posting_lists[local_ids[columns], np.arange(len(columns))[:, None]] = indicators
    return sum(posting_lists[pivots] for pivots in local_ids[rows].T)
