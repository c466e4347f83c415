"""Pack document pieces into training sequences using vector best fit (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost. Attention does not cross
document boundaries, so its cost is the sum of the squared piece lengths. Pieces are placed longest
first, each into the tightest-fitting sequence that has enough capacity in all three dimensions.

Pieces are hash-partitioned into shards of bounded size. Each shard therefore has the same length
distribution as the corpus, and packing is nearly as efficient as a global pass. Only the lengths
are sent to the packing tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lanternway.functions.sql import with_sql_columns
from lanternway.operators.reuse import materialize

FIT_RULES = ("norm", "dot")
PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. Unset limits are derived from `tokens`."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits()) < 1:
            raise ValueError("every capacity must be at least 1")

    def limits(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])

    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits()[2]))


@dataclass(frozen=True)
class FitHeuristic:
    """Scores how tightly a piece fits, with capacities normalized to 1 and weighted by `weights`.

    The 'norm' rule uses the squared norm of the capacity left after placement; 'dot' uses the dot
    product of the remaining capacity and the piece's demand. Lower is better.
    """

    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if (
            self.rule not in FIT_RULES
            or len(self.weights) != 3
            or min(self.weights) < 0
        ):
            raise ValueError(
                f"a fit needs a rule of {FIT_RULES} and three weights, none negative"
            )

    def slack(
        self, remaining: np.ndarray, demand: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        float_demand = demand.astype(float)
        terms = (
            np.square(remaining - float_demand)
            if self.rule == "norm"
            else remaining * float_demand
        )
        return (terms * (self.weights / np.square(limits, dtype=float))).sum(axis=1)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    heuristic: FitHeuristic = FitHeuristic(),
    *,
    shard_size: int = 100_000,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Pieces in a sequence are contiguous from offset 0. Each task packs about `shard_size` pieces,
    and each shard may leave one sequence partially filled.

    Every input row is returned once. Duplicate rows are placed separately and distributed across
    shards like any other row. Pieces of equal length are placed in input order, and ties between
    sequences go to the one opened first. Rows whose length is null, non-positive or greater than
    `capacity.longest_piece()` get a null placement. Other columns pass through unchanged, except
    that columns named like the output columns are overwritten. Empty input produces empty output.
    """
    if shard_size < 1:
        raise ValueError("a shard must hold a piece")
    # The checkpoint keeps row numbers stable, so a retried task sees the same shard.
    numbered_df = materialize(
        pieces.select(
            struct("*").alias("given"),
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    valid_df = numbered_df.filter(
        col("length").between(1, capacity.longest_piece())
    ).drop("given")
    n_shards = max(1, math.ceil(valid_df.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row_no", "ascending")])
        local_ids, offsets = best_fit_decreasing(
            shard["length"].to_numpy(), capacity, heuristic
        )
        global_ids = local_ids * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row_no": shard["row_no"], "sequence_id": global_ids, "offset": offsets}
        )

    sharded_df = with_sql_columns(
        valid_df, shard=f"int(pmod(xxhash64(row_no), {n_shards}))"
    )
    by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    placements_df = by_shard.applyInArrow(
        pack_shard, "row_no BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    passthrough_cols = (
        name for name in pieces.columns if name.lower() not in PLACEMENT_COLUMNS
    )
    return numbered_df.join(placements_df.hint("merge"), "row_no", "left").select(
        *(col("given")[name].alias(name) for name in passthrough_cols),
        *PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed_df: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence: its `ids`, plus `documents` and `lengths` for attention masks.

    Unplaced pieces are dropped. The size of each group is bounded by the sequence capacity.
    """
    piece_struct = struct("offset", "length", "ids", col(id_col).alias("id"))
    by_sequence = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    ).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "parts.id AS documents",
        "parts.length AS lengths",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity, heuristic: FitHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset for each of `lengths`, which must be sorted descending.

    Equal lengths are placed as a batch. Adding a piece only makes the best-fitting sequence a
    tighter fit, so it is filled as far as possible before moving on to the next best.
    """
    limits = capacity.limits()
    remaining = np.tile(limits, (len(lengths), 1))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_opened = n_placed = 0
    for length, count in reversed(list(zip(*np.unique(lengths, return_counts=True)))):
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(remaining[:n_opened, 0] >= length)
        feasible = feasible[(remaining[feasible] >= demand).all(axis=1)]
        ranked = feasible[
            np.argsort(
                heuristic.slack(remaining[feasible], demand, limits), kind="stable"
            )
        ]
        candidates = np.concatenate([ranked, n_opened + np.arange(count)])[:count]

        allocations = (remaining[candidates] // demand).min(axis=1)
        starts = np.cumsum(allocations) - allocations
        allocations = np.clip(count - starts, 0, allocations)
        assigned = np.repeat(candidates, allocations)
        local_index = np.arange(count) - np.repeat(starts, allocations)
        sequence_ids[n_placed : n_placed + count] = assigned
        offsets[n_placed : n_placed + count] = (
            capacity.tokens - remaining[assigned, 0] + local_index * length
        )
        remaining[candidates] -= allocations[:, None] * demand
        n_opened = max(n_opened, assigned.max() + 1)
        n_placed = n_placed + count
    return sequence_ids, offsets
