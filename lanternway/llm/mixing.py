"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Block j (zero-based) of a source with weight w is released in slot floor(j / w) and must be
scheduled before slot ceil((j + 1) / w). Each slot is assigned to the released block with the
earliest deadline. After any number of slots, every source is within less than one block of its
target share.

`build_schedule` assigns slots in parallel, and each document is joined to its block's slot.
Everything is DataFrame and SQL code; no Python runs on the executors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.llm.timetable import deadline_slot_sql, release_slot_sql, build_schedule
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.joins import lookup_join
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.reuse import materialize

WEIGHT_DIGITS = 14
# A mix more than this many times the size of its corpus indicates misconfigured weights.
MAX_GROWTH = 1_000
STOPPING_STRATEGIES = ("all_placed", "first_spent")
SCHEDULE_COLUMNS = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def create_weights_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a `(source, weight)` DataFrame. Weights are relative and need not sum to 1."""
    if not weights or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be given, finite and not negative")
    weight_structs = (
        struct(
            lit(source).cast("string").alias("source"),
            lit(float(weight)).alias("weight"),
        )
        for source, weight in weights.items()
    )
    return spark.range(1).select(inline(array(*weight_structs)))


def compute_target_weights(
    docs: DataFrame,
    shares: Mapping[str, float] | None = None,
    *,
    source_col: str = "source",
    exponent: float = 0.7,
) -> DataFrame:
    """Assign fixed `shares` to the listed sources and split the remainder among the others.

    Unlisted sources are weighted by document count raised to `exponent`: 1 preserves their
    proportions and 0 weights them equally. The share of a listed source with no documents is also
    redistributed to them.
    """
    shares = shares or {}
    if min(shares.values(), default=0) < 0 or math.fsum(shares.values()) > 1:
        raise ValueError("shares can't be negative, or add up to more than 1")
    fixed_share = lit(None).cast("double")
    for source, share in shares.items():
        fixed_share = when(col("source") == source, share).otherwise(fixed_share)
    counts_df = docs.groupBy(col(source_col).cast("string").alias("source")).count()
    raw_weight = when(fixed_share.isNull(), F.pow("count", exponent))
    counts_df = materialize(
        counts_df.withColumns({"stated": fixed_share, "claim": raw_weight})
    )
    scale = counts_df.selectExpr("(1 - coalesce(sum(stated), 0)) / sum(claim)").scalar()
    return counts_df.select(
        "source", coalesce("stated", col("claim") * scale).alias("weight")
    )


def build_pfair_schedule(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_size: int = 1,
    until: str | int = "all_placed",
    frame_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Shuffle each source's documents by `seed`, split them into blocks and assign each a slot.

    An exhausted source starts a new epoch, so every source keeps its share throughout the mix.
    `until` sets the stopping condition: 'all_placed' stops once every document has appeared at
    least once, 'first_spent' stops once any source is exhausted, and an integer stops after that
    many slots. `frame_size` is the number of slots computed together and does not affect the
    result.

    Returns one row per scheduled occurrence of a document, with the source's `target_weight`
    (accurate to `WEIGHT_DIGITS` digits of the total weight), its `epoch` and `block`, the block's
    `release`, `deadline` and `slot`, its contiguous `position` in the stream, and `in_mix`.
    Unscheduled rows are returned once, with `in_mix` set to false.

    A null source is treated as a regular source. Sources without a positive weight get no slots,
    weights for sources with no documents are ignored, and multiple weights for the same source are
    summed. Duplicate rows and rows with a null id each get their own position. Text and all other
    columns pass through unchanged, except that columns named like the output columns are
    overwritten. Empty input produces empty output.
    """
    if block_size < 1 or frame_size < 1:
        raise ValueError("a block needs a document, and a frame a slot")
    bucket_bits = (16 * get_shuffle_partitions(docs)).bit_length()
    hashed_df = docs.select(
        struct("*").alias("doc"),
        struct(col(source_col).cast("string").alias("name")).alias("source"),
        xxhash64(lit(seed), id_col).alias("lot"),
        col(id_col).alias("id"),
    )
    hashed_df = with_sql_columns(hashed_df, bucket=f"lot >> {64 - bucket_bits}")
    bucket_counts_df = materialize(hashed_df.groupBy("source", "bucket").count())
    shares_df = _compute_source_shares(bucket_counts_df, weights)
    n_sources, period = collect_aggregates(
        shares_df, "count(*)", "coalesce(sum(share), 1)"
    )
    n_slots = _count_mix_slots(shares_df, period, block_size, until)
    schedule_df = build_schedule(shares_df, n_sources, period, n_slots, frame_size)

    exploded_df = with_sql_columns(
        lookup_join(schedule_df, shares_df.select("source", "size"), ["source"]),
        seat=f"explode(sequence(0, {block_size - 1}))",
    )
    positions_df = exploded_df.selectExpr(
        "source",
        f"(block * {block_size} + seat) % size AS number",
        f"(block * {block_size} + seat) DIV size AS epoch",
        "block",
        "slot",
        f"slot * {block_size} + seat AS position",
    )
    scheduled_df = with_sql_columns(
        _with_source_row_numbers(hashed_df, bucket_counts_df, shares_df).join(
            positions_df, ["source", "number"], "left"
        ),
        target_weight=f"coalesce(share / {period}, 0)",
        release=f"IF(slot IS NULL, NULL, {release_slot_sql('block', period)})",
        deadline=f"IF(slot IS NULL, NULL, {deadline_slot_sql('block', period)})",
        in_mix="slot IS NOT NULL",
    )
    passthrough_cols = (
        name for name in docs.columns if name.lower() not in SCHEDULE_COLUMNS
    )
    return scheduled_df.select(
        *(col("doc")[name].alias(name) for name in passthrough_cols), *SCHEDULE_COLUMNS
    )


def summarize_mix(scheduled_df: DataFrame, *, source_col: str = "source") -> DataFrame:
    """Count documents included (`kept`) and excluded (`left_out`) and rows `in_mix` per source."""
    return scheduled_df.groupBy(source_col, "target_weight").agg(
        *to_named_columns(
            kept="count_if(epoch = 0)",
            left_out="count_if(NOT in_mix)",
            in_mix="count(slot)",
        )
    )


def _count_mix_slots(
    shares_df: DataFrame, period: int, block_size: int, until: str | int
) -> int:
    if until not in STOPPING_STRATEGIES:
        if not isinstance(until, int) or until < 0:
            raise ValueError(
                f"a mix ends after a number of slots or at one of {STOPPING_STRATEGIES}"
            )
        return until
    n_blocks_sql = f"((size + {block_size - 1}) DIV {block_size})"
    end_slot_sql = f"{'max' if until == 'all_placed' else 'min'}({deadline_slot_sql(f'{n_blocks_sql} - 1', period)})"
    n_slots, total_blocks = collect_aggregates(
        shares_df, f"coalesce({end_slot_sql}, 0)", f"coalesce(sum({n_blocks_sql}), 0)"
    )
    if n_slots > MAX_GROWTH * total_blocks:
        raise ValueError(
            f"these weights need {n_slots} slots for {total_blocks} blocks; say so in `until`"
        )
    return n_slots


def _with_source_row_numbers(
    hashed_df: DataFrame, bucket_counts_df: DataFrame, shares_df: DataFrame
) -> DataFrame:
    """Number each source's rows from 0 in hash order, bucketing by hash range to avoid skew."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("count")
    offsets_df = bucket_counts_df.withColumn("before", bucket_offset).join(
        shares_df, "source", "left"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("source", "bucket").orderBy("lot", "id")
    )
    numbered_df = hashed_df.withColumn("within", rank_in_bucket).join(
        offsets_df, ["source", "bucket"]
    )
    return with_sql_columns(numbered_df, number="before + within - 1")


def _compute_source_shares(
    bucket_counts_df: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each source's row count (`size`) and its weight as a fixed-point integer (`share`)."""
    keyed_weights_df = weights.selectExpr(
        "struct(string(source) AS name) AS source", "weight"
    )
    weights_by_source = keyed_weights_df.filter(
        "weight > 0 AND weight < double('inf')"
    ).groupBy("source")
    sizes_df = bucket_counts_df.groupBy("source").agg(
        *to_named_columns(size="sum(count)")
    )
    sources_df = materialize(
        weights_by_source.agg(*to_named_columns(weight="sum(double(weight))")).join(
            sizes_df, "source"
        )
    )
    (total_weight,) = collect_aggregates(sources_df, "coalesce(sum(weight), 1)")
    # The epsilon keeps floating-point error from changing the scale when the weights sum to 1.
    share_sql = f"round(weight / 1e{math.ceil(math.log10(total_weight) - 1e-9)} * 1e{WEIGHT_DIGITS})"
    return sources_df.selectExpr(
        "source", "size", f"greatest(1, bigint({share_sql})) AS share"
    )
