"""Row numbering, ranking and sampling within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from lanternway.functions.sql import with_sql_columns
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.reuse import materialize, with_reusable_shuffle


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    data_type: str = "INT",
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties.

    Rows are range-partitioned so that a large group spans many partitions, and checkpointed to keep
    partition IDs stable. Each partition numbers its rows locally and adds the group's row count in
    the preceding partitions as an offset.
    """
    slice_key_sql = (
        f"struct({', '.join([*group_by, 'spark_partition_id() AS slice_no'])})"
    )
    partitioned_df = materialize(
        with_sql_columns(
            df.repartitionByRange(*group_by, *order_by), _slice=slice_key_sql
        )
    )
    group_window = Window.partitionBy(
        *(f"_slice.{column}" for column in group_by)
    ).orderBy("_slice")
    offset = F.sum("count").over(group_window) - col("count")
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .count()
        .select("_slice", offset.alias("_before"))
    )
    local_row_number = row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    numbered_df = partitioned_df.withColumn("_within", local_row_number).join(
        offsets_df, "_slice"
    )
    return numbered_df.selectExpr(
        *df.columns, f"CAST(_before + _within AS {data_type}) AS {output_column}"
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    key: str,
    output_column: str,
) -> DataFrame:
    """Rank each group's rows by `value_column` descending. Ties share a rank and leave a gap.

    `key` must be unique within a group; it lets a large set of ties spread over many tasks. The
    group, value and key columns must be non-null.
    """
    numbered_df = with_reusable_shuffle(
        with_row_number(df, group_by, [desc(value_column), key], "_number")
    )
    ranks_df = numbered_df.groupBy(*group_by, value_column).agg(
        F.min("_number").alias(output_column)
    )
    return adaptive_skew_join(
        numbered_df, ranks_df, [*group_by, value_column]
    ).selectExpr(*df.columns, output_column)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_sql: str, n: int, output_column: str
) -> DataFrame:
    """Return the first `n` rows of each group by `order_sql`, numbered from 1 in `output_column`.

    For `n` up to 1000, Spark applies the limit in each task before the shuffle.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_sql})"
    )
    return with_sql_columns(df, **{output_column: row_number_sql}).filter(
        f"{output_column} <= {n}"
    )


def sample_rows(
    df: DataFrame, key: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` rows, determined only by the keys and seed."""
    return df.orderBy(expr(_sample_hash_sql(key, seed)), *key).limit(sample_size)


def sample_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    key: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Return a deterministic uniform sample of each group, like `sample_rows`.

    Each group is first sampled in shards, one per shuffle partition, so the final pass sees at most
    `sample_size` rows per shard regardless of group size.
    """
    sampled_df = with_sql_columns(df, _lot=_sample_hash_sql([*group_by, *key], seed))
    order_sql = ", ".join(["_lot", *key])
    for partition_by in (
        [*group_by, f"pmod(_lot, {get_shuffle_partitions(df)})"],
        group_by,
    ):
        sampled_df = top_n_per_group(
            sampled_df, partition_by, order_sql, sample_size, "_draw"
        ).drop("_draw")
    return sampled_df.drop("_lot")


def _sample_hash_sql(key: Sequence[str], seed: int) -> str:
    return f"xxhash64({seed}L, {', '.join(key)})"
