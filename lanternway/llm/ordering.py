"""Preserve the row order of a mix across files that have no position column."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lanternway.operators.joins import lookup_join
from lanternway.operators.parallelism import get_shuffle_partitions
from lanternway.operators.reuse import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def sort_by_position(df: DataFrame, n_positions: int) -> DataFrame:
    """Sort by `position` (below `n_positions`), using equal ranges to avoid a sampling pass."""
    n_partitions = get_shuffle_partitions(df)
    partition_id = expr(f"int(position DIV {n_positions // n_partitions + 1})")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "position"
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add a zero-based `position`: by path and row index for file sources, else in current order.

    Spark reads files in arbitrary order, but names them in partition order when writing.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(struct("*"), metadata.file_path, metadata.row_index)
    except AnalysisException:
        row_index = monotonically_increasing_id() % 2**_ROW_BITS
        indexed_df = materialize(
            df.select(struct("*"), spark_partition_id(), row_index)
        )
    indexed_df = indexed_df.toDF("row", "part", "number")
    counts_df = indexed_df.groupBy("part").count()
    offsets_df = counts_df.selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count AS start"
    )
    row_with_position = col("row").withField("position", expr("start + number"))
    return (
        lookup_join(indexed_df, offsets_df, ["part"])
        .select(row_with_position.alias("row"))
        .select("row.*")
    )
