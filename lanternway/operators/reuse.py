"""Helpers that avoid recomputation: pushdown barriers, shuffle reuse and materialization."""

from pyspark.sql import DataFrame, SparkSession

from lanternway.functions.sql import struct_of
from lanternway.session import new_scratch_location, get_shared_root


def with_pushdown_barrier(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed text, and block predicate pushdown on them.

    Spark pushes a filter below a plain projection by inlining the expression into the filter, so
    the text would be parsed once per filter. Generator output columns are never inlined.
    """
    return frame.selectExpr("*", f"inline(array({struct_of(**expressions)}))")


def with_reusable_shuffle(frame: DataFrame) -> DataFrame:
    """Let multiple branches of a query read `frame` from a single, evenly distributed shuffle.

    Spark reuses an exchange only if every branch needs the same columns and rows from it. Packing
    each row into one column stops their filters and projections being pushed below the shuffle.
    """
    packed_df = frame.selectExpr("array(struct(*)) AS packed")
    return packed_df.hint("rebalance").selectExpr("inline(packed)")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`, truncating its lineage. Shared storage survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that readers benefit from column pruning.

    The result is read back in the `spark` session, which detaches a micro-batch from its stream's
    configuration.
    """
    location = new_scratch_location(spark, "rows")
    frame.write.parquet(location, compression="zstd")
    return spark.read.schema(frame.schema).parquet(location)
