"""Repartitioning helpers that maintain parallelism when rows are small but costly to process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, *unique_key: str) -> DataFrame:
    """Distribute rows over all shuffle partitions, which Spark would otherwise coalesce by size."""
    return df.repartition(get_shuffle_partitions(df), xxhash64(*unique_key))


def rebalance(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key, letting adaptive query execution (AQE) size the partitions if enabled.

    Without AQE, as in the micro-batches of a stateful stream, Spark ignores the rebalance hint.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *key)
    return df.repartition(*key)
