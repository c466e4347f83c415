"""Joins between a large, skewed table and a smaller one that also grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.reuse import materialize

BROADCAST_BYTES_SETTING = "spark.lanternway.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# With N slices, each salt bucket holds about 1/N of all rows, so fewer than N keys can be hot.
DEFAULT_SALT_SLICES = 4096
# A stream's hot keys aren't known in advance, so every key is salted into this many buckets.
STREAM_SALTS = 16
# Bloom filter size in 64-bit words: 134 million bits, or 16 MiB.
BITMAP_WORDS = 2**21
_BIT_MASK_SQL = "shiftleft(1L, CAST(_position % 64 AS INT))"
_IS_BIT_SET = f"((coalesce(_bits, 0) & {_BIT_MASK_SQL}) <> 0)"


def adaptive_skew_join(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate so that adaptive query execution (AQE) can split hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. Adding the key's hash
    to the join key keeps the join out of the aggregation stage, and is also faster to sort.
    """
    left_df, right_df = (
        with_sql_columns(side, _hash=f"xxhash64({', '.join(key)})")
        for side in (df, aggregated_df)
    )
    return left_df.join(right_df, ["_hash", *key], how).drop("_hash")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` expression occurs in `keys_df`, plus some false positives.

    The Bloom filter is a fixed-size bitmap that can always be broadcast, so `df` isn't shuffled.
    More keys raise the false positive rate, but there are no false negatives.
    """
    return (
        _probe_bloom_filter(df, keys_df, key, "inner")
        .filter(_IS_BIT_SET)
        .selectExpr(*df.columns)
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return (
        _probe_bloom_filter(df, keys_df, key, "left")
        .filter(f"NOT {_IS_BIT_SET}")
        .selectExpr(*df.columns)
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    position_sql = f"pmod(xxhash64({key}), {BITMAP_WORDS * 64}) AS _position"
    word_sql = "_position DIV 64 AS _word"
    bitmap_df = (
        keys_df.selectExpr(position_sql)
        .groupBy(expr(word_sql))
        .agg(*to_named_columns(_bits=f"bit_or({_BIT_MASK_SQL})"))
    )
    probe_df = df.selectExpr("*", position_sql).selectExpr("*", word_sql)
    return probe_df.join(broadcast(bitmap_df), "_word", how)


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform an exact semi join of `df` against `keys_df`, whose columns must be fixed-width.

    A small key set is broadcast. Otherwise only the rows that pass a Bloom filter are shuffled.
    """
    keys_df = materialize(keys_df)
    if keys_df.count() * 16 * len(keys_df.columns) <= _get_broadcast_threshold(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    candidates_df = bloom_semi_join(df, keys_df, ", ".join(keys_df.columns))
    return candidates_df.join(keys_df.hint("merge"), keys_df.columns, "left_semi")


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


class SkewSafeLookup:
    """A lookup table that can be joined to heavily skewed data without overloading a task.

    The table is materialized and its size estimated once. Any extra `aggregates` are computed in
    the same pass and stored in `summary`. A small table is broadcast, which avoids shuffling the
    other side; otherwise hot keys are salted.
    """

    def __init__(self, table: DataFrame, *aggregates: str):
        self._table = materialize(table)
        size_sql = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        size_bytes, *self.summary = collect_aggregates(
            self._table, size_sql, *aggregates
        )
        self.is_small = size_bytes <= _get_broadcast_threshold(table)

    def join(self, df: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self._table), list(key), how)
        if df.isStreaming:
            salted_df = with_sql_columns(df, _salt=f"pmod(hash(*), {STREAM_SALTS})")
            replicated_df = with_sql_columns(
                self._table, _salt=f"explode(sequence(0, {STREAM_SALTS - 1}))"
            )
            return salted_df.join(
                replicated_df.hint("merge"), [*key, "_salt"], how
            ).drop("_salt")
        return salted_join(df, self._table, key, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `SkewSafeLookup`."""
    return SkewSafeLookup(lookup_df).join(df, key, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    slices: int = DEFAULT_SALT_SLICES,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of `df` in proportion to its row count.

    Only the lookup rows for hot keys are replicated. The salt is a hash of the row's content, so it
    is deterministic across task retries; fully identical rows land in the same partition.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    key = list(key)
    df = materialize(df)
    rows_per_slice = df.count() // slices + 1
    hot_keys_df = broadcast(
        df.groupBy(*key)
        .agg(*to_named_columns(_salts=f"ceil(count(*) / {rows_per_slice})"))
        .filter("_salts > 1")
    )
    num_salts_sql = "coalesce(_salts, 1)"
    row_hash_sql = f"xxhash64({', '.join(df.columns)})"
    salted_df = with_sql_columns(
        df.join(hot_keys_df, key, "left"),
        _salt=f"pmod({row_hash_sql}, {num_salts_sql})",
    )
    replicated_df = with_sql_columns(
        lookup_df.join(hot_keys_df, key, "left"),
        _salt=f"explode(sequence(0, {num_salts_sql} - 1))",
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts").hint("merge"), [*key, "_salt"], how
    )
    return joined_df.drop("_salt")
