"""Deduplication, upsert and update by key.

Rows are selected with aggregates rather than window functions to benefit from map-side partial
aggregation: a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.joins import bloom_anti_join, bloom_semi_join


@dataclass(frozen=True)
class ColumnPick:
    """A rule that selects a group of columns, including nulls, from a single row per key."""

    aggregate: str
    columns: Sequence[str]
    order: Sequence[str]

    def sql(self) -> str:
        columns = ", ".join(self.columns)
        order = ", ".join(self.order)
        return f"{self.aggregate}(struct({columns}), struct({order}))"


def first(columns: Sequence[str], by: Sequence[str]) -> ColumnPick:
    """Select `columns` from the first row when ordered by the expressions in `by`."""
    return ColumnPick("min_by", columns, by)


def pick_last(columns: Sequence[str], by: Sequence[str]) -> ColumnPick:
    """Select `columns` from the last row when ordered by the expressions in `by`."""
    return ColumnPick("max_by", columns, by)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], *picks: ColumnPick
) -> DataFrame:
    """Return one row per key, with columns selected by `picks`. Null is a regular key value."""
    agg_exprs = {
        f"_pick{i}": pick.sql() for i, pick in enumerate(picks) if pick.columns
    }
    if not agg_exprs:
        return df.selectExpr(*key).distinct()
    aggregated_df = df.groupBy(*key).agg(*to_named_columns(**agg_exprs))
    return aggregated_df.selectExpr(*key, *(f"{name}.*" for name in agg_exprs))


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
    *,
    first_by: Sequence[str] = (),
    last_by: Sequence[str] = (),
    stamps: Sequence[ColumnPick] = (),
) -> DataFrame:
    """Insert new keys and overwrite only `update_columns` for existing keys, even with null.

    By default, stored rows are treated as earlier than incoming ones. With an explicit ordering,
    the latest row by `last_by` supplies `update_columns` and the earliest by `first_by` supplies
    the rest, so the upsert is idempotent and independent of batch boundaries. `stamps` select
    columns, such as a creation timestamp, that have their own ordering.
    """
    _require_columns(stored, [*key, *update_columns])
    stamp_columns = [name for pick in stamps for name in pick.columns]
    insert_only_columns = [
        name
        for name in stored.columns
        if name not in (*key, *update_columns, *stamp_columns)
    ]
    combined_df = with_sql_columns(stored, _is_new="false").unionByName(
        with_sql_columns(incoming, _is_new="true")
    )
    merged_df = deduplicate_by_key(
        combined_df,
        key,
        first(insert_only_columns, by=[*first_by, "_is_new"]),
        pick_last(update_columns, by=[*last_by, "_is_new"]),
        *stamps,
    )
    return merged_df.selectExpr(*stored.columns)


def upsert_unique(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], **rules: Any
) -> DataFrame:
    """Upsert into a table that is unique by key, without shuffling most of the unaffected rows."""
    key_sql = ", ".join(key)
    merged_df = upsert(
        bloom_semi_join(stored, incoming, key_sql), incoming, key, **rules
    )
    return bloom_anti_join(stored, incoming, key_sql).unionByName(merged_df)


def update_by_key(
    stored: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    set_columns: Sequence[str],
) -> DataFrame:
    """Update `set_columns` on matching rows without inserting. Updates must be unique by key."""
    if not key or not set_columns:
        raise ValueError("an update needs key columns and columns to set")
    for df in (stored, updates_df):
        _require_columns(df, [*key, *set_columns])
    packed_df = updates_df.selectExpr(
        *key, f"struct({', '.join(set_columns)}) AS _change"
    )
    result_df = with_sql_columns(
        stored.join(packed_df, list(key), "left"),
        **{
            name: f"IF(_change IS NULL, {name}, _change.{name})" for name in set_columns
        },
    )
    return result_df.selectExpr(*stored.columns)


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
