"""Row counts for several grouping keys, computed in a single scan."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from lanternway.functions.sql import to_named_columns
from lanternway.operators.reuse import materialize


def count_by_each_key(df: DataFrame, *keys: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per key with its values and their `count`. Keys must not share columns."""
    grouping_flags = {
        f"_is_other{i}": f"grouping({key[0]})" for i, key in enumerate(keys)
    }
    grouped = df.groupingSets([list(key) for key in keys], *chain(*keys))
    counts = materialize(
        grouped.agg(*to_named_columns(count="count(*)", **grouping_flags))
    )
    return [
        counts.filter(f"{flag} = 0").select(*key, "count")
        for flag, key in zip(grouping_flags, keys)
    ]
