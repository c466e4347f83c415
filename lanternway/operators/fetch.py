"""Helpers for collecting lookup tables and summaries to the driver with an enforced row limit."""

from pyspark.sql import DataFrame, Row

from lanternway.errors import JobError

MAX_COLLECT_ROWS = 10_000


def collect_small(
    frame: DataFrame, what: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a lookup table or summary, raising `JobError` if it has more than `limit` rows.

    Uses Arrow because it reports failed transfers, whereas `collect` silently returns fewer rows.
    Such failures occur when another thread uses Spark ML for the first time.
    """
    table = frame.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise JobError(f"expected at most {limit} rows of {what}")
    make_row = Row(*table.column_names)
    return [
        make_row(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_aggregates(frame: DataFrame, *aggregates: str) -> Row:
    """Evaluate SQL aggregates over the whole DataFrame and return them as a single row."""
    (summary,) = collect_small(frame.selectExpr(*aggregates), "aggregates", limit=1)
    return summary
