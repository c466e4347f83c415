"""Partition the rows of an initial load directly by the task that will write them.

Deduplicating rows into records needs a shuffle by accident, and writing needs another by month and
bucket. All rows of an accident share a month and bucket, so the second shuffle covers both steps.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from lanternway.functions.sql import array_of, with_sql_columns, to_named_columns
from lanternway.operators.codes import FieldDictionaries, build_dictionaries
from lanternway.operators.fetch import collect_small
from lanternway.plans.columns import (
    DERIVED_COLUMNS,
    ENVIRONMENT,
    PARTY_COLUMNS,
    TYPE_ATTRIBUTES,
)
from lanternway.plans.facts import PartitionedFacts, ValidFacts
from lanternway.storage import schema
from lanternway.storage.layout import bucket_id_expr
from lanternway.storage.warehouse import Warehouse

MIN_TASK_ROWS = 2_000
TARGET_TASK_ROWS = 100_000
MAX_TASK_ROWS = 750_000
# Up to this many partitions, Spark writes shuffle output without buffering it in memory first.
SHUFFLE_BYPASS_THRESHOLD = 200
_MONTH_INDEX_EXPR = "year(accident_at) * 12 + month(accident_at)"
# Hash slices per month. The largest slice's row count is an upper bound for any single accident.
_NUM_SLICES = 256
SLICE_COLUMNS = ("month", "lot")
# Approximate number of rows sampled across the input to choose which strings to dictionary-encode.
TEXT_SAMPLE_ROWS = 10_000
_DESCRIPTIVE_COLUMNS = {
    *TYPE_ATTRIBUTES,
    *ENVIRONMENT,
    *PARTY_COLUMNS,
    "casualties_count",
}


def with_slice_columns(valid_df: DataFrame) -> DataFrame:
    """Add the `SLICE_COLUMNS`, which are the same for all rows of an accident."""
    slice_expr = f"pmod(xxhash64(accident_at, point_lon, point_lat), {_NUM_SLICES})"
    return with_sql_columns(valid_df, month=_MONTH_INDEX_EXPR, lot=slice_expr)


def prepare_facts(
    warehouse: Warehouse,
    valid_df: DataFrame,
    landing_order: Sequence[str],
    slice_counts: DataFrame | None = None,
) -> ValidFacts:
    """Build facts from valid rows, pre-partitioned for writing if the warehouse has no facts yet.

    If a skewed accident or bucket would overload its task, duplicates are instead reduced before
    any shuffle and Spark partitions the write. The records are the same either way. Pass
    `slice_counts` (a precomputed `count` by `SLICE_COLUMNS`) to avoid an extra scan.
    """
    facts = ValidFacts(valid_df, landing_order)
    if any(warehouse.table(spec).current().writes for spec in schema.ACCIDENT_FACTS):
        return facts
    slice_counts = (
        with_slice_columns(valid_df).groupBy(*SLICE_COLUMNS).count()
        if slice_counts is None
        else slice_counts
    )
    monthly_df = slice_counts.groupBy("month").agg(
        *to_named_columns(rows="sum(count)", lot="max(count)")
    )
    month_stats = sorted(collect_small(monthly_df, "months"))
    rows_by_month = {stats.month: stats.rows for stats in month_stats}
    total_rows = sum(rows_by_month.values())
    warehouse.expect(total_rows)

    num_buckets = warehouse.buckets()
    rows_per_task = _get_rows_per_task(warehouse, total_rows)
    if not (month_stats and num_buckets):
        return facts
    if any(
        stats.lot > rows_per_task / 2 or stats.rows / num_buckets > MAX_TASK_ROWS
        for stats in month_stats
    ):
        return facts
    row_counts = [
        rows_by_month.get(month, 0)
        for month in range(min(rows_by_month), max(rows_by_month) + 1)
    ]
    size_expr, offset_expr = (
        f"{array_of(values)}[{_MONTH_INDEX_EXPR} - {min(rows_by_month)}]"
        for values in (row_counts, accumulate(row_counts, initial=0))
    )
    bucket_expr = bucket_id_expr(DERIVED_COLUMNS["accident_id"].sql, num_buckets)
    partition_expr = f"int(({offset_expr} + bigint({bucket_expr}) * {size_expr} DIV {num_buckets}) DIV {rows_per_task})"
    dictionaries = (
        _wordings(valid_df, landing_order, total_rows)
        if total_rows > MIN_TASK_ROWS
        else {}
    )
    return PartitionedFacts(
        valid_df,
        landing_order,
        partition_expr,
        total_rows // rows_per_task + 1,
        dictionaries,
    )


def _wordings(
    valid_df: DataFrame, landing_order: Sequence[str], total_rows: int
) -> FieldDictionaries:
    """Build encoding dictionaries for the descriptive columns from a sample of rows.

    The sample only affects shuffle size, since other values are shuffled unencoded.
    """
    sample_interval = total_rows // TEXT_SAMPLE_ROWS + 1
    # Unlike `sample`, this filter is pushed down and runs before row validation.
    sample_df = valid_df.filter(
        f"pmod(xxhash64({', '.join(landing_order)}), {sample_interval}) = 0"
    )
    return build_dictionaries(
        sample_df, [name for name in valid_df.columns if name in _DESCRIPTIVE_COLUMNS]
    )


def _get_rows_per_task(warehouse: Warehouse, total_rows: int) -> int:
    cores = warehouse.spark.sparkContext.defaultParallelism
    num_tasks = max(
        cores, min(total_rows // TARGET_TASK_ROWS, SHUFFLE_BYPASS_THRESHOLD)
    )
    return min(max(total_rows // num_tasks + 1, MIN_TASK_ROWS), MAX_TASK_ROWS)
