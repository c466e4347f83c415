"""Helpers for running NumPy and Arrow code over texts and vectors in bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    forall,
    lit,
    make_valid_utf8,
)

from lanternway.operators.ranking import sample_rows

CHUNK_BYTES = 2**20
SMALL_TABLE_BYTES = 256 * 2**20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files, which Spark would otherwise run in too few tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_partitions = min(cores, size_bytes // CHUNK_BYTES)
    needs_repartition = (
        size_bytes < SMALL_TABLE_BYTES and len(df.inputFiles()) < num_partitions // 2
    )
    return df.repartition(num_partitions) if needs_repartition else df


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_finite_vector(column: str) -> Column:
    """Return whether a vector is non-null with only finite values. The result is never null."""
    all_finite = forall(column, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite, lit(False))


def slice_batches(batches: Iterable[Rows], size: int) -> Iterator[Rows]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def chunk_by_size(sizes: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous chunks whose size, excluding the last row, is under `limit`."""
    sizes = sizes.to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def map_text_batches(
    column: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks of about `limit` bytes, never splitting a text."""

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(pc.binary_length(texts), limit):
                yield func(texts[chunk])

    return map_chunks(sanitize_text(column))


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists without nulls to the rows of a matrix, zero-padding them to `width`."""
    values = pc.list_flatten(lists).to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def bucket_by_length(
    lists: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each length bucket's row indices and a padding width that at most doubles any list."""
    lengths = pc.list_value_length(lists).to_numpy().clip(min=1)
    buckets = np.frexp(lengths)[1]
    for bucket in np.unique(buckets):
        row_indices = np.flatnonzero(buckets == bucket)
        yield row_indices, int(lengths[row_indices].max())


def with_columns_evaluated_once(
    df: DataFrame,
    expensive_expr: Column,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive expression, replacing any with the same names.

    The value passes through a generator, so filter pushdown can't make Spark evaluate it twice.
    """
    temp_column = "_" * (1 + max(map(len, df.columns)))
    evaluated_df = df.withColumn(temp_column, explode(array(expensive_expr)))
    return evaluated_df.withColumns(build_columns(col(temp_column))).drop(temp_column)


def collect_sample(df: DataFrame, key: str, size: int, total_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most `size` rows, for fitting a model or an index.

    Rows are prefiltered by hash within each partition, so the final sampling step sees few rows
    regardless of the number of input tasks.
    """
    modulus = max(1, total_rows // (2 * size + 64))
    prefiltered_df = df.filter(f"pmod(xxhash64({key}), {modulus}) = 0")
    return sample_rows(prefiltered_df, [key], size, seed=1).toArrow()
