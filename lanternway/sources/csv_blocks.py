"""Read a CSV stream as blocks of Arrow columns, with memory usage independent of file size."""

import codecs
import csv
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

BLOCK_BYTES = 4 * 2**20

# A record ends at an unquoted line break. A quote is only special at the start of a field.
_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++')
_QUOTED_FIELD_PATTERN = '(^|,)"(?:[^"]|"")*"?'


def iter_record_blocks(
    stream: BinaryIO,
    footers: int = 0,
    size: int = BLOCK_BYTES,
    keep_first: bool = False,
) -> Iterator[list]:
    """Yield lists of complete records as bytes, skipping blank lines and the last `footers` records.

    If `keep_first` is set, the first record is never treated as a footer.
    """
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := stream.read(max(size, len(remainder))):
        buffer = remainder + chunk
        records = _RECORD_PATTERN.findall(buffer)
        # The last record may continue in the next block, and the ones before it may be footers.
        ready = records[: -footers - 1]
        pending = records[-footers - 1 :]
        remainder = b"\n".join(
            pending if pending and buffer.endswith(pending[-1]) else [*pending, b""]
        )
        if ready:
            yield ready
            keep_first = False
    records = _RECORD_PATTERN.findall(remainder)
    if last_block := records[: max(len(records) - footers, keep_first)]:
        yield last_block


def parse_fields(record: bytes) -> list[str]:
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader([record.decode()]))


def parse_columns(records: list[bytes], num_columns: int) -> list[pa.Array]:
    """Parse the first `num_columns` fields into arrays, padding short records with empty strings."""
    try:
        table = _parse_uniform_records(records, num_columns, num_columns)
    except pa.ArrowInvalid:
        table = _parse_ragged_records(pa.array(records, pa.binary()), num_columns)
    return [column.combine_chunks() for column in table.columns]


def _parse_ragged_records(records: pa.Array, num_columns: int) -> pa.Table:
    """Parse records in groups by field count, since Arrow requires a uniform number of fields."""
    unquoted = pc.replace_substring_regex(records, _QUOTED_FIELD_PATTERN, r"\1")
    field_counts = pc.count_substring(unquoted, ",").to_numpy() + 1
    groups = {
        count: np.flatnonzero(field_counts == count)
        for count in np.unique(field_counts)
    }
    tables = [
        _parse_uniform_records(records.take(indices).to_pylist(), count, num_columns)
        for count, indices in groups.items()
    ]
    return pa.concat_tables(tables).take(
        np.argsort(np.concatenate(list(groups.values())))
    )


def _parse_uniform_records(
    records: list[bytes], num_fields: int, num_columns: int
) -> pa.Table:
    """Parse records of `num_fields` fields each, padding or truncating them to `num_columns`."""
    names = [str(position) for position in range(max(num_fields, num_columns))]
    line_suffix = b"," * (num_columns - num_fields) + b"\n"
    csv_bytes = b"\n" + line_suffix.join(records) + line_suffix
    types = dict.fromkeys(names[:num_columns], pa.string())
    return arrow_csv.read_csv(
        io.BytesIO(csv_bytes),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(csv_bytes), use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=types, include_columns=list(types)),
    )
