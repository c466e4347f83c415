"""Executor-side helpers that find a download's accident files and read each in a single pass."""

import codecs
import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from lanternway.sources.csv_blocks import (
    BLOCK_BYTES,
    parse_columns,
    parse_fields,
    iter_record_blocks,
)
from lanternway.sources.landing import ACCIDENT_FIELDS, ACCIDENT_TEXT_SCHEMA

# File name markers for fatal (A1) and injury (A2) accidents.
SEVERITY_CATEGORIES = ("A1", "A2")
FOOTER_RECORDS = 2
UNREADABLE_ARCHIVE = "unreadable_archive"
UNSUPPORTED_FILE_TYPE = "unsupported_file_type"

_FILE_SCHEMA = (
    "download_id BIGINT, member_no INT, source_file STRING, problem STRING, path STRING"
)
_FILE_TYPES = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string())
_PART_SCHEMA = (
    "size_bytes BIGINT, content_sha256 STRING, part_no BIGINT, content BINARY"
)
_PART_TYPES = (pa.int64(), pa.string(), pa.int64(), pa.binary())

_UTF8_NAME_FLAG = 0x800
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Columns = Sequence[pa.Array]


class CorruptArchiveError(Exception):
    """Raised when an archive's central directory or one of its members can't be read."""


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except _ARCHIVE_ERRORS as error:
        raise CorruptArchiveError(str(error)) from error


class Content:
    """Byte stream that validates UTF-8 as it is read. A member's checksum is verified at EOF."""

    def __init__(self, file: "AccidentFile"):
        self.is_utf8 = True
        self._decoder = codecs.getincrementaldecoder("utf-8")()
        with _wrap_archive_errors():
            self._stream = file.open()

    def read(self, size: int = BLOCK_BYTES) -> bytes:
        with _wrap_archive_errors():
            block = self._stream.read(size)
        try:
            self._decoder.decode(block, final=not block)
        except UnicodeDecodeError:
            self.is_utf8 = False
        return block

    def to_the_end(self) -> "Content":
        while self.read():
            pass
        return self


@dataclass(frozen=True)
class AccidentFile:
    """A downloaded file (member 0) or one of its archive members, assumed UTF-8 until read.

    A download with a `problem` yields no data, and one with a `path` is deferred to other tasks.
    """

    download_id: int
    member_no: int
    name: str
    problem: str | None = None
    path: str | None = None
    open: Callable[[], BinaryIO] = io.BytesIO
    size: int = 0
    is_utf8: bool = True

    def members(self, archive: BinaryIO) -> list["AccidentFile"]:
        """List all members of the archive, unfiltered. Only the central directory is read."""
        with _wrap_archive_errors():
            zip_file = zipfile.ZipFile(archive)
        return [
            AccidentFile(
                self.download_id,
                member_no,
                _decode_member_name(entry),
                open=partial(zip_file.open, entry),
                size=entry.file_size,
            )
            for member_no, entry in enumerate(zip_file.infolist(), start=1)
        ]

    def is_wanted(self) -> bool:
        has_severity_category = any(
            category in self.name for category in SEVERITY_CATEGORIES
        )
        return self.member_no == 0 or (
            has_severity_category and self.name.endswith(".csv")
        )

    def checked(self) -> "AccidentFile":
        return replace(self, is_utf8=Content(self).to_the_end().is_utf8)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a file as binary parts or, if `field_of` is set, as CSV records.

    `field_of` maps CSV headers to field names. An error may be detected after some rows have been
    emitted, in which case it is reported as a final row with `problem` set.
    """

    field_of: dict[str, str] | None = None
    headers_only: bool = False

    def schema(self) -> str:
        record_schema = f"record_no BIGINT, {ACCIDENT_TEXT_SCHEMA}"
        return f"{_FILE_SCHEMA}, {_PART_SCHEMA if self.field_of is None else record_schema}"

    def rows(self, file: AccidentFile) -> Iterator[pa.RecordBatch]:
        content = Content(file)
        if self.field_of is None:
            yield from (
                self._batch(file, columns) for columns in _split_into_parts(content)
            )
            return
        if file.is_utf8:
            yield from (
                self._batch(file, columns) for columns in self._records(content)
            )
        if not (file.is_utf8 and content.to_the_end().is_utf8):
            yield self._batch(
                replace(file, problem="not_utf8"), _align_columns([], [], range(1))
            )

    def _records(self, content: Content) -> Iterator[Columns]:
        """Yield CSV records, with the header as record 0 even in files too short for a footer."""
        blocks = iter_record_blocks(content, FOOTER_RECORDS, keep_first=True)
        first_block = next(blocks, [b""])
        headers = parse_fields(first_block[0]) if content.is_utf8 else []
        fields = [self.field_of.get(header) for header in headers]
        yield _align_columns(
            [pa.array([header]) for header in headers], fields, range(1)
        )
        record_count = 0
        for records in chain([first_block[1:]], blocks):
            if self.headers_only or not content.is_utf8:
                return
            if records:
                record_numbers = range(
                    record_count + 1, (record_count := record_count + len(records)) + 1
                )
                yield _align_columns(
                    parse_columns(records, len(fields)), fields, record_numbers
                )

    def _batch(self, file: AccidentFile, columns: Columns) -> pa.RecordBatch:
        metadata = file.download_id, file.member_no, file.name, file.problem, file.path
        metadata_columns = (
            pa.repeat(pa.scalar(*value_and_type), len(columns[0]))
            for value_and_type in zip(metadata, _FILE_TYPES)
        )
        names = [column.split()[0] for column in self.schema().split(",")]
        return pa.record_batch([*metadata_columns, *columns], names=names)


def _decode_member_name(entry: zipfile.ZipInfo) -> str:
    """Decode a member name. `zipfile` reads unflagged names as cp437; most are UTF-8 or cp950."""
    if not entry.flag_bits & _UTF8_NAME_FLAG:
        for encoding in ("utf-8", "cp950"):
            try:
                return entry.orig_filename.encode("cp437").decode(encoding)
            except UnicodeDecodeError:
                continue
    return entry.orig_filename


def _split_into_parts(content: Content) -> Iterator[Columns]:
    """Yield the content in parts. Part 0 comes last because it holds the file's size and digest."""
    first_block = content.read()
    digest = hashlib.sha256(first_block)
    size = len(first_block)
    for part_no, block in enumerate(iter(content.read, b""), start=1):
        digest.update(block)
        size += len(block)
        yield _build_part_columns(None, None, part_no, block)
    yield _build_part_columns(size, digest.hexdigest(), 0, first_block)


def _build_part_columns(*values: object) -> Columns:
    return [
        pa.array([value], data_type)
        for value, data_type in zip(values, _PART_TYPES, strict=True)
    ]


def _align_columns(
    columns: Columns, fields: list[str | None], record_numbers: range
) -> Columns:
    """Return the record numbers, then the columns in `ACCIDENT_FIELDS` order (null if missing)."""
    null_column = pa.nulls(len(record_numbers), pa.string())
    aligned_columns = (
        columns[fields.index(name)] if name in fields else null_column
        for name in ACCIDENT_FIELDS
    )
    return [
        pa.array(np.arange(record_numbers.start, record_numbers.stop)),
        *aligned_columns,
    ]
