"""A Spark data source that partitions downloads by archive member and reads them from storage.

    spark.dataSource.register(MemberSource)
    spark.read.format("accident_files").load(<Parquet manifest of downloads>)

The manifest has `download_id`, `file_name`, `file_type` and `path` columns. Planning reads only each
archive's central directory. Each task seeks to its own members and decompresses them once, so
archives are never held in memory or shuffled and can be of any size.
"""

import io
import json
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lanternway.sources.accident_files import (
    UNREADABLE_ARCHIVE,
    UNSUPPORTED_FILE_TYPE,
    AccidentFile,
    CorruptArchiveError,
    Content,
    ReadOptions,
)

# Target uncompressed bytes per task. Small members are packed together; larger ones get a task each.
TASK_BYTES = 16 * 2**20
PLANNING_THREADS = 32


class StorageError(Exception):
    """A file system failure. Triggers a task retry instead of marking the archive as corrupt."""


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to a pyarrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


class _StoredFile(io.RawIOBase):
    def __init__(self, path: str):
        fs, fs_path = locate(path)
        self._file = fs.open_input_file(fs_path)
        self.tell, self.seekable = self._file.tell, self._file.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except (pa.ArrowInvalid, OverflowError) as error:
            raise OSError(f"no such position: {error}") from error

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error


class Download(NamedTuple):
    download_id: int
    file_name: str
    file_type: str
    path: str

    def whole(self, problem: str | None = None) -> AccidentFile:
        return AccidentFile(self.download_id, 0, self.file_name, problem)

    def files(self) -> list[AccidentFile]:
        """Return the archive's members, or the download itself if it isn't an archive."""
        if self.file_type.lower() not in ("csv", "zip"):
            return [self.whole(UNSUPPORTED_FILE_TYPE)]
        stream = _StoredFile(self.path)
        if self.file_type.lower() == "csv":
            size = stream.seek(0, io.SEEK_END)
            _ = stream.seek(0)
            return [replace(self.whole(), open=lambda: stream, size=size)]
        try:
            return self.whole().members(stream)
        except CorruptArchiveError:
            return [self.whole(UNREADABLE_ARCHIVE)]


@dataclass
class MemberPartition(InputPartition):
    """The members assigned to one task, as indices into each download's `files`."""

    positions: dict[Download, list[int]] = field(default_factory=dict)
    size: int = 0


class MemberReader(DataSourceReader):
    def __init__(self, manifest_path: str, reading: ReadOptions, task_bytes: int):
        self._listing = manifest_path
        self._reading = reading
        self._task_bytes = task_bytes

    def partitions(self) -> Sequence[MemberPartition]:
        fs, manifest_path = locate(self._listing)
        manifest_rows = pq.read_table(manifest_path, filesystem=fs).to_pylist()
        downloads = sorted(Download(**row) for row in manifest_rows)
        partitions = [MemberPartition()]
        with ThreadPoolExecutor(PLANNING_THREADS) as pool:
            sizes = pool.map(
                lambda download: [file.size for file in download.files()], downloads
            )
            for download, file_sizes in zip(downloads, sizes):
                for position, size in enumerate(file_sizes):
                    if (
                        partitions[-1].positions
                        and partitions[-1].size + size > self._task_bytes
                    ):
                        partitions.append(MemberPartition())
                    partitions[-1].positions.setdefault(download, []).append(position)
                    partitions[-1].size += size
        return partitions

    def read(self, partition: MemberPartition) -> Iterator[pa.RecordBatch]:
        """Read each member, even non-accident files, since any corruption invalidates the archive."""
        for download, positions in partition.positions.items():
            files = download.files()
            try:
                for file in (files[position] for position in positions):
                    if file.is_wanted():
                        yield from self._reading.rows(file)
                    else:
                        Content(file).to_the_end()
            except CorruptArchiveError:
                yield from self._reading.rows(download.whole(UNREADABLE_ARCHIVE))


class MemberSource(DataSource):
    """Data source for accident files. Options: `reading` (`ReadOptions` as JSON) and `task_bytes`.

    Tasks can't see each other's errors, so `sources.downloads` filters out the affected rows.
    """

    @classmethod
    def name(cls) -> str:
        return "accident_files"

    def schema(self) -> str:
        return self._reading().schema()

    def reader(self, schema: object) -> MemberReader:
        task_bytes = int(self.options.get("task_bytes", TASK_BYTES))
        return MemberReader(self.options["path"], self._reading(), task_bytes)

    def _reading(self) -> ReadOptions:
        return ReadOptions(**json.loads(self.options.get("reading", "{}")))
