"""A versioned, copy-on-write Parquet table with manifest-based commits.

    <location>/write=<id>/[<partition>=<value>/...]   output of one Spark write
    <location>/_versions/00000007.json                manifest listing a version's directories

Spark's overwrite modes delete before they rename, so a failure in between loses rows and readers
can see a partial table. Here a write is not visible until its manifest exists, and old directories
are retained for readers that still use them. Only one writer at a time is supported.
"""

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanternway.errors import JobError
from lanternway.operators.fetch import collect_small
from lanternway.operators.reuse import materialize
from lanternway.storage.folder import StorageDirectory
from lanternway.storage.layout import TableLayout

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Write:
    """The output directory of one write and its partitions that have not been superseded."""

    folder: str
    partitions: list[str]
    is_whole: bool = True

    def paths(self) -> list[str]:
        if self.is_whole:
            return [self.folder]
        return [f"{self.folder}/{partition}" for partition in self.partitions]


@dataclass(frozen=True)
class Version:
    """A table snapshot, with writer metadata in `memo`. Version 0 is a table not yet created."""

    number: int
    columns: dict[str, str]
    partition_by: Sequence[str]
    writes: Sequence[Write] = ()
    buckets: int = 0
    memo: Mapping[str, Any] = field(default_factory=dict)

    def mark(self) -> str:
        """Return a fingerprint that changes whenever a partition is rewritten, added or dropped."""
        return hashlib.sha256(
            " ".join(sorted(self.folders().values())).encode()
        ).hexdigest()[:32]

    def folders(self) -> dict[str, str]:
        """Map each partition to the directory containing its files."""
        return {
            part: f"{w.folder}/{part}" for w in self.writes for part in w.partitions
        }

    def partitions(self) -> set[str]:
        return {partition for write in self.writes for partition in write.partitions}

    def only(self, partitions: Collection[str]) -> "Version":
        writes = [
            Write(
                write.folder, selected, write.is_whole and selected == write.partitions
            )
            for write in self.writes
            if (
                selected := [
                    partition
                    for partition in write.partitions
                    if partition in partitions
                ]
            )
        ]
        return replace(self, writes=writes)


@dataclass(frozen=True)
class PendingCommit:
    """A staged write that is not visible to readers until `publish` is called."""

    folder: StorageDirectory
    version: Version | None

    def publish(self) -> None:
        if self.version is not None:
            self.folder.write_note(
                _manifest_path(self.version.number), asdict(self.version)
            )


def publish_in_order(pending_commits: Iterable[PendingCommit]) -> None:
    for commit in pending_commits:
        commit.publish()


class Table:
    """A versioned table at `location`. Partition columns must be integers, such as year and month.

    `schema` applies only until the table is created. An existing table keeps its partition columns
    and bucket count, regardless of the arguments given here, until it is fully overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._folder = StorageDirectory(spark, self.location)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._layout = layout

    def current(self) -> Version:
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        if not number:
            columns = (
                _get_column_types(StructType.fromDDL(self._schema))
                if self._schema
                else {}
            )
            return Version(0, columns, self._partition_by)
        manifest = self._folder.read_note(_manifest_path(number))
        return Version(
            **manifest | {"writes": [Write(**write) for write in manifest["writes"]]}
        )

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        version = self.current()
        if version.number == 0:
            PendingCommit(self._folder, replace(version, number=1)).publish()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later commits do not affect the result."""
        return self._read(version or self.current())

    def read_buckets(self, version: Version) -> DataFrame:
        """Like `read`, but joins and aggregations on the bucket column, if any, avoid a shuffle."""
        if not (version.buckets and version.writes):
            return self._read(version)
        table_metadata = version.columns, version.partition_by, version.folders()
        layout = replace(self._layout, buckets=version.buckets)
        return layout.read_buckets(
            self.spark, self._folder.full_location(), *table_metadata
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions whose partition values appear in `df`."""
        version = self.current()
        return self._read(version.only(_collect_partitions(df, version)))

    def replace(self, df: DataFrame) -> None:
        self.draft_replacement(df).publish()

    def draft_replacement(self, df: DataFrame) -> PendingCommit:
        """Stage a full overwrite of the table with `df`."""
        version = self.current()
        columns = version.columns if self._schema else _get_column_types(df.schema)
        return self._draft(df, Version(version.number, columns, self._partition_by))

    def draft_partitions(
        self, df: DataFrame, partitions_to_clear: Collection[str] = ()
    ) -> PendingCommit:
        """Stage a commit that clears `partitions_to_clear` and overwrites the partitions in `df`."""
        version = self.current()
        return self._draft(
            df, version.only(version.partitions().difference(partitions_to_clear))
        )

    def draft_change(
        self, changes: DataFrame, merge_fn: MergeFunction, bucketed: bool = False
    ) -> PendingCommit:
        """Stage the result of `merge_fn(stored, changes)` for only the partitions in `changes`.

        If `bucketed` is set, the stored rows are read with `read_buckets`.
        """
        version = self.current()
        if not version.partition_by:
            return self._draft(merge_fn(self._read(version), changes), version)
        changes = materialize(changes)
        affected_partitions = _collect_partitions(changes, version)
        if not affected_partitions:
            return PendingCommit(self._folder, None)
        base_version = version.only(version.partitions() - affected_partitions)
        read_fn = self.read_buckets if bucketed else self._read
        return self._draft(
            merge_fn(read_fn(version.only(affected_partitions)), changes), base_version
        )

    def draft_merge(
        self, source_df: DataFrame, merge_fn: MergeFunction
    ) -> PendingCommit:
        """Like `draft_change`, but skip the merge and write directly if the table is empty.

        `source_df` must contain complete rows that are unique by key.
        """
        version = self.current()
        if not version.writes:
            return self._draft(source_df, version)
        return self.draft_change(_cast_to_schema(source_df, version), merge_fn)

    def superseded_folders(self) -> list[str]:
        """List directories unreferenced by the current version, for a retention policy to remove."""
        version = self.current()
        active_folders = {
            f"{w.folder}/{part}".rstrip("/")
            for w in version.writes
            for part in w.partitions
        }
        all_folders = self._find_partitions("write=*", version)
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, relying on consecutive numbering."""
        upper_bound = 1
        while self._folder.has(_manifest_path(upper_bound)):
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates,
            True,
            upper_bound // 2,
            key=lambda n: not self._folder.has(_manifest_path(n)),
        )

    def _read(self, version: Version) -> DataFrame:
        if not version.columns:
            raise JobError(f"there is no table at {self.location}")
        if not version.writes:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in version.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in version.columns.items()
        )
        paths = [
            f"{self.location}/{path}"
            for write in version.writes
            for path in write.paths()
        ]
        reader = self.spark.read.schema(f"{schema}, write STRING").option(
            "basePath", self.location
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in version.columns)
        )

    def _draft(self, df: DataFrame, base_version: Version) -> PendingCommit:
        folder = f"write={uuid.uuid4().hex}"
        # A version cannot mix bucketed and unbucketed files, or files with different bucket counts.
        num_buckets = base_version.buckets or (
            0 if base_version.writes else self._layout.buckets
        )
        replace(self._layout, buckets=num_buckets).write(
            _cast_to_schema(df, base_version),
            f"{self._folder.full_location()}/{folder}",
            base_version.partition_by,
        )

        written_partitions = [
            path.partition("/")[2]
            for path in self._find_partitions(folder, base_version)
        ]
        writes = list(
            base_version.only(
                base_version.partitions().difference(written_partitions)
            ).writes
        )
        if written_partitions:
            writes.append(Write(folder, written_partitions))
        version = Version(
            base_version.number + 1,
            base_version.columns,
            base_version.partition_by,
            writes,
            num_buckets,
        )
        return PendingCommit(self._folder, version)

    def _find_partitions(self, folder: str, version: Version) -> list[str]:
        partition_globs = [f"{name}=*" for name in version.partition_by]
        return self._folder.find("/".join([folder, *partition_globs]))


def partition_path_expr(partition_by: Sequence[str]) -> str:
    """Return a SQL expression for a row's partition path, such as `year=2024/month=1`."""
    segment_exprs = ", ".join(f"concat('{name}=', {name})" for name in partition_by)
    return f"concat_ws('/', {segment_exprs})"


def _manifest_path(number: int) -> str:
    return f"_versions/{number:08}.json"


def _collect_partitions(df: DataFrame, version: Version) -> set[str]:
    columns = version.partition_by
    partitions_df = (
        df.select(*columns).distinct().selectExpr(partition_path_expr(columns))
    )
    return {row[0] for row in collect_small(partitions_df, "partitions")}


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _cast_to_schema(df: DataFrame, version: Version) -> DataFrame:
    cast_exprs = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in version.columns.items()
    )
    return df.selectExpr(*cast_exprs)
