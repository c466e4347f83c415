"""Read, load and query the star schema tables under a warehouse location."""

import hashlib
import math
import re
import threading
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lanternway.errors import JobError
from lanternway.functions import geo
from lanternway.functions.clock import Calendar
from lanternway.operators.fetch import collect_small
from lanternway.operators.merge import upsert, upsert_unique
from lanternway.plans.columns import (
    ENVIRONMENT,
    FIRST_REPORT_ORDER,
    LAST_REPORT_ORDER,
    PARTY_RECORD_COLUMNS,
)
from lanternway.plans.facts import Facts
from lanternway.session import run_concurrently
from lanternway.storage import schema
from lanternway.storage.folder import StorageDirectory
from lanternway.storage.layout import TableLayout
from lanternway.storage.schema import TableSpec
from lanternway.storage.table import PendingCommit, Table, Version, publish_in_order

MAX_CALENDAR_DAYS = 200_000
ROWS_IN_ONE_BUCKET = 250_000
CORES_PER_BUCKET = 8
# File size grows with the bucket count, so scale the accident table's page size too, up to a limit.
PAGE_ROWS_PER_BUCKET = 32
MAX_PAGE_ROWS = 4096
_LARGE_TABLES = (*schema.ACCIDENT_FACTS, schema.WEATHER, schema.OBSERVATIONS)


class Warehouse:
    """The tables defined in `storage.schema`, stored under `location`.

    A load rewrites only the affected partitions. New fact tables are partitioned by month, or by
    year if `by_month` is false, which suits a warehouse with only a few files of data per year.

    Accidents, environments and parties are bucketed by accident ID with the same bucket count, so
    they join without a shuffle. By default the first load determines `buckets`; 0 disables
    bucketing. Within each file, accidents are sorted along a Hilbert curve, so queries on a small
    area skip most rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        by_month: bool = True,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.progress = StorageDirectory(spark, f"{self.location}/progress")
        self._partition_depth = 2 if by_month else 1
        self._buckets = buckets
        self._chooses_buckets = buckets is None

    def table(self, spec: TableSpec, is_dealt: bool = False) -> Table:
        buckets = self.buckets() if spec in schema.ACCIDENT_FACTS else 0
        return self._table(
            spec, spec.period[: self._partition_depth], buckets, is_dealt
        )

    def buckets(self) -> int:
        """Return the fact tables' bucket count, or the planned count if no accidents are stored."""
        version = Table(
            self.spark, f"{self.location}/{schema.ACCIDENTS.name}"
        ).current()
        if version.writes:
            return version.buckets
        return self._buckets_for(0) if self._buckets is None else self._buckets

    def expect(self, rows: int) -> None:
        """Set a new warehouse's bucket count from the landed row count, unless it is already set."""
        if self._buckets is None:
            self._buckets = self._buckets_for(rows)

    def grow_buckets(self) -> None:
        """Rebucket once the target bucket count has doubled, unless the count was set explicitly.

        Doubling takes four times the rows, so all rewrites combined cost little more than the last.
        """
        if self._chooses_buckets and (current_buckets := self.buckets()):
            target_buckets = self._buckets_for(self.read(schema.PARTIES).count())
            if target_buckets >= 2 * current_buckets:
                self.rebucket(target_buckets)

    def rebucket(self, buckets: int | None = None) -> int:
        """Rewrite the fact tables with a new bucket count and return that count.

        `buckets` defaults to a count based on the current data volume. Concurrent reads remain
        correct, because joins between tables with different bucket counts fall back to a shuffle.
        """
        if buckets is None:
            buckets = self._buckets_for(self.read(schema.PARTIES).count())

        def stage_rewrite(spec: TableSpec) -> PendingCommit:
            partition_by = self.table(spec).current().partition_by
            return self._table(spec, partition_by, buckets).draft_replacement(
                self.read(spec)
            )

        tasks = (partial(stage_rewrite, spec) for spec in schema.ACCIDENT_FACTS)
        publish_in_order(run_concurrently(self.spark, *tasks))
        return buckets

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def calendar(self) -> Calendar:
        """Return the valid dates from the day dimension, or the default calendar if it is empty."""
        if not self.table(schema.DAYS).current().writes:
            return Calendar()
        days = self.read(schema.DAYS).select("accident_date")
        return Calendar.of_days(
            day for (day,) in collect_small(days, "days", MAX_CALENDAR_DAYS)
        )

    def create_tables(self) -> None:
        """Create any missing dimension and fact tables, leaving existing ones unchanged."""
        for spec in schema.DIMENSIONS_AND_FACTS:
            self.table(spec).create()

    def draft_upsert(
        self, spec: TableSpec, rows: DataFrame, is_dealt: bool = False
    ) -> PendingCommit:
        """Stage an upsert of `rows`, which must be unique by key, using the merge rules in `spec`.

        Set `is_dealt` only for a table's initial load, and only if the input is pre-partitioned so
        that each task holds complete buckets for its months.
        """
        merge_fn = partial(
            upsert_unique if spec in _LARGE_TABLES else upsert,
            key=spec.key,
            update_columns=spec.updated,
            first_by=spec.first_by,
            last_by=spec.last_by,
            stamps=spec.stamps,
        )
        return self.table(spec, is_dealt).draft_merge(rows, merge_fn)

    def draft_upserts(self, *loads: tuple[TableSpec, DataFrame]) -> list[PendingCommit]:
        """Stage upserts into several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.draft_upsert, *load) for load in loads)
        )

    def upsert(self, spec: TableSpec, rows: DataFrame) -> None:
        self.draft_upsert(spec, rows).publish()

    def facts(self) -> "StoredFacts":
        """Snapshot the fact tables, resolving accidents last to avoid orphaned party rows."""
        versions = {
            spec.name: self.table(spec).current()
            for spec in schema.ACCIDENT_FACTS[::-1]
        }
        return StoredFacts(self, versions)

    def sql(
        self,
        query: str,
        args: Mapping[str, Any] | None = None,
        extra_tables: Mapping[str, Table] | None = None,
    ) -> DataFrame:
        """Run a query on the stored tables and `extra_tables`, binding `:name` parameters to `args`.

        Tables in subdirectories are exposed under names like `quarantine_accident_rows`. Non-query
        statements and unbound parameters are rejected. Fact tables use bucketed joins.
        """
        readers = {
            spec.name.replace("/", "_"): partial(self._read_buckets, spec)
            for spec in schema.ALL_TABLES
        }
        readers |= {name: table.read for name, table in (extra_tables or {}).items()}
        tokens = {schema.DAYS.name, *re.findall(r"\w+", query.lower())}
        referenced_tables = {
            name: read() for name, read in readers.items() if name in tokens
        }
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        # Only a query is valid inside parentheses, so wrapping the statement keeps it read-only.
        escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        try:
            return self.spark.sql(
                f"WITH {ctes} (\n{escaped_query}\n)",
                dict(args or {}),
                **referenced_tables,
            )
        except AnalysisException as error:
            raise JobError(f"the query was refused: {error.getMessage()}") from error

    def _read_buckets(self, spec: TableSpec) -> DataFrame:
        table = self.table(spec)
        return table.read_buckets(table.current())

    def _buckets_for(self, rows: int) -> int:
        """Return a bucket count that scales with the square root of the row count.

        This is a trade-off: more buckets shorten tasks but produce smaller files.
        """
        min_buckets = self.spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
        return max(1, min_buckets, math.ceil(math.sqrt(rows / ROWS_IN_ONE_BUCKET)))

    def _table(
        self,
        spec: TableSpec,
        partition_by: Sequence[str],
        buckets: int,
        is_dealt: bool = False,
    ) -> Table:
        layout = TableLayout(
            bucket_by="accident_id", buckets=buckets, is_dealt=is_dealt
        )
        if spec is schema.ACCIDENTS:
            page_rows = min(
                PAGE_ROWS_PER_BUCKET * buckets or MAX_PAGE_ROWS, MAX_PAGE_ROWS
            )
            layout = TableLayout(
                [geo.hilbert_key()], page_rows, layout.bucket_by, buckets, is_dealt
            )
        return Table(
            self.spark,
            f"{self.location}/{spec.name}",
            spec.schema,
            partition_by,
            layout,
        )


class StoredFacts(Facts):
    """A snapshot of the fact tables that joins only those needed for the requested columns."""

    # Any additional join key column would make Spark shuffle the tables despite their bucketing.
    accident_key = ("accident_id",)
    party_columns = (*accident_key, *schema.ACCIDENTS.period, *PARTY_RECORD_COLUMNS)
    precomputed = party_columns

    def __init__(self, warehouse: Warehouse, versions: Mapping[str, Version]):
        self._warehouse = warehouse
        self._versions = versions
        self._tables: dict[str, DataFrame] = {}
        self._opening = threading.Lock()

    def month_marks(self) -> dict[str, str]:
        """Map each month that may have facts to a fingerprint that changes when they are written."""
        hashers = {}
        for name in sorted(self._versions):
            for partition, folder in self._versions[name].folders().items():
                for month in _list_month_partitions(partition):
                    hashers.setdefault(month, hashlib.sha256()).update(folder.encode())
        return {month: hasher.hexdigest()[:16] for month, hasher in hashers.items()}

    def in_months(self, months: Collection[str] | None) -> "StoredFacts":
        """Prune to the partitions covering `months` (keys of `month_marks`); None keeps all."""
        if months is None:
            return self
        versions = {
            name: version.only(
                {
                    p
                    for p in version.partitions()
                    if _list_month_partitions(p) & set(months)
                }
            )
            for name, version in self._versions.items()
        }
        return StoredFacts(self._warehouse, versions).during(self._times)

    def _accidents(self, columns: Sequence[str]) -> DataFrame:
        accidents = self._facts(schema.ACCIDENTS)
        if not set(columns).isdisjoint((*ENVIRONMENT, *FIRST_REPORT_ORDER)):
            duplicate_columns = (*LAST_REPORT_ORDER, *schema.ENVIRONMENTS.period)
            environments = (
                self._facts(schema.ENVIRONMENTS).drop(*duplicate_columns).hint("merge")
            )
            accidents = accidents.join(environments, list(self.accident_key))
        for dimension in (
            schema.ACCIDENT_TYPES,
            schema.ROAD_DESIGNS,
            schema.LANE_DESIGNS,
        ):
            if not set(columns).isdisjoint(dimension.key):
                accidents = accidents.join(self._read(dimension), dimension.identifier)
        return accidents

    def _parties(self, columns: Sequence[str]) -> DataFrame:
        return self._facts(schema.PARTIES)

    def _with_accidents(self, parties: DataFrame, accidents: DataFrame) -> DataFrame:
        if not self._versions[schema.PARTIES.name].buckets:
            return super()._with_accidents(parties, accidents)
        return parties.join(accidents.hint("merge"), list(self.accident_key))

    def _facts(self, spec: TableSpec) -> DataFrame:
        return self._read(spec).filter(self._times.month_test())

    def _read(self, spec: TableSpec) -> DataFrame:
        """Read a fact table at its pinned version, or a dimension at its latest version.

        Dimensions are append-only, so their latest version is compatible with any fact snapshot.
        """
        with self._opening:
            if spec.name not in self._tables:
                table = self._warehouse.table(spec)
                version = self._versions.get(spec.name) or table.current()
                self._tables[spec.name] = table.read_buckets(version)
            return self._tables[spec.name]


def _list_month_partitions(partition: str) -> set[str]:
    if "/" in partition:
        return {partition}
    return {f"{partition}/accident_month={month}" for month in range(1, 13)}
