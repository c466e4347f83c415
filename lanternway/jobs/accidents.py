"""Load the calendar, the dimensions and the accident, environment and party facts."""

import logging
import math
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lanternway.functions import clock, text
from lanternway.functions.sql import with_sql_columns, literal, to_named_columns
from lanternway.jobs.checks import require_rows, verify_warehouse
from lanternway.operators.fetch import collect_small, collect_aggregates
from lanternway.operators.joins import lookup_join
from lanternway.operators.reuse import materialize
from lanternway.operators.tallies import count_by_each_key
from lanternway.plans import columns
from lanternway.plans.calendar import build_calendar
from lanternway.plans.facts import PartitionedFacts, LandedFacts, ValidFacts
from lanternway.session import run_concurrently
from lanternway.sources import downloads
from lanternway.sources.accident_rows import (
    IS_VALID,
    OUTSIDE_CALENDAR,
    check_rows,
    get_invalid_rows,
)
from lanternway.sources.landing import ACCIDENT_FIELDS
from lanternway.storage import schema
from lanternway.storage.dealing import SLICE_COLUMNS, prepare_facts, with_slice_columns
from lanternway.storage.schema import TableSpec
from lanternway.storage.table import PendingCommit, publish_in_order
from lanternway.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FILES_PER_BATCH = 5000
DIMENSIONS = (schema.ACCIDENT_TYPES, schema.ROAD_DESIGNS, schema.LANE_DESIGNS)

_DELIVERY_TIMESTAMP_TABLES = (schema.ACCIDENTS, schema.REJECTED_ROWS, schema.DOWNLOADS)
_DOWNLOAD_ORDER = ("row_id", "member_no", "record_no")
# Raw fields that only the quarantine table stores. Facts use typed time and location columns.
_QUARANTINE_ONLY_COLUMNS = (
    "accident_year",
    "accident_month",
    "accident_date",
    "accident_time",
    "longitude",
    "latitude",
    "police_department",
    "accident_location",
    "cause_analysis_major_primary",
    "cause_analysis_minor_primary",
)
_ACCIDENT_RECORD_COLUMNS = (
    "accident_id",
    *schema.ACCIDENTS.period,
    *columns.ACCIDENT_KEY,
    "day_id",
    *columns.TYPE_ATTRIBUTES,
    *columns.CASUALTIES,
    *columns.LAST_REPORT_ORDER,
)


def load_calendar(
    warehouse: Warehouse,
    activities: DataFrame,
    start: date | str = clock.FIRST_DAY,
    end: date | str = clock.LAST_DAY,
    language: str = "zh_tw",
) -> None:
    """Create the tables and upsert the calendar. For existing days, only update the weekday name."""
    days = build_calendar(activities, start, end, language)
    warehouse.create_tables()
    warehouse.upsert(schema.DAYS, days)


def load_dimension(
    warehouse: Warehouse, dimension: TableSpec, landed: DataFrame
) -> None:
    """Upsert the attribute combinations of valid rows into a dimension. Existing ids never change."""
    facts = LandedFacts(landed, calendar=warehouse.calendar())
    warehouse.upsert(
        dimension, _with_surrogate_keys(facts.combinations(*dimension.key), dimension)
    )


def load_accidents(warehouse: Warehouse, landed: DataFrame) -> None:
    """Load only the accident facts and their type dimension, which is all the weather jobs need."""
    type_spec = schema.ACCIDENT_TYPES
    valid_df = check_rows(landed, warehouse.calendar()).filter(IS_VALID)
    facts = prepare_facts(warehouse, valid_df, ("row_id",))
    records = _build_accident_records(facts)
    commits = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.draft_upsert, type_spec, _build_dimension_rows(type_spec, records)
        ),
        partial(_prepare_fact_upsert, warehouse, facts, schema.ACCIDENTS, records),
    )
    publish_in_order(commits)


def load_rows(
    warehouse: Warehouse, landed: DataFrame, landing_order: Sequence[str] = ("row_id",)
) -> None:
    """Merge a batch of landed rows into the star schema, and quarantine the invalid ones.

    Stored records track their source rows, so batches can be loaded in any order and replayed.
    Tables are written concurrently but published in order, so readers never see a dangling foreign
    key. Each write scans its own columns of `landed`, which should therefore be backed by storage.
    """
    load_checked(warehouse, check_rows(landed, warehouse.calendar()), landing_order)


def load_checked(
    warehouse: Warehouse, checked: DataFrame, landing_order: Sequence[str] = ("row_id",)
) -> None:
    """Like `load_rows`, for stored or checkpointed rows already validated by `check_rows`."""
    valid_df = checked.filter(IS_VALID)
    slice_counts, *dimension_counts = count_by_each_key(
        with_slice_columns(valid_df), SLICE_COLUMNS, *(spec.key for spec in DIMENSIONS)
    )
    facts = prepare_facts(warehouse, valid_df, landing_order, slice_counts)

    def prepare_quarantine() -> list[PendingCommit]:
        invalid_df = get_invalid_rows(checked, landing_order)
        rejected_df = with_sql_columns(
            invalid_df.select(
                *schema.REJECTED_ROWS.key, "reason", *ACCIDENT_FIELDS
            ).distinct(),
            delivery_year="year(delivered_at)",
        )
        # These wide rows span few years, so write them with the partitioning from deduplication.
        is_prepartitioned = isinstance(facts, PartitionedFacts)
        return [
            warehouse.draft_upsert(schema.REJECTED_ROWS, rejected_df, is_prepartitioned)
        ]

    def prepare_dimensions() -> list[PendingCommit]:
        upserts = (
            (
                spec,
                _with_surrogate_keys(
                    ValidFacts(counts_df).combinations(*spec.key), spec
                ),
            )
            for spec, counts_df in zip(DIMENSIONS, dimension_counts)
        )
        return warehouse.draft_upserts(*upserts)

    def prepare_accidents_and_environments() -> list[PendingCommit]:
        records = _build_accident_records(
            facts, *columns.ENVIRONMENT, *columns.FIRST_REPORT_ORDER
        )
        prepare_upsert = partial(
            _prepare_fact_upsert, warehouse, facts, records=records
        )
        specs = (schema.ACCIDENTS, schema.ENVIRONMENTS)
        return run_concurrently(
            warehouse.spark, *(partial(prepare_upsert, spec) for spec in specs)
        )

    def prepare_parties() -> list[PendingCommit]:
        records = facts.parties(
            "accident_id", *schema.PARTIES.period, *columns.PARTY_RECORD_COLUMNS
        )
        return [_prepare_fact_upsert(warehouse, facts, schema.PARTIES, records)]

    steps = (
        prepare_quarantine,
        prepare_dimensions,
        prepare_accidents_and_environments,
        prepare_parties,
    )
    publish_in_order(chain.from_iterable(run_concurrently(warehouse.spark, *steps)))


def backfill(
    warehouse: Warehouse,
    landed: DataFrame,
    activities: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    language: str = "zh_tw",
) -> int:
    """Backfill historical landed rows in batches of files and return the number of batches.

    Each batch is validated once and staged, then all are merged together, so the tables are written
    once regardless of the batch count. A rerun resumes where the previous run stopped. Files whose
    rows have changed since then are reprocessed.
    """
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    require_rows(landed, "accident rows")
    fingerprint = "xxhash64(count(*), min(row_id), max(row_id), max(delivered_at))"
    row_count, files, _ = run_concurrently(
        warehouse.spark,
        landed.count,
        partial(
            materialize,
            landed.groupBy("source_file").agg(
                *to_named_columns(fingerprint=fingerprint)
            ),
        ),
        partial(load_calendar, warehouse, activities, language=language),
    )
    warehouse.expect(row_count)
    (file_count,) = collect_aggregates(
        _filter_unloaded_files(warehouse, files), "count(*)"
    )
    batch_count = math.ceil(file_count / files_per_batch)
    for _ in range(batch_count):
        batch = (
            _filter_unloaded_files(warehouse, files)
            .orderBy("source_file")
            .limit(files_per_batch)
        )
        _stage_batch(warehouse, landed, materialize(batch))
    _merge_staged_batches(warehouse)
    verify_warehouse(warehouse)
    return batch_count


def _filter_unloaded_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return files.join(warehouse.read(schema.LOADED_FILES), files.columns, "left_anti")


def _stage_batch(warehouse: Warehouse, landed: DataFrame, files: DataFrame) -> None:
    file_count, first_file, last_file = collect_aggregates(
        files, "count(*)", "min(source_file)", "max(source_file)"
    )
    # The range filter is pushed down to the scan; the semi join keeps exactly this batch's files.
    in_range_df = landed.filter(col("source_file").between(first_file, last_file))
    batch_df = in_range_df.join(broadcast(files), "source_file", "left_semi")
    batch_name = f"batches/{uuid.uuid4().hex}"
    # Days are never removed from the calendar, so a row that is valid now will never be quarantined.
    null_if_valid = {
        field: f"IF({IS_VALID}, NULL, {field})" for field in _QUARANTINE_ONLY_COLUMNS
    }
    writer = with_sql_columns(check_rows(batch_df), **null_if_valid).write.option(
        "compression", "zstd"
    )
    _, loaded_files_commit = run_concurrently(
        warehouse.spark,
        partial(writer.parquet, f"{warehouse.progress.location}/{batch_name}"),
        partial(warehouse.draft_upsert, schema.LOADED_FILES, files),
    )
    warehouse.progress.write_note(
        f"{batch_name}.staged", {"files": file_count, "last_file": last_file}
    )
    loaded_files_commit.publish()
    log.info("staged %d files, up to %s", file_count, last_file)


def _merge_staged_batches(warehouse: Warehouse) -> None:
    progress = warehouse.progress
    staged = (
        marker.removesuffix(".staged") for marker in progress.find("batches/*.staged")
    )
    if pending := [name for name in staged if not progress.has(f"{name}.merged")]:
        checked = warehouse.spark.read.parquet(
            *(f"{progress.location}/{name}" for name in pending)
        )
        # Validate dates against the current calendar, regardless of when the batches were staged.
        checked = with_sql_columns(
            checked, in_calendar=warehouse.calendar().covers("accident_at")
        )
        load_checked(warehouse, checked, ("row_id",))
    for name in pending:
        progress.write_note(f"{name}.merged", True)


def extend_calendar(
    warehouse: Warehouse,
    activities: DataFrame,
    start: date | str,
    end: date | str,
    language: str = "zh_tw",
) -> None:
    """Add the missing days of a date range and load the quarantined rows that it now covers.

    Those rows are loaded first, then recorded as released, and only then deleted from the
    quarantine table, so an interrupted run is safe to retry.
    """
    days = build_calendar(activities, start, end, language)
    missing_days = materialize(
        days.join(warehouse.read(schema.DAYS), "accident_date", "left_anti")
    )
    if not missing_days.isEmpty():
        warehouse.upsert(schema.DAYS, missing_days)

    quarantine = warehouse.table(schema.REJECTED_ROWS)
    out_of_range_df = quarantine.read().filter(f"reason = {literal(OUTSIDE_CALENDAR)}")
    order_exprs = {
        name: f"coalesce(try_cast(split_part(position, ':', {index}) AS BIGINT), 0)"
        for index, name in enumerate(_DOWNLOAD_ORDER, start=1)
    }
    released_df = materialize(
        check_rows(
            with_sql_columns(out_of_range_df, **order_exprs), warehouse.calendar()
        ).filter(IS_VALID)
    )
    if released_df.isEmpty():
        return

    def delete_rows(target_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
        return target_df.join(deletes_df, schema.REJECTED_ROWS.key, "left_anti")

    load_checked(warehouse, released_df, _DOWNLOAD_ORDER)
    verify_warehouse(warehouse, _collect_years(released_df))
    warehouse.upsert(schema.RELEASED_ROWS, released_df)
    quarantine.draft_change(released_df, delete_rows).publish()


def refresh(
    warehouse: Warehouse, landed: DataFrame, csv_headers: DataFrame
) -> datetime:
    """Merge downloads into the warehouse and return their latest `delivered_at`.

    Previously unseen downloads form one new delivery, so downloads can accumulate and a later one
    still overrides an earlier one. Any delivery whose load was interrupted is completed first.
    """
    key = list(schema.DOWNLOADS.key)
    landed = downloads.with_checksum(require_rows(landed, "downloads"))
    download_keys = materialize(landed.select(*key).distinct())
    _register_delivery(
        warehouse,
        download_keys.join(warehouse.read(schema.DOWNLOADS), key, "left_anti"),
    )

    registered_df = warehouse.read(schema.DOWNLOADS).join(
        download_keys, key, "left_semi"
    )
    deliveries = sorted(
        collect_small(registered_df.select("delivered_at").distinct(), "deliveries")
    )
    for (delivered_at,) in deliveries:
        marker = f"deliveries/{delivered_at:%Y%m%dT%H%M%S.%f}.merged"
        if not warehouse.progress.has(marker):
            delivery_df = registered_df.filter(
                f"delivered_at = TIMESTAMP_NTZ'{delivered_at}'"
            )
            _load_delivery(
                warehouse,
                lookup_join(landed, delivery_df, key),
                csv_headers,
                delivered_at,
            )
            warehouse.progress.write_note(marker, True)
    return deliveries[-1].delivered_at


def _register_delivery(warehouse: Warehouse, new_downloads: DataFrame) -> None:
    """Timestamp new downloads with their latest landing time, but after every existing delivery."""
    (landed_at,) = collect_aggregates(new_downloads, "max(landed_at)")
    if landed_at is None:
        return
    timestamp_dfs = (
        warehouse.read(spec).select("delivered_at")
        for spec in _DELIVERY_TIMESTAMP_TABLES
    )
    (last_delivered_at,) = collect_aggregates(
        reduce(DataFrame.union, timestamp_dfs), "max(delivered_at)"
    )
    delivered_at = max(
        landed_at, (last_delivered_at or datetime.min) + timedelta(seconds=1)
    )
    warehouse.upsert(
        schema.DOWNLOADS,
        with_sql_columns(new_downloads, delivered_at=f"TIMESTAMP_NTZ'{delivered_at}'"),
    )


def _load_delivery(
    warehouse: Warehouse,
    landed: DataFrame,
    csv_headers: DataFrame,
    delivered_at: datetime,
) -> None:
    parsed_df = with_sql_columns(
        downloads.parse_downloads(landed, csv_headers),
        row_id="download_id",
        delivered_at=f"TIMESTAMP_NTZ'{delivered_at}'",
    )
    checked = materialize(check_rows(parsed_df, warehouse.calendar()))
    invalid_files = downloads.build_file_report(checked).filter(
        "coalesce(problem, missing_columns) IS NOT NULL"
    )
    rows = checked.filter("record_no > 0")
    years, *_ = run_concurrently(
        warehouse.spark,
        partial(_collect_years, rows),
        partial(warehouse.upsert, schema.REJECTED_FILES, invalid_files),
        partial(load_checked, warehouse, rows, _DOWNLOAD_ORDER),
    )
    verify_warehouse(warehouse, years)


def _collect_years(checked: DataFrame) -> list[int]:
    years = checked.filter(IS_VALID).selectExpr("year(accident_at)").distinct()
    return [year for (year,) in collect_small(years, "years")]


def _build_accident_records(facts: LandedFacts, *extra_columns: str) -> DataFrame:
    accidents = materialize(facts.accidents(*_ACCIDENT_RECORD_COLUMNS, *extra_columns))
    return with_sql_columns(accidents, weather_record_id=str(schema.NO_WEATHER_ID))


def _prepare_fact_upsert(
    warehouse: Warehouse, facts: LandedFacts, spec: TableSpec, records: DataFrame
) -> PendingCommit:
    rows = _with_surrogate_keys(
        records, *(dim for dim in DIMENSIONS if dim.identifier in spec.references)
    )
    return warehouse.draft_upsert(
        spec, rows, is_dealt=isinstance(facts, PartitionedFacts)
    )


def _build_dimension_rows(dimension: TableSpec, rows: DataFrame) -> DataFrame:
    return _with_surrogate_keys(rows.selectExpr(*dimension.key).distinct(), dimension)


def _with_surrogate_keys(rows: DataFrame, *dimensions: TableSpec) -> DataFrame:
    """Derive surrogate keys from the attributes, so facts get their foreign keys without a join."""
    return with_sql_columns(
        rows, **{spec.identifier: text.surrogate_key(*spec.key) for spec in dimensions}
    )
