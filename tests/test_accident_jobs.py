"""Tests for star schema loads: batching, interruptions, reruns and post-load checks."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanternway.errors import EmptyInputError, JobError
from lanternway.jobs import accidents
from lanternway.jobs.markets import load_markets
from lanternway.queries.accidents import accident_refresh
from lanternway.sources.weather import to_stage_schema
from lanternway.storage import schema
from lanternway.storage.table import PendingCommit
from tests.builders import (
    APRIL,
    HEADERS,
    make_csv_bytes,
    make_download,
    make_landed_df,
    make_party_row,
    make_regions,
    collect_sorted,
)
from tests.deliveries import ROWS, assert_facts_match

NINE_AM = "2024-01-01T09:00"


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that interrupts before a table's given (or next) version commits."""
    original_publish = PendingCommit.publish

    @contextmanager
    def interrupt_before_commit(spec, version=None):
        def publish_or_interrupt(commit):
            if commit.folder.location.endswith(spec.name) and commit.version:
                if version in (None, commit.version.number):
                    raise InterruptedError
            original_publish(commit)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PendingCommit, "publish", publish_or_interrupt)
            yield

    return interrupt_before_commit


def versions(warehouse):
    return [warehouse.table(spec).current() for spec in schema.ALL_TABLES]


def test_calendar_reload_updates_only_weekday_names(spark, warehouse):
    activities_df = make_landed_df(
        spark, "national_activities", [(date(2024, 1, 5), "燈節")]
    )
    accidents.load_calendar(warehouse, activities_df, "2024-01-04", "2024-01-05")
    accidents.load_calendar(
        warehouse, activities_df.limit(0), "2024-01-05", "2024-01-06", "en"
    )
    assert collect_sorted(warehouse.read(schema.DAYS).drop("accident_date")) == [
        (20240104, "星期四", 0, "無特殊活動"),
        (20240105, "Friday", 1, "燈節"),
        (20240106, "Saturday", 1, "無特殊活動"),
    ]
    assert all(warehouse.table(spec).current().number for spec in schema.STAR_TABLES)
    holidays_df = warehouse.sql(
        "SELECT day_id FROM dim_day WHERE national_activity = :name", {"name": "燈節"}
    )
    assert collect_sorted(holidays_df) == [(20240105,)]


def test_sql_binds_parameters_safely_and_is_read_only(spark, warehouse):
    accidents.load_calendar(warehouse, make_landed_df(spark, "national_activities"))
    # Synthetic value that mimics a SQL injection attempt.
    value = "x' OR '1'='1'; DROP TABLE dim_day; -- ${spark.master} {dim_day} :other \\"
    query = "WITH one AS (SELECT min(day_id) AS day FROM DIM_DAY) SELECT day, '{a}', :v FROM one;"
    assert collect_sorted(warehouse.sql(query, {"v": value})) == [
        (20210101, "{a}", value)
    ]
    assert warehouse.sql("SELECT * FROM quarantine_accident_rows -- none yet").isEmpty()
    for invalid_sql in (
        "SELECT :missing",
        "DROP TABLE dim_day",
        "INSERT INTO dim_day TABLE dim_day",
    ):
        with pytest.raises(JobError, match="refused"):
            warehouse.sql(invalid_sql)


def test_backfill_resumes_after_interrupted_staging_or_merge(
    spark, warehouse, stopped_before
):
    inputs = make_landed_df(spark, "accident_rows", ROWS), make_landed_df(
        spark, "national_activities"
    )
    with stopped_before(schema.LOADED_FILES, version=2):
        accidents.backfill(warehouse, *inputs, files_per_batch=2)
    with stopped_before(schema.PARTIES):
        accidents.backfill(warehouse, *inputs, files_per_batch=1)

    assert accidents.backfill(warehouse, *inputs) == 0
    assert_facts_match(warehouse, ROWS)
    rejected_df = warehouse.read(schema.REJECTED_ROWS)
    assert collect_sorted(rejected_df, "position", "reason") == [("5", "bad_latitude")]
    assert warehouse.read(schema.ROAD_DESIGNS).count() == 2

    extended_rows = [
        *ROWS,
        make_party_row(6, APRIL, source_file="b", party_sequence="3"),
    ]
    assert (
        accidents.backfill(
            warehouse, make_landed_df(spark, "accident_rows", extended_rows), inputs[1]
        )
        == 1
    )
    assert_facts_match(warehouse, extended_rows)


def test_backfill_validates_and_merges_each_batch_once(spark, warehouse, monkeypatch):
    rows = [
        make_party_row(i, source_file=f"{i % 20:02}", accident_time=str(i))
        for i in range(40)
    ]
    check_rows, calls = accidents.check_rows, []
    monkeypatch.setattr(
        accidents, "check_rows", lambda *args: calls.append(1) or check_rows(*args)
    )
    inputs = make_landed_df(spark, "accident_rows", rows), make_landed_df(
        spark, "national_activities"
    )
    assert accidents.backfill(warehouse, *inputs, files_per_batch=1) == len(calls) == 20

    def count_written_rows(directory):
        files = Path(warehouse.location, directory).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    assert (
        count_written_rows(schema.PARTIES.name)
        == count_written_rows("progress/batches")
        == 40
    )


def test_calendar_spans_exclude_gaps(spark, warehouse):
    for start, end in (("2020-01-01", "2020-01-02"), ("2030-05-05", "2030-05-05")):
        accidents.load_calendar(
            warehouse, make_landed_df(spark, "national_activities"), start, end
        )
    expected_spans = (date(2020, 1, 1), date(2020, 1, 2)), (
        date(2030, 5, 5),
        date(2030, 5, 5),
    )
    assert warehouse.calendar().spans == expected_spans


def test_refresh_prefers_later_download_when_both_are_present(
    spark, warehouse, stopped_before
):
    original = make_download(
        1,
        "csv",
        make_csv_bytes([make_party_row(0), make_party_row(0, latitude="north")]),
    )
    correction = make_download(
        2, "csv", make_csv_bytes([make_party_row(0, casualties_count="死亡1;受傷1")])
    )

    def refresh(*downloads):
        headers_df = make_landed_df(spark, "csv_headers", HEADERS)
        accidents.refresh(
            warehouse,
            make_landed_df(spark, "accident_downloads", downloads),
            headers_df,
        )

    accidents.load_calendar(warehouse, make_landed_df(spark, "national_activities"))
    with stopped_before(schema.PARTIES):
        refresh(original)
    refresh(original, correction)
    assert collect_sorted(warehouse.read(schema.ACCIDENTS), "death_count") == [(1,)]
    assert warehouse.read(schema.PARTIES).count() == 1
    assert collect_sorted(warehouse.read(schema.REJECTED_ROWS), "position") == [
        ("1:0:2",)
    ]


def test_backfill_rejects_empty_input(spark, warehouse):
    with pytest.raises(EmptyInputError):
        accidents.backfill(
            warehouse,
            make_landed_df(spark, "accident_rows"),
            make_landed_df(spark, "national_activities"),
        )
