from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from lanternway.errors import JobError
from lanternway.storage.folder import StorageDirectory
from lanternway.storage.table import PendingCommit, Table
from tests.builders import make_df, collect_sorted

SCHEMA = "v STRING, year INT, month INT"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, ["year", "month"])
    seeded_table.replace(
        make_df(spark, SCHEMA, [("a", 2023, 1), ("b", 2024, 1), ("c", 2024, 2)])
    )
    return seeded_table


def test_creates_empty_table_with_schema(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).create()
    df = Table(spark, str(tmp_path)).read()
    assert df.dtypes == [("v", "string"), ("year", "int"), ("month", "int")]
    assert df.isEmpty()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(JobError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_create_preserves_existing_rows(table):
    table.create()
    assert table.read().count() == 3


def test_pending_commit_is_visible_only_after_publish(spark, table):
    snapshot_df = table.read()
    pending_commit = table.draft_replacement(make_df(spark, SCHEMA, [("z", 2025, 1)]))
    assert table.read().count() == 3
    pending_commit.publish()
    assert collect_sorted(table.read()) == [("z", 2025, 1)]
    assert snapshot_df.count() == 3


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.draft_merge(
        make_df(spark, SCHEMA, [("d", 2024, 2)]), DataFrame.union
    ).publish()
    assert collect_sorted(table.read(), "v") == [("a",), ("b",), ("c",), ("d",)]
    (superseded,) = table.superseded_folders()
    assert superseded.endswith("year=2024/month=2")


def test_empty_merge_is_noop(spark, table):
    version_before = table.current()
    table.draft_merge(make_df(spark, SCHEMA, []), DataFrame.union).publish()
    assert table.current() == version_before


def test_replace_with_empty_df_truncates_table(spark, table):
    table.replace(make_df(spark, SCHEMA, []))
    assert table.read().isEmpty()


def test_second_concurrent_commit_raises(spark, table):
    first_commit, second_commit = (
        table.draft_partitions(make_df(spark, SCHEMA, [(v, 2023, 1)])) for v in "xy"
    )
    first_commit.publish()
    with pytest.raises(JobError, match="another run"):
        second_commit.publish()
    assert collect_sorted(table.read(), "v") == [("b",), ("c",), ("x",)]


def test_change_drops_emptied_partition(spark, table):
    table.draft_change(
        make_df(spark, SCHEMA, [("a", 2023, 1)]), DataFrame.subtract
    ).publish()
    assert collect_sorted(table.read(), "v") == [("b",), ("c",)]


def test_current_returns_latest_version(spark, table):
    for version in range(2, 20):
        PendingCommit(
            StorageDirectory(spark, table.location),
            replace(table.current(), number=version),
        ).publish()
        assert table.current().number == version
