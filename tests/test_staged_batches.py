"""Tests for batches staged during a backfill, using synthetic rows."""

from lanternway.jobs.accidents import backfill
from lanternway.storage import schema
from tests.builders import make_landed_df, make_party_row, collect_sorted
from tests.deliveries import assert_facts_match


def test_raw_fields_are_staged_only_for_rejected_rows(spark, warehouse):
    rows = [
        make_party_row(1, accident_location="甲路"),
        make_party_row(2, accident_location="乙路", accident_date="20200101"),
    ]
    backfill(
        warehouse,
        make_landed_df(spark, "accident_rows", rows),
        make_landed_df(spark, "national_activities"),
    )
    staged_df = spark.read.parquet(f"{warehouse.progress.location}/batches/*/*.parquet")
    fields = ("accident_location", "accident_date", "latitude")
    assert collect_sorted(staged_df, *fields) == [
        (None, None, None),
        ("乙路", "20200101", "25.0"),
    ]
    assert collect_sorted(warehouse.read(schema.REJECTED_ROWS), *fields) == [
        ("乙路", "20200101", "25.0")
    ]
    assert_facts_match(warehouse, rows)
