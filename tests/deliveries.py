"""Synthetic deliveries with corrections, and assertions on the resulting warehouse facts."""

from lanternway.plans import columns
from lanternway.plans.facts import LandedFacts
from tests.builders import (
    FEBRUARY,
    MARCH,
    make_landed_df,
    make_party_row,
    collect_sorted,
)

# File names sort in reverse delivery order, so batches process corrections before originals.
ROWS = [
    make_party_row(
        1,
        FEBRUARY,
        source_file="c",
        light_condition="日",
        hit_and_run="是",
        road_form_major="路口",
    ),
    make_party_row(2, FEBRUARY, source_file="c", accident_date="20230505"),
    make_party_row(
        3,
        MARCH,
        source_file="b",
        weather_condition="雨",
        casualties_count="死亡1;受傷1",
    ),
    make_party_row(
        4, MARCH, source_file="a", party_sequence="2", casualties_count="死亡9;受傷9"
    ),
    make_party_row(5, MARCH, source_file="a", latitude="north"),
]
ACCIDENT_COLUMNS = (
    "accident_id",
    *columns.TYPE_ATTRIBUTES,
    *columns.CASUALTIES,
    *columns.ENVIRONMENT,
)
PARTY = ("row_hash", *columns.PARTY_COLUMNS)


def assert_facts_match(warehouse, rows):
    """Assert that the warehouse facts match a full recompute from `rows` in a single batch."""
    actual = warehouse.facts()
    expected = LandedFacts(make_landed_df(warehouse.spark, "accident_rows", rows))
    assert collect_sorted(actual.accidents(*ACCIDENT_COLUMNS)) == collect_sorted(
        expected.accidents(*ACCIDENT_COLUMNS)
    )
    assert collect_sorted(actual.parties(*PARTY)) == collect_sorted(
        expected.parties(*PARTY)
    )
