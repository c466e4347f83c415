"""Tests that streaming matches batch results regardless of file order, restarts and replays."""

from datetime import date

import pytest
from lanternway.plans import markets
from lanternway.sources.landing import stream_landed
from lanternway.sources.places import extract_market_places
from lanternway.sources.weather import to_stage_schema
from lanternway.storage import schema
from lanternway.streaming.weekly import WEEK_MONTH_COLUMNS, WeeklyCountsStore
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    PEDESTRIAN_FIELDS,
    land_file,
    make_landed_df,
    make_party_row,
    make_place_response,
    collect_sorted,
)


def delete_last_commit(root):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(root.glob("**/commits/[0-9]*"))
    last_commit.unlink()
    for sidecar_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        sidecar_file.unlink()


def test_weekly_stream(spark, tmp_path):
    responses_df = make_landed_df(
        spark,
        "place_responses",
        [make_place_response(1), make_place_response(2, centre=(24, 121), reach=2)],
    )
    sites_df = markets.build_market_sites(
        markets.filter_market_listings(extract_market_places(responses_df))
    )
    weekly_store = WeeklyCountsStore(spark, str(tmp_path / "weekly"))

    def run_stream():
        weekly_store.follow(
            stream_landed(spark, str(tmp_path), "accident_rows", 1), sites_df
        )
        return collect_sorted(
            weekly_store.counts.read().drop("market_lon", *WEEK_MONTH_COLUMNS)
        )

    monday = date(2024, 1, 1)
    land_file(
        tmp_path,
        "accident_rows",
        [
            make_party_row(5, APRIL, **PEDESTRIAN_FIELDS),
            make_party_row(6, APRIL, accident_time="1"),
        ],
    )
    assert run_stream() == [(lat, monday, 1, 0, APRIL) for lat in (24, 25)]

    delete_last_commit(tmp_path)
    fatal_row = make_party_row(
        1, FEBRUARY, casualties_count="死亡1;受傷0", **PEDESTRIAN_FIELDS
    )
    land_file(
        tmp_path,
        "accident_rows",
        [
            fatal_row,
            make_party_row(2, MARCH, accident_date="20240107", **PEDESTRIAN_FIELDS),
        ],
    )
    land_file(tmp_path, "accident_rows", [make_party_row(3)])
    assert run_stream() == [(lat, monday, 2, 1, FEBRUARY) for lat in (24, 25)]
