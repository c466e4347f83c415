"""Tests for place response parsing and the market table, using valid and malformed mock data."""

from decimal import Decimal

import pytest

from lanternway.jobs.markets import load_markets
from lanternway.plans import markets, quality
from lanternway.sources import places
from lanternway.storage import schema
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    make_landed_df,
    period,
    make_place_response,
    make_regions,
    collect_sorted,
)

NAME_CASES = {
    " 甲夜市 (東口)": "甲夜市",
    "甲夜市(舊址)（停車場）": "甲夜市(舊址)",
    "公園（乙商圈）": "公園（乙商圈）",
    "丙夜市\u3000": "丙夜市",
}
ADDRESS_CASES = {
    "987台甲市月湖區丁里三路": ("北部", "臺甲市", "月湖區", "987"),
    "丙港市柳市區乙山縣路1234號": ("南部", "丙港市", "柳市區", "123"),
    "乙山縣某鄉一路三段工業區旁 173 號": (
        "東部",
        "乙山縣",
        "工業區",
        places.NO_ZIPCODE,
    ),
    "No. 123, 1234567": (
        places.NO_REGION,
        places.NO_CITY,
        places.NO_DISTRICT,
        "123456",
    ),
    None: (places.NO_REGION, places.NO_CITY, places.NO_DISTRICT, places.NO_ZIPCODE),
}


@pytest.fixture
def parsed(spark):
    return lambda rows: places.extract_market_places(
        make_landed_df(spark, "place_responses", rows)
    )


def test_strips_trailing_parenthetical_notes_from_names(parsed):
    places_df = parsed(
        make_place_response(i, name) for i, name in enumerate([*NAME_CASES, "公園"])
    )
    assert collect_sorted(places_df, "response_id", "market_name") == list(
        enumerate(NAME_CASES.values())
    )


def test_parses_address_components(spark, parsed):
    places_df = parsed(
        make_place_response(i, formatted_address=address)
        for i, address in enumerate(ADDRESS_CASES)
    )
    addresses_df = places.with_address_parts(places_df, make_regions(spark))
    address_parts = collect_sorted(
        addresses_df, "response_id", "region", "city", "district", "zipcode"
    )
    assert [row[1:] for row in address_parts] == list(ADDRESS_CASES.values())


def test_explodes_periods_into_weekday_segments(parsed):
    periods = [
        period(0, "1600", 1, "0200"),
        period(6, "1700", 0, "0100"),
        period(6, "1600", 0, "0000"),
        period(3, "2200", 2, "0300"),
        period(1, "1600", 2, None),
        period(None, "1600", 2, "2000"),
    ]
    rows = [
        make_place_response(1, periods=periods),
        make_place_response(2, periods=[period(0, "0000")]),
        make_place_response(3, periods=[]),
    ]
    columns = (
        "response_id",
        "period_no",
        "segment_no",
        "business_weekday",
        *markets.HOURS_COLUMNS,
    )
    assert collect_sorted(places.explode_segments(parsed(rows)), *columns) == [
        (1, 1, 1, "星期日", "16:00:00", "23:59:59"),
        (1, 1, 2, "星期一", "00:00:00", "02:00:00"),
        (1, 2, 1, "星期六", "17:00:00", "23:59:59"),
        (1, 2, 2, "星期日", "00:00:00", "01:00:00"),
        (1, 3, 1, "星期六", "16:00:00", "23:59:59"),
        (1, 4, 1, "星期三", "22:00:00", "03:00:00"),
        *(
            (2, 1, segment_no, f"星期{day}", "00:00:00", "23:59:59")
            for segment_no, day in enumerate("日一二三四五六", 1)
        ),
    ]


def test_accepts_only_well_formed_json_objects(spark, parsed):
    body = make_place_response(0)[3]
    malformed_bodies = [
        None,
        "",
        body[:-1],
        body[:-30],
        body + " x",
        body.replace('"', "'"),
        f"[{body}]",
    ]
    rows = [(i, MARCH, "甲夜市", text) for i, text in enumerate(malformed_bodies)]
    rows.append(
        make_place_response(
            9, centre=(25.0000005, 121.0000004), rating="good", fetched_at=MARCH
        )
    )
    assert collect_sorted(
        parsed(rows), "response_id", "latitude", "longitude", "rating"
    ) == [(9, Decimal("25.000001"), Decimal(121), None)]
    quality_df = quality.compute_lookup_quality(
        make_landed_df(spark, "place_responses", rows)
    )
    assert collect_sorted(quality_df, "hits", "transient_errors", "passed") == [
        (1, len(malformed_bodies), False)
    ]


def test_crawl_passes_quality_check_with_miss_rate_up_to_half(spark):
    statuses = [
        (FEBRUARY, "OK"),
        (FEBRUARY, "NOT_FOUND"),
        (MARCH, "ZERO_RESULTS"),
        (APRIL, "REQUEST_DENIED"),
    ]
    rows = [
        (i, day, "x", f'{{"status": "{status}"}}')
        for i, (day, status) in enumerate(statuses)
    ]
    quality_df = quality.compute_lookup_quality(
        make_landed_df(spark, "place_responses", rows)
    )
    assert collect_sorted(quality_df, "month(crawl_date)", "passed") == [
        (2, True),
        (3, False),
        (4, False),
    ]


def test_boxes_fill_missing_viewport_bounds_and_assign_islands_to_east_region(
    spark, parsed
):
    geometry = {
        "location": {"lat": 22, "lng": 120},
        "viewport": {"northeast": {"lat": 21}},
    }
    rows = [
        make_place_response(1, "無營業夜市", (22, 120), periods=[]),
        make_place_response(2, "小琉球夜市", geometry=geometry),
    ]
    listings_df = places.with_address_parts(
        markets.filter_market_listings(parsed(rows)), make_regions(spark)
    )
    (box,) = markets.build_market_boxes(listings_df).collect()
    assert (box.market_name, box.region, box.rating) == (
        "小琉球夜市",
        "東部與東部離島",
        0,
    )
    assert tuple(map(float, box[-4:])) == (21, 21.995, 120.005, 119.995)


def test_upserts_out_of_order_crawls_and_updates_only_hours(spark, warehouse):
    older_crawl = [
        make_place_response(5, "舊名夜市"),
        (6, FEBRUARY, "x", "{"),
        make_place_response(7, geometry={}),
    ]
    newer_crawl = [
        make_place_response(
            1, "新名夜市", periods=[period(1, "1800", 2, "0100")], fetched_at=MARCH
        )
    ]
    for crawl, loaded_at in (
        (newer_crawl, FEBRUARY),
        (older_crawl, MARCH),
        (newer_crawl, APRIL),
    ):
        load_markets(
            warehouse,
            make_landed_df(spark, "place_responses", crawl),
            make_regions(spark),
            loaded_at,
        )
    columns = (
        "business_weekday",
        "market_name",
        *markets.HOURS_COLUMNS,
        "created_on",
        "updated_on",
    )
    assert collect_sorted(warehouse.read(schema.MARKETS), *columns) == [
        ("星期一", "舊名夜市", "18:00:00", "23:59:59", FEBRUARY, APRIL),
        ("星期二", "新名夜市", "00:00:00", "01:00:00", FEBRUARY, APRIL),
    ]
    quarantined = collect_sorted(
        warehouse.read(schema.REJECTED_PLACES), "response_id", "reason"
    )
    assert quarantined == [(6, "unreadable_body"), (7, "no_centre")]


def test_rejects_body_with_trailing_content_after_json(spark):
    *metadata, body = make_place_response(0)
    # The non-whitespace suffixes are synthetic corruptions created for this test.
    suffixes = ["", " \n", "]", "] garbage", "}", ",1]", ',"end":0}', " {}"]
    rows = [(i, *metadata[1:], body + suffix) for i, suffix in enumerate(suffixes)]
    responses_df = make_landed_df(spark, "place_responses", rows)
    assert collect_sorted(
        places.extract_market_places(responses_df), "response_id"
    ) == [(0,), (1,)]
    quarantined = collect_sorted(
        places.get_invalid_responses(responses_df), "response_id", "reason"
    )
    assert quarantined == [(i, "unreadable_body") for i in range(2, 8)]
    assert collect_sorted(
        quality.compute_lookup_quality(responses_df), "transient_errors"
    ) == [(6,)]
