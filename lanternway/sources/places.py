"""Parse maps API responses into market names, geometry, addresses and opening hours."""

from pyspark.sql import DataFrame

from lanternway.functions import text
from lanternway.functions.clock import WEEKDAY_NAMES
from lanternway.functions.geo import COORDINATE_TYPE
from lanternway.functions.sql import (
    array_of,
    with_sql_columns,
    case_when,
    literal,
    is_in,
    struct_of,
)
from lanternway.operators.reuse import with_pushdown_barrier
from lanternway.sources.regions import CityRegions

_POINT_TYPE = f"STRUCT<lat: {COORDINATE_TYPE}, lng: {COORDINATE_TYPE}>"
_DAY_TIME_TYPE = "STRUCT<day: INT, time: STRING>"
RESPONSE_BODY_SCHEMA = f"""
    status STRING,
    result STRUCT<
        name: STRING, rating: DOUBLE, formatted_address: STRING, url: STRING,
        geometry: STRUCT<
            location: {_POINT_TYPE}, viewport: STRUCT<northeast: {_POINT_TYPE}, southwest: {_POINT_TYPE}>>,
        opening_hours: STRUCT<periods: ARRAY<STRUCT<open: {_DAY_TIME_TYPE}, close: {_DAY_TIME_TYPE}>>>>"""

VIEWPORT_COLUMNS = (
    "northeast_latitude",
    "northeast_longitude",
    "southwest_latitude",
    "southwest_longitude",
)
HAS_CENTRE = "latitude IS NOT NULL AND longitude IS NOT NULL"

# Keywords that identify a place as a night market or a shopping district.
MARKET_KEYWORDS = ("夜市", "商圈")

# API statuses for unknown places, transient errors and permanent errors.
MISS_STATUSES = ("ZERO_RESULTS", "NOT_FOUND")
TRANSIENT_STATUSES = ("OVER_QUERY_LIMIT", "UNKNOWN_ERROR")
PERMANENT_STATUSES = ("REQUEST_DENIED", "INVALID_REQUEST")

# Placeholders for values missing from a response.
NO_URL = "未取得"
NO_ADDRESS = "無地址資訊"
NO_CITY = "無匹配縣市資訊"
NO_REGION = "無匹配地區資訊"
NO_ZIPCODE = "無匹配郵遞區號"
NO_DISTRICT = "無匹配第二、三行政區"

# Matches 3 to 6 digits that aren't a house, lane or alley number.
_ZIPCODE_PATTERN = r"(?U)(?<!N[oO]\.? ?)\d{3,6}(?! ?[號巷弄])"
# Suffixes that end the name of a county, city, road, street, section, lane or floor.
_DISTRICT_DELIMITERS = "縣市路街段巷樓"


def is_market_name(name: str) -> str:
    return text.contains_any(name, MARKET_KEYWORDS)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response as a 'hit', 'miss', 'transient_error' or 'permanent_error'."""
    status = text.parse_json("body", "status STRING") + ".status"
    outcome = case_when(
        {
            "miss": is_in("status", MISS_STATUSES),
            "transient_error": "status IS NULL OR "
            + is_in("status", TRANSIENT_STATUSES),
            "permanent_error": is_in("status", PERMANENT_STATUSES),
        },
        otherwise="hit",
    )
    return with_sql_columns(
        with_pushdown_barrier(responses, status=status), outcome=outcome
    ).drop("body")


def extract_market_places(responses: DataFrame) -> DataFrame:
    """Return one row per response that describes a market, regardless of its status.

    Each row includes the flattened geometry, the `address` and an array of opening `segments`.
    """
    places = _parse_response_bodies(responses).filter(
        is_market_name("answer.result.name")
    )
    return places.selectExpr("response_id", "fetched_at", "answer.result.*").selectExpr(
        "response_id",
        "fetched_at",
        f"{_strip_bracketed_suffix('name')} AS market_name",
        "geometry.location.lat AS latitude",
        "geometry.location.lng AS longitude",
        "geometry.viewport.northeast.lat AS northeast_latitude",
        "geometry.viewport.northeast.lng AS northeast_longitude",
        "geometry.viewport.southwest.lat AS southwest_latitude",
        "geometry.viewport.southwest.lng AS southwest_longitude",
        "rating",
        f"coalesce(url, {literal(NO_URL)}) AS map_url",
        f"replace(coalesce(formatted_address, {literal(NO_ADDRESS)}), '台', '臺') AS address",
        f"{_build_opening_segments('opening_hours.periods')} AS segments",
        f"exists(opening_hours.periods, p -> {_is_valid_period('p')}) AS has_hours",
    )


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return responses with an unparseable body or a market without centre coordinates."""
    centre = "answer.result.geometry.location"
    reason = case_when(
        {
            "unreadable_body": "answer IS NULL",
            "no_centre": is_market_name("answer.result.name")
            + f" AND ({centre}.lat IS NULL OR {centre}.lng IS NULL)",
        }
    )
    return (
        with_sql_columns(_parse_response_bodies(responses), reason=reason)
        .filter("reason IS NOT NULL")
        .drop("answer")
    )


def with_address_parts(places: DataFrame, regions: CityRegions) -> DataFrame:
    """Split `address` into `region`, `city`, `district` and `zipcode`, with placeholders if absent."""
    district = (
        f"aggregate({array_of(_DISTRICT_DELIMITERS)}, left(address, instr(address, '區')),"
        " (rest, mark) -> substring(rest, instr(rest, mark) + 1))"
    )
    zipcode = f"regexp_extract(address, {literal(_ZIPCODE_PATTERN)}, 0)"
    return with_sql_columns(
        with_sql_columns(places, city=regions.leftmost_city("address")),
        area_road=text.strip("address"),
        region=f"coalesce({regions.lookup('city', 'load_region')}, {literal(NO_REGION)})",
        city=f"coalesce(city, {literal(NO_CITY)})",
        district=f"coalesce(nullif({district}, ''), {literal(NO_DISTRICT)})",
        zipcode=f"coalesce(nullif({zipcode}, ''), {literal(NO_ZIPCODE)})",
    )


def explode_segments(places: DataFrame) -> DataFrame:
    """Return one row per place and opening segment, dropping places without opening hours."""
    segments = places.selectExpr("*", "inline(segments)").drop("segments")
    return with_sql_columns(
        segments, business_weekday=f"{array_of(WEEKDAY_NAMES['zh_tw'])}[weekday_no - 1]"
    )


def _parse_response_bodies(responses: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        responses, answer=text.parse_json("body", RESPONSE_BODY_SCHEMA)
    )


def _strip_bracketed_suffix(name: str) -> str:
    """Strip a bracketed suffix (e.g. an entrance) from a name, unless it has a market keyword."""
    bracket_pos = f"greatest(instr({name}, '('), instr({name}, '（'))"
    should_strip = f"{bracket_pos} > 0 AND NOT {is_market_name(f'substring({name}, {bracket_pos})')}"
    return text.strip(f"IF({should_strip}, left({name}, {bracket_pos} - 1), {name})")


def _build_opening_segments(periods: str) -> str:
    """Convert opening periods to numbered single-day segments, with Monday as weekday 1."""
    segment = struct_of(
        period_no="i + 1",
        segment_no="j + 1",
        weekday_no="IF(piece.day = 0, 7, piece.day)",
        opening_time="piece.opening_time",
        closing_time="piece.closing_time",
    )
    period_segments = f"transform(IF({_is_valid_period('p')}, {_split_period_by_day('p')}, array()), (piece, j) -> {segment})"
    return f"flatten(transform({periods}, (p, i) -> {period_segments}))"


def _is_valid_period(period: str) -> str:
    """Check that a period has a valid day and time at both ends, or has no closing day."""
    is_complete = " AND ".join(
        f"{boundary}.day BETWEEN 0 AND 6 AND {text.matches(f'{boundary}.time', '[0-9]{4}')}"
        for boundary in (f"{period}.open", f"{period}.close")
    )
    return f"({period} IS NOT NULL AND ({period}.close.day IS NULL OR {is_complete}))"


def _split_period_by_day(period: str) -> str:
    """Split an overnight period at midnight. A period with no closing day covers the whole week."""
    start, end = f"{period}.open", f"{period}.close"
    opening, closing = (
        f"left({boundary}.time, 2) || ':' || right({boundary}.time, 2) || ':00'"
        for boundary in (start, end)
    )

    def build_segment(
        day: str, opening: str = "'00:00:00'", closing: str = "'23:59:59'"
    ) -> str:
        return struct_of(day=day, opening_time=opening, closing_time=closing)

    before_midnight = build_segment(f"{start}.day", opening)
    after_midnight = build_segment(f"{end}.day", closing=closing)
    return f"""CASE
        WHEN {end}.day IS NULL THEN transform(sequence(0, 6), d -> {build_segment("d")})
        WHEN {end}.time = '0000' THEN array({before_midnight})
        WHEN {end}.day > {start}.day OR ({end}.day = 0 AND {start}.day <> 0)
            THEN array({before_midnight}, {after_midnight})
        ELSE array({build_segment(f"{start}.day", opening, closing)}) END"""
