"""Market master data. A market is keyed by its centre coordinates; names are not unique."""

from pyspark.sql import DataFrame

from lanternway.functions import geo, text
from lanternway.functions.sql import with_sql_columns, literal, to_named_columns
from lanternway.operators.merge import first, pick_last, deduplicate_by_key
from lanternway.operators.ranking import with_row_number
from lanternway.operators.reuse import materialize
from lanternway.sources.places import HAS_CENTRE, VIEWPORT_COLUMNS, explode_segments

MARKET_KEY = ("market_lat", "market_lon")
CENTRE_COLUMNS = ("latitude", "longitude")
FIRST_RESPONSE_ORDER = ("first_fetched_at", "first_response_id")
LAST_RESPONSE_ORDER = ("fetched_at", "response_id")
MARKET_ATTRIBUTES = (
    "market_name",
    "region",
    "city",
    "district",
    "zipcode",
    "area_road",
    "rating",
    "map_url",
)
HOURS_COLUMNS = ("opening_time", "closing_time")

DEFAULT_VIEWPORT_OFFSET = "0.005"

# Outlying islands that are reported under the eastern region, regardless of their county.
EASTERN_ISLANDS = ("琉球", "蘭嶼", "綠島")
EAST_AND_ISLANDS = "東部與東部離島"


def island_region_override_sql(region: str, *text_columns: str) -> str:
    """Return SQL for the eastern region if any text column names one of its islands, else `region`."""
    on_island = " OR ".join(
        text.contains_any(name, EASTERN_ISLANDS) for name in text_columns
    )
    return f"IF({on_island}, {literal(EAST_AND_ISLANDS)}, {region})"


def filter_market_listings(places: DataFrame) -> DataFrame:
    """Keep the places that qualify as markets: those with centre coordinates and opening hours."""
    listings = places.filter(f"{HAS_CENTRE} AND has_hours")
    return with_sql_columns(
        listings, **dict(zip(FIRST_RESPONSE_ORDER, LAST_RESPONSE_ORDER, strict=True))
    )


def build_market_days(listings: DataFrame) -> DataFrame:
    """Build one row per market and weekday, with the earliest attributes and the latest hours."""
    return deduplicate_by_key(
        explode_segments(listings),
        [*CENTRE_COLUMNS, "business_weekday"],
        first(
            [*MARKET_ATTRIBUTES, *VIEWPORT_COLUMNS, *FIRST_RESPONSE_ORDER],
            by=FIRST_RESPONSE_ORDER,
        ),
        pick_last(
            [*HOURS_COLUMNS, *LAST_RESPONSE_ORDER],
            by=[*LAST_RESPONSE_ORDER, "period_no", "segment_no"],
        ),
    )


def build_market_sites(listings: DataFrame, *columns: str) -> DataFrame:
    """Return each market's earliest record: centre, name, the named columns, rating and viewport.

    `listings` may also be the output of `build_market_days`. A missing viewport bound defaults to a
    fixed offset from the centre.
    """
    attributes = ["market_name", *columns]
    sites = deduplicate_by_key(
        listings,
        CENTRE_COLUMNS,
        first([*attributes, "rating", *VIEWPORT_COLUMNS], FIRST_RESPONSE_ORDER),
    )

    def bound_sql(column: str, fallback_prefix: str) -> str:
        return f"coalesce({column}, try_cast({fallback_prefix} {DEFAULT_VIEWPORT_OFFSET} AS {geo.COORDINATE_TYPE}))"

    return sites.selectExpr(
        "latitude AS market_lat",
        "longitude AS market_lon",
        *attributes,
        "coalesce(rating, 0D) AS rating",
        f"{bound_sql('northeast_latitude', 'latitude +')} AS north_lat",
        f"{bound_sql('southwest_latitude', 'latitude -')} AS south_lat",
        f"{bound_sql('northeast_longitude', 'longitude +')} AS east_lon",
        f"{bound_sql('southwest_longitude', 'longitude -')} AS west_lon",
    )


def build_market_boxes(listings: DataFrame) -> DataFrame:
    """Build market sites with address columns, overriding the region for the eastern islands."""
    sites = build_market_sites(listings, "region", "city", "district", "area_road")
    return with_sql_columns(
        sites, region=island_region_override_sql("region", "market_name", "area_road")
    )


def build_market_hierarchy(market_days: DataFrame) -> DataFrame:
    """Build the selector's region/city/district/market hierarchy, numbering each level by name."""
    levels = ["region", "city", "district"]
    entries = (
        with_sql_columns(
            market_days,
            region=island_region_override_sql("region", "market_name", "area_road"),
        )
        .groupBy(*levels, "market_name")
        .agg(*to_named_columns(centres="count(DISTINCT latitude, longitude)"))
    )
    markets = materialize(
        with_row_number(entries, levels, ["market_name"], "market_no")
    )
    districts = markets.filter("market_no = 1").select(*levels)
    # Cities come from a short fixed list, so an unpartitioned window is safe.
    cities = with_sql_columns(
        districts.select("region", "city").distinct(),
        region_no="dense_rank() OVER (ORDER BY region)",
        city_no="dense_rank() OVER (PARTITION BY region ORDER BY city)",
    )
    return (
        markets.join(
            with_row_number(districts, levels[:2], ["district"], "district_no"), levels
        )
        .join(cities, levels[:2])
        .selectExpr(
            *entries.columns, "region_no", "city_no", "district_no", "market_no"
        )
    )
