"""Queries that build the night market table from directory pages and place lookups."""

from pyspark.sql import DataFrame, SparkSession

from lanternway.jobs.checks import require_rows
from lanternway.jobs.extracts import export_market_directory
from lanternway.jobs.markets import load_markets
from lanternway.plans import markets, quality
from lanternway.queries import inputs
from lanternway.session import new_scratch_location
from lanternway.sources import pages, places
from lanternway.sources.landing import read_landed
from lanternway.sources.regions import CityRegions
from lanternway.storage import schema


def market_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory's markets with city, region and address, and export them as CSV."""
    return export_market_directory(
        read_landed(spark, data_dir, "market_pages"),
        inputs.read_regions(spark, data_dir),
        new_scratch_location(spark, "market-directory"),
    )


def place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, geometry, rating and map URL of each lookup result that is a market."""
    return inputs.read_market_places(spark, data_dir).select(
        "response_id",
        "market_name",
        *markets.CENTRE_COLUMNS,
        *places.VIEWPORT_COLUMNS,
        "rating",
        "map_url"
    )


def market_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each market address into region, city, district and zip code."""
    parsed_addresses = places.with_address_parts(
        inputs.read_market_places(spark, data_dir), inputs.read_regions(spark, data_dir)
    )
    return parsed_addresses.select(
        "response_id", "area_road", "region", "city", "district", "zipcode"
    )


def market_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's opening periods into segments that each fall within a single weekday."""
    segments = places.explode_segments(inputs.read_market_places(spark, data_dir))
    return segments.select(
        "response_id",
        "period_no",
        "segment_no",
        "business_weekday",
        *markets.HOURS_COLUMNS
    )


def lookup_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count place lookup misses and errors per crawl, and flag whether the crawl is reliable."""
    responses = read_landed(spark, data_dir, "place_responses")
    return quality.compute_lookup_quality(require_rows(responses, "place responses"))


def directory_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed market's lookup succeeded, failed or was never attempted."""
    directory = pages.extract_market_directory(
        read_landed(spark, data_dir, "market_pages"), CityRegions()
    )
    responses = read_landed(spark, data_dir, "place_responses")
    return quality.compute_directory_lookup_coverage(directory, responses)


def market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the market table, with one row per market and weekday."""
    warehouse = inputs.create_warehouse(spark)
    responses = read_landed(spark, data_dir, "place_responses")
    load_markets(warehouse, responses, inputs.read_regions(spark, data_dir))
    audit_columns = (
        "created_on",
        "updated_on",
        *markets.FIRST_RESPONSE_ORDER,
        *markets.LAST_RESPONSE_ORDER,
    )
    return warehouse.read(schema.MARKETS).drop(*audit_columns)


def market_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market, with a complete viewport and its reporting region."""
    return inputs.read_market_boxes(
        spark, data_dir, inputs.read_regions(spark, data_dir)
    )


def market_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numbered region, city, district and market hierarchy for a market selector."""
    listings = inputs.read_listings(
        spark, data_dir, inputs.read_regions(spark, data_dir)
    )
    return markets.build_market_hierarchy(markets.build_market_days(listings))
