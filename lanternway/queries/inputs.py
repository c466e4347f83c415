"""Input readers and warehouse setup shared across queries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanternway.jobs.accidents import load_rows
from lanternway.jobs.markets import load_markets
from lanternway.plans import markets
from lanternway.plans.calendar import build_calendar
from lanternway.plans.facts import Facts, LandedFacts
from lanternway.plans.slices import Slice
from lanternway.session import run_concurrently, new_scratch_location
from lanternway.sources import places
from lanternway.sources.landing import read_landed
from lanternway.sources.regions import CityRegions
from lanternway.sources.weather import to_stage_schema
from lanternway.storage import schema
from lanternway.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Scope:
    """Data source and filters for an analysis.

    If `warehouse` is set, facts and markets are read from it instead of from the landed data.
    `radius_m` applies only to analyses that search within a radius of each market.
    """

    warehouse: Warehouse | None = None
    selection: Slice = Slice()
    radius_m: float = 500


DEFAULT_SCOPE = Scope()


def facts(spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE) -> Facts:
    if scope.selection != scope.selection.times():
        raise ValueError(
            "only comparisons of areas can be narrowed to a region or a city"
        )
    source = (
        scope.warehouse.facts()
        if scope.warehouse
        else read_landed_facts(spark, data_dir)
    )
    return source.during(scope.selection)


def read_landed_facts(spark: SparkSession, data_dir: str) -> LandedFacts:
    return LandedFacts(read_landed(spark, data_dir, "accident_rows"))


def calendar(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    if scope.warehouse:
        return scope.warehouse.read(schema.DAYS)
    return build_calendar(read_landed(spark, data_dir, "national_activities"))


def read_regions(spark: SparkSession, data_dir: str) -> CityRegions:
    return CityRegions.from_table(read_landed(spark, data_dir, "city_regions"))


def read_market_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.extract_market_places(read_landed(spark, data_dir, "place_responses"))


def read_listings(
    spark: SparkSession, data_dir: str, city_regions: CityRegions | None = None
) -> DataFrame:
    """Read the market listings, parsing their addresses if `city_regions` is provided."""
    listings = markets.filter_market_listings(read_market_places(spark, data_dir))
    return (
        places.with_address_parts(listings, city_regions) if city_regions else listings
    )


def read_market_sites(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    if scope.warehouse:
        return markets.build_market_sites(scope.warehouse.read(schema.MARKETS))
    return markets.build_market_sites(read_listings(spark, data_dir))


def read_market_boxes(
    spark: SparkSession,
    data_dir: str,
    city_regions: CityRegions,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    if scope.warehouse:
        return markets.build_market_boxes(scope.warehouse.read(schema.MARKETS))
    return markets.build_market_boxes(read_listings(spark, data_dir, city_regions))


def read_staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_stage_schema(read_landed(spark, data_dir, "weather_hours"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_location(spark, "warehouse"))


def create_loaded_warehouse(
    spark: SparkSession,
    data_dir: str,
    with_markets: bool = False,
    accident_rows: DataFrame | None = None,
) -> Warehouse:
    """Create a warehouse and load the calendar, accidents and, optionally, markets.

    `accident_rows` defaults to all landed accident rows.
    """
    accident_rows = (
        read_landed(spark, data_dir, "accident_rows")
        if accident_rows is None
        else accident_rows
    )
    warehouse = create_warehouse(spark)
    warehouse.expect(accident_rows.count())
    load_tasks = [
        partial(warehouse.upsert, schema.DAYS, calendar(spark, data_dir)),
        partial(load_rows, warehouse, accident_rows),
    ]
    if with_markets:
        responses = read_landed(spark, data_dir, "place_responses")
        load_tasks.append(
            partial(load_markets, warehouse, responses, read_regions(spark, data_dir))
        )
    run_concurrently(spark, *load_tasks)
    return warehouse
