"""Queries that analyze pedestrian accidents near each market."""

from pyspark.sql import DataFrame, SparkSession

from lanternway.jobs.markets import RiskTables, precompute_risk
from lanternway.models.profiles import cluster_risk_profiles
from lanternway.operators.circles import CircleGrid
from lanternway.operators.reuse import materialize
from lanternway.plans import advice, diagnosis, markets, open_hours, proximity, zones
from lanternway.plans.pedestrians import get_pedestrians
from lanternway.queries import inputs
from lanternway.queries.inputs import DEFAULT_SCOPE, Scope
from lanternway.session import new_scratch_location
from lanternway.sources.landing import stream_landed
from lanternway.streaming.weekly import WEEK_MONTH_COLUMNS, WeeklyCountsStore


def market_risk_precompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, publish the dashboard tables and return the audit statistics."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir, with_markets=True)
    risk_tables = precompute_risk(warehouse, new_scratch_location(spark, "market-risk"))
    return risk_tables.statistics.read().drop("updated_at")


def nearby_box(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pedestrians in a bounding box extending 3 km from each market's centre."""
    pedestrians = get_pedestrians(
        inputs.facts(spark, data_dir, scope), *proximity.NEARBY_COLUMNS
    )
    return proximity.nearby_box(
        pedestrians, inputs.read_market_sites(spark, data_dir, scope)
    )


def nearby_radius_year(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Publish the nearby pedestrian rows and count them per market, radius and year."""
    nearby_table = RiskTables(spark, new_scratch_location(spark, "market-risk")).nearby
    nearby_table.replace(proximity.with_min_radius(nearby_box(spark, data_dir, scope)))
    return proximity.compute_nearby_set_sizes(nearby_table.read())


def national_master(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join pedestrians to market viewports, adding a danger score and time features per match."""
    pedestrians = get_pedestrians(
        inputs.facts(spark, data_dir, scope), *proximity.MASTER_INPUTS
    )
    boxes = inputs.read_market_boxes(
        spark, data_dir, inputs.read_regions(spark, data_dir), scope
    )
    return proximity.build_national_master(pedestrians, boxes)


def within_radius(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the pedestrians within `scope.radius_m` of each market's centre, by exact distance."""
    detail_columns = (
        "latitude",
        "longitude",
        "accident_date",
        "accident_time",
        "accident_hour",
        "death_count",
        "injury_count",
        "pdi_score",
        "cause_analysis_minor_individual",
        "weather_condition",
        "light_condition",
        "road_surface_condition",
    )
    pedestrians = _get_pedestrians_near_markets(
        spark, data_dir, scope, "row_hash", "accident_id", *detail_columns
    )
    return pedestrians.selectExpr(
        *markets.MARKET_KEY,
        "row_hash",
        "market_name",
        "accident_id",
        "distance_m",
        *detail_columns
    )


def pedestrian_trend(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count monthly pedestrian accidents nationwide and near each market."""
    facts = inputs.facts(spark, data_dir, scope)
    return proximity.compute_pedestrian_trend(
        facts, inputs.read_market_sites(spark, data_dir, scope)
    )


def nearest_market(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the nearest market and distance band for each pedestrian accident."""
    facts = inputs.facts(spark, data_dir, scope)
    return proximity.find_nearest_market(
        facts, inputs.read_market_sites(spark, data_dir, scope)
    )


def market_zones(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group markets with overlapping viewports into zones and count distinct accidents per zone."""
    facts = inputs.facts(spark, data_dir, scope)
    return zones.summarize_market_zones(
        facts, inputs.read_market_sites(spark, data_dir, scope)
    )


def market_open_hours_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's pedestrian accident rate during and outside its opening hours."""
    facts = inputs.facts(spark, data_dir)
    return open_hours.compute_open_hours_risk(
        facts, inputs.read_listings(spark, data_dir)
    )


def market_diagnosis(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each market's casualties, danger score and shares of rain, darkness and wet roads."""
    return diagnosis.market_diagnosis(
        *_around(spark, data_dir, scope, *diagnosis.DIAGNOSIS_INPUTS)
    )


def market_hour_histogram(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distribution of pedestrian accidents by hour of day for each market."""
    return diagnosis.hour_histogram(*_around(spark, data_dir, scope, "accident_hour"))


def market_cause_breakdown(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each market's top five accident causes, with the remainder grouped together."""
    return diagnosis.cause_breakdown(*_around(spark, data_dir, scope, diagnosis.CAUSE))


def market_highlights(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each market's top accident cause, peak hour and highest-risk location."""
    pedestrians, circle_grid = _around(
        spark, data_dir, scope, *diagnosis.HIGHLIGHT_INPUTS
    )
    return diagnosis.market_highlights(pedestrians, circle_grid)


def market_map_sample(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Sample map points for each market, keeping all fatal points and up to 1500 others."""
    pedestrians = _get_pedestrians_near_markets(
        spark, data_dir, scope, *diagnosis.MAP_INPUTS
    )
    return diagnosis.map_sample(pedestrians)


def market_advice_report(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build a safety report with recommendations for each market."""
    sites = materialize(inputs.read_market_sites(spark, data_dir, scope))
    pedestrians = get_pedestrians(
        inputs.facts(spark, data_dir, scope), *diagnosis.SUMMARY_INPUTS
    )
    circle_grid = proximity.build_market_circles(sites, scope.radius_m)
    return advice.build_market_advice(
        diagnosis.market_summary(pedestrians, circle_grid, sites)
    )


def market_risk_profiles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Cluster markets into four risk profiles, grouping those that need similar safety measures."""
    return cluster_risk_profiles(market_diagnosis(spark, data_dir, scope))


def market_weekly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rows into weekly counts of pedestrian accidents per market."""
    weekly_store = WeeklyCountsStore(
        spark, new_scratch_location(spark, "weekly-counts")
    )
    accident_stream = stream_landed(spark, data_dir, "accident_rows")
    weekly_store.follow(accident_stream, inputs.read_market_sites(spark, data_dir))
    return weekly_store.counts.read().drop(*WEEK_MONTH_COLUMNS)


def _get_pedestrians_near_markets(
    spark: SparkSession, data_dir: str, scope: Scope, *columns: str
) -> DataFrame:
    pedestrians = get_pedestrians(inputs.facts(spark, data_dir, scope), *columns)
    sites = inputs.read_market_sites(spark, data_dir, scope)
    return proximity.within_radius(pedestrians, sites, scope.radius_m)


def _around(
    spark: SparkSession, data_dir: str, scope: Scope, *columns: str
) -> tuple[DataFrame, CircleGrid]:
    pedestrians = get_pedestrians(inputs.facts(spark, data_dir, scope), *columns)
    sites = inputs.read_market_sites(spark, data_dir, scope)
    return pedestrians, proximity.build_market_circles(sites, scope.radius_m)
