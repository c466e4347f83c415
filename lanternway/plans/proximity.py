"""Spatial joins of pedestrian accidents to markets by bounding box, viewport or radius.

Each function handles all markets in a single grid join. A pedestrian near several markets appears
once per market unless the docstring says otherwise.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lanternway.functions import geo
from lanternway.functions.sql import (
    array_of,
    with_sql_columns,
    literal,
    to_named_columns,
    struct_of,
)
from lanternway.operators.circles import CircleGrid
from lanternway.operators.joins import lookup_join, bloom_semi_join
from lanternway.operators.merge import first, deduplicate_by_key
from lanternway.operators.parallelism import repartition_evenly
from lanternway.operators.reuse import materialize, with_reusable_shuffle
from lanternway.operators.spatial import (
    BBOX_COLUMNS,
    POINT_COLUMNS,
    with_bounding_box,
    pairs_by_period,
    points_in_boxes,
)
from lanternway.plans.columns import CASUALTIES, ACCIDENT_KEY, select_columns
from lanternway.plans.facts import Facts
from lanternway.plans.markets import MARKET_KEY, island_region_override_sql
from lanternway.plans.pedestrians import get_pedestrian_accidents, get_pedestrians
from lanternway.sources.regions import CityRegions

RADII_M = (500, 1000, 1500, 2000, 2500, 3000)
MAX_RADIUS_M = RADII_M[-1]
ALL_YEARS = "all_sample"
OTHER_REGION = "其他"
# Viewports are rarely wider than this many degrees.
_TYPICAL_VIEWPORT_DEGREES = 0.01
_PLACE_COLUMNS = ("market_name", "city", "region")
# An accident in several viewports is assigned to the first market in this sort order.
_MARKET_SORT_KEY = ("market_name", *MARKET_KEY)

NEARBY_COLUMNS = (
    "row_hash",
    "accident_id",
    "accident_date",
    "accident_year",
    "accident_hour",
    "accident_time",
    "accident_weekday",
    "cause_group",
    "party_action_major",
    "weather_condition",
    "light_condition",
    "road_surface_condition",
    "latitude",
    "longitude",
    "death_count",
    "injury_count",
    "type_group",
    "cause_analysis_minor_individual",
)
MASTER_INPUTS = ("row_hash", "accident_id", *CASUALTIES)


def join_within_box(
    points: DataFrame,
    markets: DataFrame,
    half_width_m: int = MAX_RADIUS_M,
    period: str | None = None,
) -> DataFrame:
    """Join points to markets whose centre is within `half_width_m` on both axes.

    If `period` is given, the output is partitioned as in `pairs_by_period`.
    """
    half_width = geo.bbox_half_width_degrees(half_width_m)
    boxes = with_bounding_box(
        markets.select(*MARKET_KEY), *MARKET_KEY, half_width, half_width
    )
    spatial_join = (
        partial(pairs_by_period, period=period) if period else points_in_boxes
    )
    return spatial_join(points, boxes, box_size=float(2 * half_width)).drop(
        *BBOX_COLUMNS
    )


def join_within_viewport(
    points: DataFrame, markets: DataFrame, *market_columns: str
) -> DataFrame:
    """Join points to market viewports, each clipped to the `MAX_RADIUS_M` box around its centre."""
    half_width = geo.bbox_half_width_degrees(MAX_RADIUS_M)
    boxes = markets.selectExpr(
        *MARKET_KEY,
        *market_columns,
        f"greatest(south_lat, market_lat - {half_width}) AS south_lat",
        f"least(north_lat, market_lat + {half_width}) AS north_lat",
        f"greatest(west_lon, market_lon - {half_width}) AS west_lon",
        f"least(east_lon, market_lon + {half_width}) AS east_lon",
    )
    return points_in_boxes(points, boxes, box_size=_TYPICAL_VIEWPORT_DEGREES).drop(
        *BBOX_COLUMNS
    )


def within_radius(
    points: DataFrame, markets: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Join points to market centres within a great-circle radius, adding `distance_m`.

    Markets with a latitude outside [-90, 90], e.g. from swapped coordinates, are skipped.
    """
    _validate_radius(radius_m)
    valid_markets = markets.filter("abs(market_lat) <= 90").select(
        *MARKET_KEY, "market_name"
    )
    boxes = with_bounding_box(
        valid_markets, *MARKET_KEY, *geo.circle_extent_degrees(radius_m, "market_lat")
    )
    candidates = points_in_boxes(points, boxes).drop(*BBOX_COLUMNS)
    with_distance = with_sql_columns(
        candidates, distance_m=geo.haversine_m(*MARKET_KEY, *POINT_COLUMNS)
    )
    return with_distance.filter(f"distance_m <= {radius_m}")


def build_market_circles(markets: DataFrame, radius_m: float = 500) -> CircleGrid:
    """Build a grid of the `within_radius` circles, for metrics that need only aggregates."""
    _validate_radius(radius_m)
    return CircleGrid(markets.select(*MARKET_KEY, "market_name"), MARKET_KEY, radius_m)


def _validate_radius(radius_m: float) -> None:
    if not RADII_M[0] <= radius_m <= MAX_RADIUS_M:
        raise ValueError(
            f"the radius must be {RADII_M[0]} to {MAX_RADIUS_M} m, not {radius_m}"
        )


def nearby_box(pedestrians: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the pedestrians in each market's 3 km bounding box, partitioned by month.

    `pedestrians` must contain `NEARBY_COLUMNS`.
    """
    month_index = "accident_year * 12 + month(accident_date)"
    pairs = join_within_box(
        pedestrians.select(*NEARBY_COLUMNS), markets, period=month_index
    )
    return pairs.selectExpr(*MARKET_KEY, *NEARBY_COLUMNS)


def with_min_radius(nearby: DataFrame, radii_m: Sequence[int] = RADII_M) -> DataFrame:
    """Add `min_radius_m`, the smallest radius whose bounding box contains the point.

    The boxes are nested, so rows don't need to be duplicated for the larger radii.
    """
    offset = "greatest(abs(latitude - market_lat), abs(longitude - market_lon))"
    cases = " ".join(
        f"WHEN {offset} <= {geo.bbox_half_width_degrees(m)} THEN {m}"
        for m in sorted(radii_m)
    )
    return with_sql_columns(nearby, min_radius_m=f"CASE {cases} END")


def compute_nearby_set_sizes(
    nearby: DataFrame, radii_m: Sequence[int] = RADII_M
) -> DataFrame:
    """Count pedestrian rows and distinct accidents per market, radius and year.

    `nearby` must contain `min_radius_m`. Most accidents involve one pedestrian and can be counted
    by row, so only multi-pedestrian accidents are deduplicated.
    """
    band_key = (*MARKET_KEY, "min_radius_m", "accident_year")
    pedestrian_counts = nearby.groupBy("accident_id").agg(
        *to_named_columns(walkers="count(DISTINCT row_hash)")
    )
    multi_pedestrian = bloom_semi_join(
        nearby, pedestrian_counts.filter("walkers > 1"), "accident_id"
    )
    extra_counts = multi_pedestrian.groupBy(*band_key, "accident_id").agg(
        *to_named_columns(further="count(*) - 1")
    )
    band_counts = (
        nearby.selectExpr(*band_key, "1 AS walkers", "0L AS further")
        .union(extra_counts.selectExpr(*band_key, "0", "further"))
        .groupBy(*band_key)
        .agg(
            *to_named_columns(
                pedestrian_rows="sum(walkers)", accidents="sum(walkers - further)"
            )
        )
    )
    by_radius = with_sql_columns(
        band_counts,
        radius_m=f"explode(filter({array_of(radii_m)}, m -> m >= min_radius_m))",
    )
    year_targets = (
        f"explode(array(CAST(accident_year AS STRING), {literal(ALL_YEARS)}))"
    )
    return (
        with_sql_columns(by_radius, year_target=year_targets)
        .groupBy(*MARKET_KEY, "radius_m", "year_target")
        .agg(
            *to_named_columns(
                pedestrian_rows="sum(pedestrian_rows)", accidents="sum(accidents)"
            )
        )
    )


def build_national_master(pedestrians: DataFrame, markets: DataFrame) -> DataFrame:
    """Build the master table of pedestrians in market viewports, with scores and time features.

    `pedestrians` must contain `MASTER_INPUTS`.
    """
    return select_columns(
        join_within_viewport(pedestrians, markets, "market_name", "city", "rating"),
        *MARKET_KEY,
        "row_hash",
        "accident_id",
        "market_name",
        "city",
        "rating",
        *POINT_COLUMNS,
        "accident_at",
        "accident_year",
        "accident_quarter",
        "accident_month",
        "accident_hour",
        "weekday_no",
        "time_slot",
        *CASUALTIES,
        "severity",
        "weight",
        "pdi_score",
    )


def compute_audit_statistics(master: DataFrame) -> DataFrame:
    """Aggregate row count and PDI score per month and time slot, by nation, city and market name."""
    areas = "stack(3, 'nation', 'all', 'city', city, 'market', market_name) AS (area_level, area)"
    period = ("accident_year", "accident_quarter", "accident_month", "time_slot")
    return (
        master.selectExpr(areas, *period, "pdi_score")
        .groupBy("area_level", "area", *period)
        .agg(*to_named_columns(acc_count="count(*)", pdi_total="sum(pdi_score)"))
    )


def build_market_accidents(
    facts: Facts, markets: DataFrame, regions: CityRegions
) -> DataFrame:
    """Return one row per pedestrian accident in a viewport, assigned to its first market by name."""
    pedestrians = get_pedestrians(facts, *CASUALTIES)
    return _deduplicate_accidents(
        join_within_viewport(
            pedestrians, _with_comparison_region(markets, regions), *_PLACE_COLUMNS
        )
    )


def market_accidents_from_master(
    master: DataFrame, markets: DataFrame, regions: CityRegions
) -> DataFrame:
    """Derive the output of `build_market_accidents` from an existing national master table."""
    market_regions = _with_comparison_region(markets, regions).select(
        *MARKET_KEY, "region"
    )
    matches = master.select(
        *MARKET_KEY, "market_name", "city", *ACCIDENT_KEY, *CASUALTIES
    )
    return _deduplicate_accidents(lookup_join(matches, market_regions, MARKET_KEY))


def compare_masters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly metrics per city between two master tables, counting each accident once."""
    city_month_key = ("city", "accident_year", "accident_month")
    measures = {"deaths": "death_count", "injuries": "injury_count", "pdi": "pdi_score"}

    def prepare_side(master: DataFrame, alias: str) -> DataFrame:
        deduplicated = deduplicate_by_key(
            master,
            ["accident_id"],
            first([*city_month_key, *measures.values()], by=_MARKET_SORT_KEY),
        )
        return deduplicated.selectExpr(
            "accident_id", *city_month_key, f"{struct_of(**measures)} AS {alias}"
        )

    sides = ("before", "after")
    joined = prepare_side(before, "before").join(
        prepare_side(after, "after"), ["accident_id", *city_month_key], "full"
    )
    is_corrected = "before.deaths <> after.deaths OR before.injuries <> after.injuries"
    aggregations = to_named_columns(
        **{f"accidents_{side}": f"count({side})" for side in sides},
        new_accidents="count_if(before IS NULL)",
        corrected_accidents=f"count_if({is_corrected})",
        **{
            f"{measure}_{side}": f"coalesce(sum({side}.{measure}), 0)"
            for measure in measures
            for side in sides
        },
    )
    return (
        joined.groupBy(*city_month_key).agg(*aggregations).filter("accidents_after > 0")
    )


def _with_comparison_region(markets: DataFrame, regions: CityRegions) -> DataFrame:
    city_region = (
        f"coalesce({regions.lookup('city', 'compare_region')}, {literal(OTHER_REGION)})"
    )
    return with_sql_columns(
        markets, region=island_region_override_sql(city_region, "area_road")
    )


def _deduplicate_accidents(matches: DataFrame) -> DataFrame:
    first_market = first(
        [*MARKET_KEY, *_PLACE_COLUMNS, *CASUALTIES], by=_MARKET_SORT_KEY
    )
    return select_columns(
        deduplicate_by_key(matches, ACCIDENT_KEY, first_market),
        "accident_id",
        *MARKET_KEY,
        *_PLACE_COLUMNS,
        "accident_year",
        "accident_quarter",
        "accident_month",
        "year_quarter",
        "weekday_no",
        "time_slot",
        *CASUALTIES,
        "pdi_score",
    )


def compute_pedestrian_trend(
    facts: Facts, markets: DataFrame, half_width_m: int = 500
) -> DataFrame:
    """Count monthly pedestrian accidents nationwide and in each market's bounding box.

    Boxes are centred on the market coordinates rounded to 4 decimal places.
    """
    accidents = with_reusable_shuffle(
        get_pedestrian_accidents(facts, "accident_yearmonth")
    )
    half_width = geo.bbox_half_width_degrees(half_width_m)
    boxes = with_bounding_box(
        markets.select(*MARKET_KEY),
        "round(market_lat, 4)",
        "round(market_lon, 4)",
        half_width,
        half_width,
    )
    nearby = points_in_boxes(accidents, boxes, box_size=float(2 * half_width))
    return (
        with_sql_columns(nearby, area_level="'market'")
        .unionByName(
            with_sql_columns(accidents, area_level="'nation'"), allowMissingColumns=True
        )
        .groupBy("area_level", *MARKET_KEY, "accident_yearmonth")
        .agg(*to_named_columns(accidents="count(*)"))
    )


def find_nearest_market(facts: Facts, markets: DataFrame) -> DataFrame:
    """Return each pedestrian accident with its nearest market within 3 km, if any, and distance band.

    The search runs on distinct coordinates, so a site with many accidents is processed only once.
    """
    accidents = materialize(get_pedestrian_accidents(facts, "accident_id"))
    sites = repartition_evenly(
        accidents.select(*POINT_COLUMNS).distinct(), *POINT_COLUMNS
    )
    candidates = within_radius(sites, markets, MAX_RADIUS_M)
    match_columns = (*MARKET_KEY, "market_name", "distance_m")
    nearest = deduplicate_by_key(
        candidates, POINT_COLUMNS, first(match_columns, by=["distance_m", *MARKET_KEY])
    )
    band_cases = " ".join(
        f"WHEN distance_m <= {radius_m} THEN {radius_m}" for radius_m in RADII_M
    )
    return lookup_join(accidents, nearest, POINT_COLUMNS, "left").selectExpr(
        "accident_id", *match_columns, f"CASE {band_cases} END AS band_m"
    )
