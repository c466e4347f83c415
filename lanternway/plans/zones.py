"""Group markets into zones, the connected components of overlapping viewports."""

from pyspark.sql import DataFrame

from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.components import connected_components
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.reuse import materialize, with_reusable_shuffle
from lanternway.operators.spatial import find_overlap_edges
from lanternway.plans.columns import ACCIDENT_KEY
from lanternway.plans.facts import Facts
from lanternway.plans.markets import MARKET_KEY
from lanternway.plans.pedestrians import get_pedestrian_accidents
from lanternway.plans.proximity import join_within_viewport
from lanternway.session import run_concurrently


def with_zones(markets: DataFrame) -> DataFrame:
    """Add each market's zone, identified by the smallest market key in its connected component."""
    markets = materialize(markets)
    roots = connected_components(find_overlap_edges(markets, MARKET_KEY)).selectExpr(
        "node.*", "root"
    )
    zoned_markets = with_sql_columns(
        markets.join(roots, list(MARKET_KEY), "left"),
        zone_lat="coalesce(root.market_lat, market_lat)",
        zone_lon="coalesce(root.market_lon, market_lon)",
    )
    return zoned_markets.drop("root")


def summarize_market_zones(facts: Facts, markets: DataFrame) -> DataFrame:
    """Return each market's zone, with distinct accident counts for the market and for the zone."""
    zoned_markets, accidents = run_concurrently(
        markets.sparkSession,
        lambda: with_zones(markets),
        lambda: materialize(get_pedestrian_accidents(facts)),
    )
    zone_key = ("zone_lat", "zone_lon")
    matches = with_reusable_shuffle(
        join_within_viewport(accidents, zoned_markets, *zone_key)
    )
    market_counts = matches.groupBy(*MARKET_KEY).agg(
        *to_named_columns(own_accidents="count(*)")
    )
    zone_accidents = matches.select(*zone_key, *ACCIDENT_KEY).distinct()
    zone_counts = (
        zone_accidents.unionByName(
            zoned_markets.select(*zone_key, *MARKET_KEY), allowMissingColumns=True
        )
        .groupBy(*zone_key)
        .agg(
            *to_named_columns(
                zone_markets="count(market_lat)", zone_accidents="count(accident_at)"
            )
        )
    )
    return adaptive_skew_join(
        zoned_markets.join(market_counts, list(MARKET_KEY), "left"),
        zone_counts,
        zone_key,
    ).selectExpr(
        *MARKET_KEY,
        "market_name",
        *zone_key,
        "zone_markets",
        "coalesce(own_accidents, 0) AS own_accidents",
        "zone_accidents",
    )
