"""Accident hotspot detection and clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanternway.functions import geo
from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.components import connected_components
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.ranking import sample_rows
from lanternway.operators.reuse import materialize, with_reusable_shuffle
from lanternway.operators.spatial import POINT_COLUMNS, find_proximity_edges
from lanternway.plans.facts import Facts, LandedFacts


def find_hotspots(
    facts: Facts, min_accidents: int = 3, area: str = geo.is_in_country()
) -> DataFrame:
    """Find exact coordinates with repeated accidents. `area` is a SQL predicate on the coordinates."""
    counts = (
        facts.accidents(*POINT_COLUMNS)
        .filter(area)
        .groupBy(*POINT_COLUMNS)
        .agg(*to_named_columns(accidents="count(*)"))
    )
    return counts.filter(f"accidents >= {min_accidents}")


def sample_hotspots(hotspots: DataFrame, size: int = 8000, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of hotspots, small enough for a heat map."""
    return sample_rows(hotspots, POINT_COLUMNS, size, seed)


def cluster_blackspots(hotspots: DataFrame, radius_m: float = 50) -> DataFrame:
    """Cluster hotspots by single linkage within `radius_m`. A cluster's key is its minimum point."""
    hotspots = materialize(hotspots)
    cluster_key = ["cluster_lat", "cluster_lon"]
    edges = find_proximity_edges(hotspots, radius_m, max_latitude=float(geo.NORTH))
    roots = connected_components(edges).selectExpr("node.*", "root")
    members = with_sql_columns(
        hotspots.join(roots, list(POINT_COLUMNS), "left"),
        cluster_lat="coalesce(root.latitude, latitude)",
        cluster_lon="coalesce(root.longitude, longitude)",
    )
    totals = members.groupBy(*cluster_key).agg(
        *to_named_columns(
            cluster_hotspots="count(*)", cluster_accidents="sum(accidents)"
        )
    )
    return adaptive_skew_join(members, totals, cluster_key).selectExpr(
        *hotspots.columns, *totals.columns
    )


def find_frequent_locations(
    facts: LandedFacts, inverse_support: int = 1000
) -> DataFrame:
    """Find location strings that occur in at least 1/`inverse_support` of reports. Counts are exact."""
    reports = facts.rows("row_id", "accident_location").filter(
        "accident_location IS NOT NULL"
    )
    counts = with_reusable_shuffle(
        reports.distinct()
        .groupBy("accident_location")
        .agg(*to_named_columns(rows_estimate="count(*)"))
    )
    total = counts.select(F.sum("rows_estimate")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"rows_estimate * {inverse_support} >= total_rows"
    )
