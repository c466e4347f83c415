"""Load the night markets and precompute nearby accident risk for dashboards."""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanternway.functions.sql import with_sql_columns
from lanternway.jobs.checks import require_rows
from lanternway.jobs.extracts import publish
from lanternway.operators.changes import row_digest
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.parallelism import rebalance
from lanternway.operators.reuse import materialize
from lanternway.plans import areas, markets, proximity
from lanternway.plans.columns import ACCIDENT_KEY, select_columns
from lanternway.plans.pedestrians import get_pedestrians
from lanternway.session import run_concurrently
from lanternway.sources import places
from lanternway.sources.regions import CityRegions
from lanternway.storage import schema
from lanternway.storage.derived import MONTH, MonthlyTable, Revision, stale_months
from lanternway.storage.layout import TableLayout
from lanternway.storage.warehouse import Warehouse

# Latitude bands about as wide as the largest market bounding box.
_LATITUDE_BAND_SQL = "floor(double(latitude) * 20)"


def load_markets(
    warehouse: Warehouse,
    responses: DataFrame,
    regions: CityRegions,
    loaded_at: datetime | None = None,
) -> None:
    """Upsert place responses into the market table. For existing markets, only update the hours."""
    listings = markets.filter_market_listings(places.extract_market_places(responses))
    market_days = markets.build_market_days(
        places.with_address_parts(listings, regions)
    )
    now = _timestamp_literal(loaded_at)
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.upsert,
            schema.REJECTED_PLACES,
            places.get_invalid_responses(responses),
        ),
        partial(
            warehouse.upsert,
            schema.MARKETS,
            with_sql_columns(market_days, created_on=now, updated_on=now),
        ),
    )


class RiskTables:
    """The precomputed dashboard tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        match_key = (*markets.MARKET_KEY, "row_hash")
        area_key = ("area_level", "area", *MONTH, "time_slot")
        # Cluster each pedestrian's rows so Parquet compresses their repeated values. Nearby
        # pedestrians match mostly the same markets, so single-market reads can still skip pages.
        sort_keys = (_LATITUDE_BAND_SQL, "longitude", "row_hash", *markets.MARKET_KEY)
        spatial_layout = TableLayout(sort_keys, page_rows=4096, is_dealt=True)
        self.nearby = MonthlyTable(
            spark, f"{location}/nearby", match_key, "accident_date", spatial_layout
        )
        pedestrian_layout = TableLayout(["row_hash"], is_dealt=True)
        self.master = MonthlyTable(
            spark, f"{location}/national_master", match_key, layout=pedestrian_layout
        )
        self.statistics = MonthlyTable(spark, f"{location}/audit_statistics", area_key)

    def by_name(self) -> dict[str, MonthlyTable]:
        """Return the tables keyed by the name of the query whose results they store."""
        return {
            "nearby_box": self.nearby,
            "national_master": self.master,
            "market_risk_precompute": self.statistics,
        }

    def nearby_set(
        self,
        market_lat: Decimal | str,
        market_lon: Decimal | str,
        radius_m: int = proximity.MAX_RADIUS_M,
        year: int | None = None,
    ) -> DataFrame:
        """Return pedestrians in a market's bounding box for a published radius and optional year."""
        if radius_m not in proximity.RADII_M:
            raise ValueError(
                f"the radius must be one of {proximity.RADII_M}, not {radius_m}"
            )
        df = self.nearby.read().filter(
            f"market_lat = {Decimal(market_lat):.6f} AND market_lon = {Decimal(market_lon):.6f}"
            f" AND min_radius_m <= {radius_m}"
        )
        return df if year is None else df.filter(f"accident_year = {int(year)}")


def precompute_risk(
    warehouse: Warehouse, location: str, updated_at: datetime | None = None
) -> RiskTables:
    """Publish the nearby rows, the national master and its audit statistics.

    An empty master means that markets or accidents are missing, in which case nothing is replaced.
    """
    tables = RiskTables(warehouse.spark, location)
    revisions = prepare_risk_revisions(
        warehouse, tables, whole=True, updated_at=updated_at
    )
    require_nonempty_master(revisions["national_master"].rows())
    for revision in revisions.values():
        revision.publish()
    return tables


def require_nonempty_master(master: DataFrame) -> None:
    require_rows(master, "pedestrian accidents in any market's viewport")


def prepare_risk_revisions(
    warehouse: Warehouse,
    tables: RiskTables,
    whole: bool = False,
    updated_at: datetime | None = None,
) -> dict[str, Revision]:
    """Write unpublished revisions of the dashboard tables, or none if they are up to date.

    Only the facts of stale months are read, unless `whole` forces a full rebuild. A new or changed
    market makes every month stale.
    """
    facts, market_boxes = warehouse.facts(), markets.build_market_boxes(
        warehouse.read(schema.MARKETS)
    )
    market_boxes = materialize(market_boxes)
    (markets_digest,) = collect_aggregates(
        market_boxes, f"bit_xor({row_digest(market_boxes.columns)})"
    )
    fingerprints = {
        month: f"{fingerprint} {markets_digest}"
        for month, fingerprint in facts.month_marks().items()
    }
    months = None if whole else stale_months(tables.by_name().values(), fingerprints)
    if months == set():
        return {}
    required_columns = (*proximity.NEARBY_COLUMNS, *proximity.MASTER_INPUTS)
    pedestrians = materialize(
        get_pedestrians(facts.in_months(months), *required_columns)
    )

    def write_nearby() -> Revision:
        nearby = proximity.with_min_radius(
            proximity.nearby_box(pedestrians, market_boxes)
        )
        return tables.nearby.revise(nearby, months)

    def write_master_and_statistics() -> list[Revision]:
        # Rebalance by month before the join with overlapping viewports fans out the rows.
        master_inputs = select_columns(
            pedestrians, *ACCIDENT_KEY, *proximity.MASTER_INPUTS, *MONTH
        )
        matches = proximity.build_national_master(
            rebalance(master_inputs, *MONTH), market_boxes
        )
        master = tables.master.revise(matches, months)
        statistics = proximity.compute_audit_statistics(master.written())
        timestamped_df = with_sql_columns(
            statistics, updated_at=_timestamp_literal(updated_at)
        )
        return [master, tables.statistics.revise(timestamped_df, months)]

    nearby, other_revisions = run_concurrently(
        warehouse.spark, write_nearby, write_master_and_statistics
    )
    revisions = zip(tables.by_name(), (nearby, *other_revisions), strict=True)
    return {name: revision.noting(inputs=fingerprints) for name, revision in revisions}


def publish_scorecard(accidents: DataFrame, location: str) -> DataFrame:
    """Publish the city `scorecard` and its pivoted `league` table, and return the scorecard."""
    scorecard = publish(areas.city_scorecard(accidents), f"{location}/scorecard")
    publish(areas.city_league(scorecard), f"{location}/league")
    return scorecard


def _timestamp_literal(timestamp: datetime | None) -> str:
    return f"TIMESTAMP_NTZ'{timestamp or datetime.now()}'"
