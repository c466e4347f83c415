"""Staging area for fetched hourly weather, stored as Parquet partitioned by year and month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanternway.functions.sql import with_sql_columns
from lanternway.operators.merge import pick_last, deduplicate_by_key, upsert
from lanternway.operators.reuse import materialize, with_reusable_shuffle
from lanternway.session import run_concurrently
from lanternway.sources import weather
from lanternway.sources.weather import (
    CELL_MONTH_KEY,
    HAS_CELL,
    STAGE_COLUMNS,
    STAGE_MONTH_COLUMNS,
)
from lanternway.storage.table import PendingCommit, Table, publish_in_order

_HOURS_SCHEMA = """
    cell_lat DECIMAL(6,2), cell_lon DECIMAL(6,2), staged_file STRING, request_id BIGINT,
    point_no INT, reading_id BIGINT, datetime_iso8601 STRING, temperature_2m_degree DOUBLE,
    apparent_temperature_degree DOUBLE, rain_mm DOUBLE, precipitation_mm DOUBLE, weather_code INT,
    wind_speed_10m_km_per_h DOUBLE, wind_gusts_10m_km_per_h DOUBLE, stage_year INT,
    stage_month INT"""
_QUARANTINE_SCHEMA = """
    request_id BIGINT, fetched_at TIMESTAMP_NTZ, request_year INT, request_month INT,
    points ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>, reject_reason STRING,
    skipped_points ARRAY<INT>"""
_FETCH_ORDER = ("request_id", "point_no")


class WeatherStage:
    """Weather staging tables at one location: `hours`, the response `quarantine` and fetch plans."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.hours = Table(
            spark, f"{self.location}/hours", _HOURS_SCHEMA, STAGE_MONTH_COLUMNS
        )
        self.quarantine = Table(
            spark, f"{self.location}/quarantine", _QUARANTINE_SCHEMA
        )

    def fetch_plan(self, year: int) -> Table:
        return Table(self.spark, f"{self.location}/fetch_plan/{year}")

    def add(self, responses: DataFrame, initial_hours: DataFrame | None = None) -> None:
        """Stage valid responses and quarantine the rest.

        Each fetched cell-month fully overwrites the stored one, unless the stored data came from a
        later request. An empty stage is first seeded with `initial_hours`.
        """
        parsed_df = materialize(weather.parse_responses(responses))
        insert_if_absent = partial(upsert, key=["request_id"], update_columns=[])
        records = weather.extract_valid_records(parsed_df).filter(
            f"{HAS_CELL} AND size(hourly.time) > 0"
        )
        pending_commits = run_concurrently(
            self.spark,
            partial(
                self.quarantine.draft_merge,
                weather.get_response_errors(parsed_df),
                insert_if_absent,
            ),
            partial(self._draft_hours, records, initial_hours),
        )
        publish_in_order(pending_commits)

    def _draft_hours(
        self, records: DataFrame, initial_hours: DataFrame | None
    ) -> PendingCommit:
        fetches = records.selectExpr(
            *CELL_MONTH_KEY, *_FETCH_ORDER, "false AS is_stored"
        )
        merge_fn = partial(_replace_cell_months, records=records)
        if initial_hours is not None and not self.hours.current().writes:
            seed_df = weather.to_stage_schema(initial_hours).filter(HAS_CELL)
            return self.hours.draft_replacement(
                merge_fn(seed_df, _get_latest_fetches(fetches))
            )
        stored_fetches = (
            self.hours.read_partitions_of(fetches)
            .select(*CELL_MONTH_KEY, *_FETCH_ORDER)
            .distinct()
        )
        latest_fetches = _get_latest_fetches(
            fetches.unionByName(with_sql_columns(stored_fetches, is_stored="true"))
        )
        return self.hours.draft_change(latest_fetches, merge_fn)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each cell-month, unless it is already staged."""
    order_columns = [*_FETCH_ORDER, "is_stored"]
    return deduplicate_by_key(
        fetches, CELL_MONTH_KEY, pick_last(order_columns, by=order_columns)
    ).filter("NOT is_stored")


def _replace_cell_months(
    stored: DataFrame, winners: DataFrame, records: DataFrame
) -> DataFrame:
    winners = with_reusable_shuffle(winners)
    unchanged_df = stored.join(winners, list(CELL_MONTH_KEY), "left_anti")
    fetched_df = with_sql_columns(
        weather.explode_hourly_records(
            records.join(winners, list(_FETCH_ORDER), "left_semi")
        ),
        staged_file="concat('request-', request_id, '/point-', point_no)",
        reading_id="CAST(hour_no AS BIGINT)",
    )
    return unchanged_df.selectExpr(*STAGE_COLUMNS).unionByName(
        fetched_df.selectExpr(*STAGE_COLUMNS)
    )
