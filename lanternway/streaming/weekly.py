"""Streaming weekly counts of pedestrian accidents within each market's viewport.

Each spatial match is unpivoted into up to three events for its market and week: an accident, a
fatal accident, and a report in a given delivery. Spark's state store deduplicates these events and
maintains running aggregates, so each micro-batch processes only its own rows and emits only the
weeks it updated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanternway.functions.geo import COORDINATE_TYPE
from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.merge import upsert
from lanternway.operators.spatial import BBOX_COLUMNS, POINT_COLUMNS, BoxGrid
from lanternway.plans.columns import ON_FOOT
from lanternway.plans.facts import LandedFacts
from lanternway.plans.markets import MARKET_KEY
from lanternway.storage.table import Table
from lanternway.streaming.runner import run_stream

WEEK_MONTH_COLUMNS = ("week_year", "week_month")
_MARKET_WEEK_KEY = (*MARKET_KEY, "week_start")
_SCHEMA = f"""
    market_lat {COORDINATE_TYPE}, market_lon {COORDINATE_TYPE}, week_start DATE, accidents BIGINT,
    fatal_accidents BIGINT, first_reported_at TIMESTAMP_NTZ, week_year INT, week_month INT"""
_METRIC_UNPIVOT_EXPR = """stack(3,
    'accident', accident_id, NULL,
    IF(death_count > 0, 'fatal', NULL), accident_id, NULL,
    'report', NULL, delivered_at) AS (topic, about, delivered)"""


class WeeklyCountsStore:
    """The `counts` table per market and week, stored alongside the stream's checkpoint."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self.counts = Table(
            spark, f"{self.location}/counts", _SCHEMA, partition_by=WEEK_MONTH_COLUMNS
        )

    def follow(
        self,
        accident_stream: DataFrame,
        markets: DataFrame,
        trigger_interval: str | None = None,
    ) -> None:
        """Update the weekly counts from a stream of accident rows and a static set of markets."""
        weekly_counts = compute_weekly_counts(accident_stream, markets)
        checkpoint = f"{self.location}/stream"
        run_stream(
            weekly_counts,
            self._store,
            checkpoint,
            trigger_interval,
            output_mode="update",
        )

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert the updated weeks. Totals overwrite the stored values, so replays are idempotent."""
        metric_columns = [
            name for name in batch_df.columns if name not in _MARKET_WEEK_KEY
        ]
        updates_df = with_sql_columns(
            batch_df, week_year="year(week_start)", week_month="month(week_start)"
        )
        self.counts.draft_merge(
            updates_df,
            partial(upsert, key=_MARKET_WEEK_KEY, update_columns=metric_columns),
        ).publish()


def compute_weekly_counts(landed_df: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate pedestrian accidents by market and week from a batch or streaming DataFrame."""
    report_columns = (
        "accident_id",
        "accident_date",
        *POINT_COLUMNS,
        "death_count",
        "delivered_at",
    )
    pedestrian_df = (
        LandedFacts(landed_df)
        .rows(*report_columns, *ON_FOOT.inputs)
        .filter(ON_FOOT.sql)
    )
    matched_df = BoxGrid(markets.select(*MARKET_KEY, *BBOX_COLUMNS)).pair(pedestrian_df)
    week_start_expr = "date_sub(accident_date, weekday(accident_date)) AS week_start"
    events_df = (
        matched_df.selectExpr(*MARKET_KEY, week_start_expr, _METRIC_UNPIVOT_EXPR)
        .filter("topic IS NOT NULL")
        .dropDuplicates()
    )
    return events_df.groupBy(*_MARKET_WEEK_KEY).agg(
        *to_named_columns(
            accidents="count_if(topic = 'accident')",
            fatal_accidents="count_if(topic = 'fatal')",
            first_reported_at="min(delivered)",
        )
    )
