"""Join streaming accident reports to streaming weather observations.

Either side can arrive years before the other, so state can never be evicted. The latest observation
for each cell and hour is therefore kept in a table instead of Spark's state store, and each
micro-batch joins only the stored accidents and observations for the months it affects.
"""

from functools import partial

from pyspark.sql import DataFrame

from lanternway.jobs.accidents import load_checked
from lanternway.jobs.weather import link_stored_weather, upsert_observations
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.merge import pick_last, deduplicate_by_key
from lanternway.operators.reuse import materialize, materialize_to_parquet
from lanternway.plans import weather
from lanternway.plans.facts import ValidFacts
from lanternway.session import run_concurrently
from lanternway.sources.accident_rows import IS_VALID, check_rows
from lanternway.sources.weather import READING_ORDER
from lanternway.storage import schema
from lanternway.storage.warehouse import Warehouse
from lanternway.streaming.figures import counted, store_counts
from lanternway.streaming.runner import run_stream

STREAM_NAME = "link_stream"
_OBSERVATION_COLUMNS = (*weather.CELL_HOUR, *schema.OBSERVATIONS.updated)


def stream_links(
    warehouse: Warehouse,
    accident_stream: DataFrame,
    weather_stream: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Incrementally update the star schema, the weather table and the links between them.

    `accident_stream` contains landed accident rows and `weather_stream` staged weather readings.
    Accident rows are validated against the calendar as of startup, and invalid rows are quarantined.
    Row counts for both inputs are recorded per batch. Accidents loaded by other jobs are linked only
    when a batch affects their month.
    """
    calendar = warehouse.calendar()
    reports = counted(check_rows(accident_stream, calendar), "accident_rows", IS_VALID)
    readings = counted(
        weather.with_weather_hour(weather_stream),
        "weather_hours",
        weather.IS_VALID_READING,
    )

    observations = readings.filter(weather.IS_OBSERVATION).select(*_OBSERVATION_COLUMNS)
    # Union both inputs into one query so that a batch's accidents and weather are committed together.
    run_stream(
        reports.unionByName(observations, allowMissingColumns=True),
        lambda batch_df, _batch_id: _merge_batch(
            warehouse, materialize_to_parquet(batch_df, warehouse.spark)
        ),
        f"{warehouse.progress.location}/{STREAM_NAME}_files",
        trigger_interval,
        partial(store_counts, warehouse, STREAM_NAME),
    )


def _merge_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Merge a micro-batch into the warehouse and update its weather links.

    Each step is idempotent and order-independent, so a partially applied batch can be replayed.
    """
    reports = batch_df.filter("weather_hour IS NULL").drop(*_OBSERVATION_COLUMNS)
    readings = batch_df.filter("weather_hour IS NOT NULL").select(*_OBSERVATION_COLUMNS)
    load_tasks = (
        partial(load_checked, warehouse, reports),
        partial(_upsert_observations, warehouse, readings),
    )
    row_counts = collect_aggregates(
        batch_df, "count_if(weather_hour IS NULL)", "count(weather_hour)"
    )
    warehouse.expect(row_counts[0])
    run_concurrently(
        warehouse.spark,
        *(task for task, row_count in zip(load_tasks, row_counts) if row_count),
    )
    accident_hours = ValidFacts(reports.filter(IS_VALID)).rows("weather_hour")
    affected_hours = materialize(
        accident_hours.union(readings.select("weather_hour")).distinct()
    )
    upsert_observations(warehouse, affected_hours)
    link_stored_weather(warehouse, affected_hours)
    warehouse.grow_buckets()


def _upsert_observations(warehouse: Warehouse, readings: DataFrame) -> None:
    spec = schema.OBSERVATIONS
    latest_readings = deduplicate_by_key(
        readings, spec.key, pick_last(spec.updated, by=READING_ORDER)
    )
    partition_exprs = (
        "year(weather_hour) AS observation_year",
        "month(weather_hour) AS observation_month",
    )
    warehouse.upsert(spec, latest_readings.selectExpr("*", *partition_exprs))
