"""Queries that stage hourly weather, link it to accidents and analyze the effect of rain."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanternway.jobs import reconciliation
from lanternway.jobs.accidents import load_accidents
from lanternway.jobs.extracts import flatten_weather, publish
from lanternway.jobs.weather import link_weather, load_weather
from lanternway.operators.reuse import materialize
from lanternway.plans import weather
from lanternway.plans.columns import CASUALTIES
from lanternway.queries import inputs
from lanternway.session import new_scratch_location
from lanternway.sources.landing import read_landed, stream_landed
from lanternway.sources.weather import CELL_KEY, to_stage_schema
from lanternway.storage import schema
from lanternway.storage.stage import WeatherStage
from lanternway.storage.warehouse import Warehouse
from lanternway.streaming.figures import stream_totals
from lanternway.streaming.links import stream_links
from lanternway.streaming.loads import stream_weather

# Date on which the latest data landed.
AS_OF_DATE = date(2026, 8, 5)
_WEATHER_LINK_COLUMNS = (
    "is_linked",
    "hash_value",
    "temperature_degree",
    "rain_within_hour_mm",
    "weather_code",
)


def accident_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather grid cell and nearest hour for each accident."""
    facts = inputs.facts(spark, data_dir)
    return facts.accidents("accident_id", "accident_year", *CELL_KEY, "weather_hour")


def weather_gaps(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Write a fetch plan for the cell-months that have accidents but are missing staged weather."""
    staged_weather = inputs.read_staged_weather(spark, data_dir)
    gaps = weather.find_weather_gaps(
        inputs.facts(spark, data_dir), staged_weather, today
    )
    return publish(gaps, new_scratch_location(spark, "fetch-plan"))


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weather responses that pass validation into hourly rows."""
    responses = read_landed(spark, data_dir, "weather_responses")
    return flatten_weather(responses, new_scratch_location(spark, "weather-responses"))


def weather_stage_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the new responses and report which cell-months were kept, replaced or added."""
    stage = WeatherStage(spark, new_scratch_location(spark, "weather-stage"))
    existing_hours = read_landed(spark, data_dir, "weather_hours")
    stage.add(read_landed(spark, data_dir, "weather_responses"), existing_hours)
    return weather.compare_stages(to_stage_schema(existing_hours), stage.hours.read())


def weather_stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt files and duplicate hours for each year of staged weather."""
    return weather.summarize_stage(inputs.read_staged_weather(spark, data_dir))


def weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather record for each grid cell and hour with an accident."""
    staged_weather = inputs.read_staged_weather(spark, data_dir)
    accident_hours = (
        inputs.read_landed_facts(spark, data_dir).rows(*weather.CELL_HOUR).distinct()
    )
    return weather.build_weather_records(staged_weather, accident_hours).selectExpr(
        *weather.RECORD_COLUMNS
    )


def weather_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accidents, link each to its weather record and return the stored result."""
    warehouse = _create_accident_warehouse(spark, data_dir)
    link_weather(warehouse, inputs.read_staged_weather(spark, data_dir))
    accidents = reconciliation.accidents_with_weather(
        warehouse, "accident_id", *CASUALTIES
    )
    return accidents.select(
        "accident_id", "is_linked", "hash_value", "weather_record_id", *CASUALTIES
    )


def weather_refresh(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Stage the new responses, load the current year's weather and return it for each accident."""
    warehouse, _ = _load_years(spark, data_dir, [today.year], today)
    key_columns = ("accident_id", *CELL_KEY, "weather_hour")
    accidents = reconciliation.accidents_with_weather(
        warehouse, *key_columns, "accident_year"
    )
    return accidents.filter(f"accident_year = {today.year}").select(
        *key_columns, *_WEATHER_LINK_COLUMNS
    )


def weather_backfill(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DATE
) -> DataFrame:
    """Stage the new responses, backfill the previous five years and report monthly coverage."""
    years = list(range(today.year - 5, today.year))
    return reconciliation.weather_coverage(*_load_years(spark, data_dir, years, today))


def weather_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged weather into the weather table and return it with accident counts."""
    warehouse = inputs.create_warehouse(spark)
    accident_hours = materialize(_read_accident_hours(spark, data_dir))
    stream_weather(
        warehouse,
        to_stage_schema(stream_landed(spark, data_dir, "weather_hours")),
        accident_hours,
    )
    accident_counts = accident_hours.withColumnRenamed(
        "weather_hour", "observation_datetime"
    ).hint("merge")
    records = warehouse.read(schema.WEATHER).join(
        accident_counts, ["observation_datetime", *CELL_KEY]
    )
    return records.selectExpr(*weather.RECORD_COLUMNS, "accidents")


def weather_link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accidents and weather into a new warehouse; return each accident with its weather."""
    accident_columns = ("accident_id", *CASUALTIES, *CELL_KEY, "weather_hour")
    warehouse = _create_streamed_warehouse(spark, data_dir)
    return reconciliation.accidents_with_weather(warehouse, *accident_columns).select(
        *accident_columns, *_WEATHER_LINK_COLUMNS
    )


def stream_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, accepted and rejected row counts per input, as observed by the stream."""
    return stream_totals(_create_streamed_warehouse(spark, data_dir)).drop(
        "stream_name"
    )


def rain_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of rain on the accident rate, using all observed hours as exposure."""
    staged_weather = inputs.read_staged_weather(spark, data_dir)
    return weather.compute_rain_accident_rates(
        inputs.facts(spark, data_dir), staged_weather
    )


def reported_vs_observed_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare police-reported rain with measured rainfall."""
    staged_weather = inputs.read_staged_weather(spark, data_dir)
    return weather.compare_reported_and_observed_rain(
        inputs.facts(spark, data_dir), staged_weather
    )


def _read_accident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.aggregate_accident_hours(
        inputs.facts(spark, data_dir).accidents(*weather.CELL_HOUR)
    )


def _create_accident_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_warehouse(spark)
    load_accidents(warehouse, read_landed(spark, data_dir, "accident_rows"))
    return warehouse


def _create_streamed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_warehouse(spark)
    weather_stream = to_stage_schema(stream_landed(spark, data_dir, "weather_hours"))
    stream_links(
        warehouse, stream_landed(spark, data_dir, "accident_rows"), weather_stream
    )
    return warehouse


def _load_years(
    spark: SparkSession, data_dir: str, years: list[int], today: date
) -> tuple[Warehouse, dict[int, bool]]:
    warehouse = _create_accident_warehouse(spark, data_dir)
    load_status_by_year = load_weather(
        warehouse,
        WeatherStage(spark, new_scratch_location(spark, "weather-stage")),
        read_landed(spark, data_dir, "weather_responses"),
        years,
        today,
        earlier_hours=read_landed(spark, data_dir, "weather_hours"),
    )
    return warehouse, load_status_by_year
