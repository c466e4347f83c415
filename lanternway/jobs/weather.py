"""Load hourly weather for the hours with accidents, and link the accidents to it."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lanternway.functions.sql import with_sql_columns, is_in
from lanternway.operators.fetch import collect_small
from lanternway.operators.merge import update_by_key
from lanternway.operators.reuse import materialize
from lanternway.plans import weather
from lanternway.plans.columns import select_columns
from lanternway.plans.weather import CELL_HOUR
from lanternway.session import run_concurrently
from lanternway.sources.weather import STAGE_MONTH_COLUMNS
from lanternway.storage import schema
from lanternway.storage.stage import WeatherStage
from lanternway.storage.table import partition_path_expr, publish_in_order
from lanternway.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_WEATHER_ID_COLUMN = "weather_record_id"


def link_weather(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Upsert the staged weather that matches an accident, and link those accidents to it.

    Only the weather foreign key of matched accidents changes. Without a match, nothing is rewritten.
    """
    accidents = _read_accidents_with_weather_keys(warehouse)
    records = materialize(
        weather.build_weather_records(
            staged_df, weather.aggregate_accident_hours(accidents)
        )
    )
    upsert_weather_links(warehouse, records, _match_weather_records(accidents, records))


def upsert_weather_links(
    warehouse: Warehouse, records: DataFrame, links: DataFrame
) -> None:
    """Upsert weather records, then set `weather_record_id` on the linked accidents.

    Bucketed accidents are updated and written within their buckets, so only the links are shuffled.
    """
    is_bucketed = warehouse.buckets() > 0
    accidents_table = warehouse.table(schema.ACCIDENTS, is_dealt=is_bucketed)
    commits = run_concurrently(
        warehouse.spark,
        partial(warehouse.draft_upsert, schema.WEATHER, records),
        partial(
            accidents_table.draft_change,
            links,
            _update_weather_foreign_key,
            is_bucketed,
        ),
    )
    publish_in_order(commits)


def upsert_observations(warehouse: Warehouse, hours: DataFrame) -> None:
    """Upsert the stored observations that match an accident, in the months covering `hours`."""
    accidents, observations = _around(
        warehouse, hours, schema.ACCIDENTS, schema.OBSERVATIONS
    )
    accident_hours = select_columns(accidents, *CELL_HOUR).distinct().hint("merge")
    matches = observations.join(accident_hours, list(CELL_HOUR), "left_semi")
    warehouse.upsert(schema.WEATHER, weather.get_latest_records(matches))


def link_stored_weather(warehouse: Warehouse, hours: DataFrame) -> None:
    """Link unlinked accidents to stored weather, in the months covering each `weather_hour`."""
    accidents, records = _around(warehouse, hours, schema.ACCIDENTS, schema.WEATHER)
    unlinked_df = accidents.filter(f"{_WEATHER_ID_COLUMN} = {schema.NO_WEATHER_ID}")
    keyed_df = select_columns(
        unlinked_df, "accident_id", *schema.ACCIDENTS.period, *CELL_HOUR
    )
    links = _match_weather_records(
        with_sql_columns(keyed_df, weather_record_id=weather.record_id_sql()), records
    )
    warehouse.table(schema.ACCIDENTS).draft_change(
        links, _update_weather_foreign_key
    ).publish()


def _around(
    warehouse: Warehouse, hours: DataFrame, *specs: schema.TableSpec
) -> list[DataFrame]:
    """Read the monthly partitions of each table that cover each `weather_hour`."""
    # The last half hour of a month rounds to the next month's first hour.
    timestamps = with_sql_columns(
        hours, moment="explode(array(weather_hour, weather_hour - INTERVAL 1 MINUTE))"
    )
    months = materialize(
        timestamps.selectExpr("year(moment)", "month(moment)").distinct()
    )
    return [
        warehouse.table(spec).read_partitions_of(months.toDF(*spec.period))
        for spec in specs
    ]


def write_fetch_plans(
    warehouse: Warehouse, stage: WeatherStage, years: Sequence[int], today: date
) -> None:
    """Publish each year's fetch plan: the cell-months with accidents that are missing from staging."""
    gaps = materialize(
        weather.find_weather_gaps(warehouse.facts(), stage.hours.read(), today, years)
    )
    for year in years:
        stage.fetch_plan(year).replace(gaps.filter(f"stage_year = {year}"))


def link_years(
    warehouse: Warehouse, stage: WeatherStage, years: Sequence[int]
) -> dict[int, bool]:
    """Sync the weather of the given years from staging, and return whether each year is loaded.

    A year with no files, or too many unusable ones, is logged and skipped. A completed year is
    reloaded only if it has new accidents or the staged months it depends on have changed. All
    pending years are matched in one pass, then written sequentially.
    """
    staged_df = stage.hours.read()
    version = stage.hours.current()
    month_mapping = weather.map_stage_months_to_years(staged_df).filter(
        is_in("accident_year", years)
    )
    counts_df = warehouse.read(schema.ACCIDENTS).groupBy("accident_year").count()
    checks, months, accident_counts = run_concurrently(
        warehouse.spark,
        partial(collect_small, weather.validate_stage_files(staged_df, years), "years"),
        partial(
            collect_small,
            with_sql_columns(
                month_mapping, path=partition_path_expr(STAGE_MONTH_COLUMNS)
            ),
            "stage months",
        ),
        partial(collect_small, counts_df, "years"),
    )
    pending_markers, required_paths = {}, set()
    for year, file_count, unusable_count, _, passed in sorted(checks):
        paths = {month.path for month in months if month.accident_year == year}
        marker = f"weather/{year}-{version.only(paths).mark()}-{dict(accident_counts).get(year, 0)}.json"
        if not passed:
            log.warning(
                "%d is not loaded: %d of its %d files are unusable",
                year,
                unusable_count,
                file_count,
            )
        elif paths and warehouse.progress.has(marker):
            log.info("the weather of %d is up to date", year)
        else:
            pending_markers[year] = marker
            required_paths |= paths
    if pending_markers:
        _reload_weather_years(
            warehouse,
            staged_df.filter(
                expr(partition_path_expr(STAGE_MONTH_COLUMNS)).isin(required_paths)
            ),
            pending_markers,
        )
    return {check.stage_year: check.passed for check in sorted(checks)}


def _reload_weather_years(
    warehouse: Warehouse, staged_df: DataFrame, markers_by_year: dict[int, str]
) -> None:
    """Replace the weather of the given years with `staged_df` and write their progress markers."""
    accidents = materialize(
        _read_accidents_with_weather_keys(warehouse).filter(
            is_in("accident_year", markers_by_year)
        )
    )
    records = materialize(
        weather.build_weather_records(
            staged_df, weather.aggregate_accident_hours(accidents)
        )
    )
    _delete_unstaged_records(
        warehouse,
        accidents.join(records, _WEATHER_ID_COLUMN, "left_anti"),
        list(markers_by_year),
    )
    links = materialize(_match_weather_records(accidents, records))
    for year, marker in markers_by_year.items():
        start, end = (
            f"TIMESTAMP_NTZ'{boundary_year:04}-01-01'"
            for boundary_year in (year, year + 1)
        )
        year_records = records.filter(f"observation_datetime BETWEEN {start} AND {end}")
        upsert_weather_links(
            warehouse, year_records, links.filter(f"accident_year = {year}")
        )
        if not warehouse.progress.has(marker):
            warehouse.progress.write_note(marker, True)


def _delete_unstaged_records(
    warehouse: Warehouse, unmatched_df: DataFrame, years: list[int]
) -> None:
    """Unlink and then delete the weather records of accidents whose hour is no longer staged."""
    table = warehouse.table(schema.WEATHER)
    candidate_years = sorted({year + offset for year in years for offset in (-1, 0, 1)})
    stored = table.read().filter(is_in("observation_year", candidate_years))
    stale_df = materialize(stored.join(unmatched_df, _WEATHER_ID_COLUMN, "left_semi"))
    if stale_df.isEmpty():
        return
    accidents = warehouse.read(schema.ACCIDENTS).filter(
        is_in("accident_year", candidate_years)
    )
    linked_df = accidents.filter(f"{_WEATHER_ID_COLUMN} <> {schema.NO_WEATHER_ID}")
    unlinked_df = linked_df.join(stale_df, _WEATHER_ID_COLUMN, "left_semi").withColumn(
        _WEATHER_ID_COLUMN, lit(schema.NO_WEATHER_ID)
    )
    warehouse.table(schema.ACCIDENTS).draft_change(
        unlinked_df, _update_weather_foreign_key
    ).publish()
    table.draft_change(
        stale_df,
        lambda target_df, deletes_df: target_df.join(
            deletes_df, _WEATHER_ID_COLUMN, "left_anti"
        ),
    ).publish()


def _read_accidents_with_weather_keys(warehouse: Warehouse) -> DataFrame:
    """Read the accidents with their grid cell, hour and the weather record id derived from both."""
    accidents = warehouse.facts().accidents(
        "accident_id", *schema.ACCIDENTS.period, *CELL_HOUR
    )
    return with_sql_columns(accidents, weather_record_id=weather.record_id_sql())


def _match_weather_records(accidents: DataFrame, records: DataFrame) -> DataFrame:
    return accidents.drop(*CELL_HOUR).join(records, _WEATHER_ID_COLUMN, "left_semi")


def _update_weather_foreign_key(stored: DataFrame, links: DataFrame) -> DataFrame:
    return update_by_key(
        stored, links, key=["accident_id"], set_columns=[_WEATHER_ID_COLUMN]
    )


def load_weather(
    warehouse: Warehouse,
    stage: WeatherStage,
    responses: DataFrame,
    years: Sequence[int],
    today: date,
    earlier_hours: DataFrame | None = None,
) -> dict[int, bool]:
    """Stage responses, write fetch plans and link accidents; return whether each year is loaded.

    Pass only the current year for a regular refresh, or past years for a backfill.
    """
    stage.add(responses, earlier_hours)
    _, loaded_by_year = run_concurrently(
        warehouse.spark,
        partial(write_fetch_plans, warehouse, stage, years, today),
        partial(link_years, warehouse, stage, years),
    )
    return loaded_by_year
