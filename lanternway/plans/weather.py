"""Weather at the time and location of accidents. `staged` rows come from `sources.weather`."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lanternway.functions import categories, clock, geo, text
from lanternway.functions.sql import (
    array_of,
    with_sql_columns,
    case_when,
    to_named_columns,
    is_in,
)
from lanternway.operators.joins import semi_join_keys
from lanternway.operators.merge import pick_last, deduplicate_by_key
from lanternway.operators.ranking import with_row_number
from lanternway.operators.reuse import with_pushdown_barrier
from lanternway.plans.columns import CASUALTIES
from lanternway.plans.facts import Facts
from lanternway.sources.weather import (
    CELL_KEY,
    CELL_MONTH_KEY,
    HAS_CELL,
    MAX_INVALID_RATIO,
    READING_ORDER,
    STAGE_MONTH_COLUMNS,
)

CELL_HOUR = ("weather_hour", *CELL_KEY)
ARCHIVE_DELAY = timedelta(days=3)

# Maps each measure column in the weather table to its source column in staging.
STORED_MEASURES = {
    "temperature_degree": "temperature_2m_degree",
    "apparent_temperature_degree": "apparent_temperature_degree",
    "rain_within_hour_mm": "rain_mm",
    "precipitation_mm": "precipitation_mm",
    "weather_code": "weather_code",
    "wind_speed_10m_km_per_h": "wind_speed_10m_km_per_h",
    "wind_gusts_10m_km_per_h": "wind_gusts_10m_km_per_h",
}
RECORD_COLUMNS = ("hash_value", "observation_datetime", *CELL_KEY, *STORED_MEASURES)

IS_OBSERVATION = f"weather_hour IS NOT NULL AND {HAS_CELL}"
# A valid reading has a timestamp and coordinates, even if those are far from any grid cell.
IS_VALID_READING = f"weather_hour IS NOT NULL AND ({HAS_CELL} OR far_cell IS NOT NULL)"
CELL_HOUR_KEY = ", ".join(CELL_HOUR)
_PLACE_HOUR_KEY = (*CELL_HOUR, "far_cell")
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"


def with_weather_hour(staged: DataFrame) -> DataFrame:
    """Add the parsed timestamp as `weather_hour`, null unless strictly a valid yyyy-MM-ddTHH:mm."""
    is_well_formed = text.matches("datetime_iso8601", _TIMESTAMP_PATTERN)
    parsed = f"IF({is_well_formed}, try_cast(datetime_iso8601 AS TIMESTAMP_NTZ), NULL)"
    return with_pushdown_barrier(staged, weather_hour=parsed)


def get_latest_observations(staged: DataFrame, *columns: str) -> DataFrame:
    """Return the requested columns of the latest reading for each location and hour."""
    return deduplicate_by_key(
        _filter_valid_readings(staged),
        _PLACE_HOUR_KEY,
        pick_last(columns, by=READING_ORDER),
    )


def _filter_valid_readings(staged: DataFrame) -> DataFrame:
    if "far_cell" not in staged.columns:
        staged = with_sql_columns(staged, far_cell="string(NULL)")
    return with_weather_hour(staged).filter(IS_VALID_READING)


def aggregate_accident_hours(accidents: DataFrame) -> DataFrame:
    """Count accidents per grid cell and hour."""
    return accidents.groupBy(*CELL_HOUR).agg(*to_named_columns(accidents="count(*)"))


def build_weather_records(staged: DataFrame, accident_hours: DataFrame) -> DataFrame:
    """Build weather table records for the `aggregate_accident_hours` rows that have an observation.

    Few readings match an accident, so a semi join drops nearly all the rest before the shuffle.
    """
    readings = with_weather_hour(staged).filter(IS_OBSERVATION)
    return get_latest_records(
        semi_join_keys(readings, accident_hours.select(*CELL_HOUR))
    )


def get_latest_records(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each cell and hour, in the weather table's schema."""
    latest = pick_last([*STORED_MEASURES.values(), *READING_ORDER], by=READING_ORDER)
    measures = [
        f"try_cast({source} AS {'INT' if name == 'weather_code' else 'DECIMAL(6,2)'}) AS {name}"
        for name, source in STORED_MEASURES.items()
    ]
    hash_inputs = (
        "weather_hour",
        "CAST(cell_lon AS DOUBLE)",
        "CAST(cell_lat AS DOUBLE)",
    )
    return deduplicate_by_key(readings, CELL_HOUR, latest).selectExpr(
        f"{text.sha256_prefix(*hash_inputs, length=32)} AS hash_value",
        "weather_hour AS observation_datetime",
        *CELL_KEY,
        *measures,
        f"{record_id_sql()} AS weather_record_id",
        *READING_ORDER,
        "year(weather_hour) AS observation_year",
        "month(weather_hour) AS observation_month",
    )


def record_id_sql() -> str:
    """Return SQL that packs the hour and both grid indices into one collision-free integer id."""
    epoch_hour = "timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', weather_hour)"
    grid_row, grid_column = (
        f"CAST({axis} / {geo.WEATHER_GRID_STEP} + 5000 AS BIGINT)" for axis in CELL_KEY
    )
    return f"({epoch_hour} * 10000 + {grid_row}) * 10000 + {grid_column}"


def map_stage_months_to_years(staged: DataFrame) -> DataFrame:
    """Map each staged month to every `accident_year` that its readings can join to."""
    # Accidents in the last half hour of a year round to the next year's first hour.
    years = "array(year(weather_hour), year(weather_hour - INTERVAL 1 MINUTE))"
    readings = with_weather_hour(staged).filter("weather_hour IS NOT NULL")
    return readings.selectExpr(
        *STAGE_MONTH_COLUMNS, f"explode({years}) AS accident_year"
    ).distinct()


def summarize_stage(
    staged: DataFrame, years: Sequence[int] = clock.CALENDAR_YEARS
) -> DataFrame:
    """Report file counts, observation counts and the pre-load validation result per staged year."""
    reading_counts = (
        _filter_valid_readings(staged)
        .groupBy("stage_year", *_PLACE_HOUR_KEY)
        .count()
        .groupBy("stage_year")
        .agg(*to_named_columns(readable="sum(count)", repeated="sum(count - 1)"))
    )
    return (
        validate_stage_files(staged, years)
        .join(reading_counts, "stage_year", "left")
        .selectExpr(
            "stage_year",
            "files",
            "unusable_files",
            "staged_rows",
            "coalesce(readable, 0) AS observations",
            "coalesce(repeated, 0) AS duplicate_observations",
            "passed",
        )
    )


def validate_stage_files(staged: DataFrame, years: Sequence[int]) -> DataFrame:
    """Check that each year has files and that at most `MAX_INVALID_RATIO` have no timestamps."""
    files = (
        staged.filter(is_in("stage_year", years))
        .groupBy("stage_year", "staged_file")
        .agg(
            *to_named_columns(
                file_rows="count(*)", timed_rows="count(datetime_iso8601)"
            )
        )
    )
    expected_years = staged.sparkSession.sql(
        f"SELECT explode({array_of(years)}) AS stage_year"
    )
    counts = (
        files.unionByName(expected_years, allowMissingColumns=True)
        .groupBy("stage_year")
        .agg(
            *to_named_columns(
                files="count(file_rows)",
                unusable_files="count_if(timed_rows = 0)",
                staged_rows="coalesce(sum(file_rows), 0)",
            )
        )
    )
    return with_sql_columns(
        counts, passed=f"files > 0 AND unusable_files <= {MAX_INVALID_RATIO} * files"
    )


def compare_stages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each staged cell-month as kept, replaced or added, with its row count and rainfall."""
    current = after.selectExpr(
        *CELL_MONTH_KEY, "request_id", "rain_mm", "true AS is_current"
    )
    previous = before.filter(HAS_CELL).selectExpr(
        *CELL_MONTH_KEY, "request_id", "false AS is_current"
    )

    def max_request_id(condition: str) -> str:
        return f"max(request_id) FILTER (WHERE {condition})"

    origin = case_when(
        {
            "added": "every(is_current)",
            "kept": f"{max_request_id('is_current')} <=> {max_request_id('NOT is_current')}",
        },
        otherwise="replaced",
    )
    return (
        current.unionByName(previous, allowMissingColumns=True)
        .groupBy(*CELL_MONTH_KEY)
        .agg(
            *to_named_columns(
                origin=origin,
                request_id=max_request_id("is_current"),
                staged_rows="count_if(is_current)",
                rain_total_mm="sum(nanvl(rain_mm, NULL))",
            )
        )
    )


def with_due_months(years: DataFrame, today: date) -> DataFrame:
    """Explode `stage_year` into the months with data in the weather archive, allowing for its lag."""
    last_available_date = f"DATE'{today - ARCHIVE_DELAY}'"
    month_start = "make_date(stage_year, stage_month, 1)"
    return with_sql_columns(
        with_sql_columns(years, stage_month="explode(sequence(1, 12))"),
        is_complete=f"last_day({month_start}) <= {last_available_date}",
        start_date=month_start,
        end_date=f"least(last_day({month_start}), {last_available_date})",
    ).filter(f"start_date <= {last_available_date}")


def find_weather_gaps(
    facts: Facts,
    staged: DataFrame,
    today: date,
    years: Sequence[int] = clock.CALENDAR_YEARS,
    batch_size: int = 50,
) -> DataFrame:
    """Find the cell-months to fetch, in request batches. Incomplete months are always refetched."""
    year_filter = is_in("stage_year", years)
    cells = facts.accidents("accident_year", *CELL_KEY).withColumnRenamed(
        "accident_year", "stage_year"
    )
    expected = with_due_months(cells.filter(year_filter).distinct(), today)
    covered = with_sql_columns(
        staged.filter(year_filter).select(*CELL_MONTH_KEY).distinct(),
        is_complete="true",
    )
    gaps = expected.join(covered, [*CELL_MONTH_KEY, "is_complete"], "left_anti")
    numbered = with_row_number(gaps, STAGE_MONTH_COLUMNS, CELL_KEY, "cell_no")
    return with_sql_columns(
        numbered, batch_no=f"CAST((cell_no - 1) DIV {batch_size} AS INT)"
    ).drop("cell_no")


def compute_rain_accident_rates(facts: Facts, staged: DataFrame) -> DataFrame:
    """Compute accidents per 1000 observed cell-hours by rain intensity, and the ratio to the dry rate."""
    accident_totals = (
        facts.accidents(*CELL_HOUR, *CASUALTIES)
        .groupBy(*CELL_HOUR)
        .agg(
            *to_named_columns(
                accidents="count(*)",
                deaths="sum(death_count)",
                injuries="sum(injury_count)",
            )
        )
    )
    rain_bands = {
        "unknown": "rain_mm IS NULL OR isnan(rain_mm)",
        "dry": "rain_mm <= 0",
        "light": "rain_mm < 2.5D",
        "moderate": "rain_mm < 7.6D",
    }
    exposure = with_sql_columns(
        get_latest_observations(staged, "rain_mm").join(
            accident_totals.hint("merge"), list(CELL_HOUR), "left"
        ),
        rain_band=case_when(rain_bands, otherwise="heavy"),
        time_slot=clock.time_slot("hour(weather_hour)"),
    )
    metric_sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("accidents", "deaths", "injuries")
    }
    rates = with_sql_columns(
        exposure.groupBy("rain_band", "time_slot").agg(
            *to_named_columns(cell_hours="count(*)", **metric_sums)
        ),
        rate_per_1000="1000D * accidents / cell_hours",
    )
    dry_rate = (
        "max(IF(rain_band = 'dry', rate_per_1000, NULL)) OVER (PARTITION BY time_slot)"
    )
    return with_sql_columns(
        rates, relative_rate=f"try_divide(rate_per_1000, {dry_rate})"
    )


def compare_reported_and_observed_rain(facts: Facts, staged: DataFrame) -> DataFrame:
    """Count accidents per year by police-reported rain and measured rain."""

    def classify_rain(value: str, is_rain: str) -> str:
        return case_when(
            {"unknown": f"{value} IS NULL", "rain": is_rain}, otherwise="dry"
        )

    accidents = facts.accidents(
        *CELL_HOUR, "accident_year", "weather_condition", "road_surface_condition"
    )
    reports = (
        with_sql_columns(
            accidents,
            reported=classify_rain("weather_condition", categories.is_rainy()),
        )
        .groupBy(*CELL_HOUR, "accident_year", "reported")
        .agg(
            *to_named_columns(
                accidents="count(*)", wet=f"count_if({categories.is_wet()})"
            )
        )
    )
    rain_mm = "try_cast(rain_mm AS DECIMAL(6,2))"
    comparison = (
        reports.join(
            get_latest_observations(staged, "rain_mm").hint("merge"),
            list(CELL_HOUR),
            "left",
        )
        .groupBy(
            "accident_year",
            "reported",
            *to_named_columns(observed=classify_rain(rain_mm, f"{rain_mm} > 0")),
        )
        .agg(
            *to_named_columns(accidents="sum(accidents)", wet_road_accidents="sum(wet)")
        )
    )
    share_pct = "100D * accidents / sum(accidents) OVER (PARTITION BY accident_year)"
    return with_sql_columns(comparison, share_pct=share_pct)
