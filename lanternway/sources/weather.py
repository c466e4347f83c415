"""Parse weather API responses and convert hourly readings to the staging schema."""

from pyspark.sql import DataFrame

from lanternway.functions import text
from lanternway.functions.geo import grid_index, snap_to_grid
from lanternway.functions.sql import with_sql_columns, case_when
from lanternway.operators.reuse import with_pushdown_barrier

# Maps each hourly array in the API response to its staging column.
MEASURES = {
    "temperature_2m": "temperature_2m_degree",
    "apparent_temperature": "apparent_temperature_degree",
    "rain": "rain_mm",
    "precipitation": "precipitation_mm",
    "weather_code": "weather_code",
    "wind_speed_10m": "wind_speed_10m_km_per_h",
    "wind_gusts_10m": "wind_gusts_10m_km_per_h",
}
MAX_INVALID_RATIO = "0.2"

CELL_KEY = ("cell_lat", "cell_lon")
STAGE_MONTH_COLUMNS = ("stage_year", "stage_month")
CELL_MONTH_KEY = (*STAGE_MONTH_COLUMNS, *CELL_KEY)
HAS_CELL = "cell_lat IS NOT NULL AND cell_lon IS NOT NULL"
# Orders readings oldest to newest. Historical readings have a null `request_id` and sort first.
READING_ORDER = ("request_id", "point_no", "reading_id")
STAGE_COLUMNS = (
    *CELL_MONTH_KEY,
    "staged_file",
    *READING_ORDER,
    "datetime_iso8601",
    *MEASURES.values(),
)

_MEASURE_ARRAY_FIELDS = ", ".join(f"{name}: ARRAY<DOUBLE>" for name in MEASURES)
BODY_SCHEMA = (
    f"ARRAY<STRUCT<hourly: STRUCT<time: ARRAY<STRING>, {_MEASURE_ARRAY_FIELDS}>>>"
)


def to_stage_schema(weather_hours: DataFrame) -> DataFrame:
    """Convert historical readings to the staging schema, snapping coordinates to the grid.

    Out-of-range points have no cell; their grid indices go in `far_cell`, which isn't staged.
    """
    snapped_df = with_sql_columns(
        weather_hours,
        cell_lat=snap_to_grid("latitude_round"),
        cell_lon=snap_to_grid("longitude_round"),
        request_id="CAST(NULL AS BIGINT)",
        point_no="CAST(NULL AS INT)",
    )
    lat_index, lon_index = map(grid_index, ("latitude_round", "longitude_round"))
    # Adding zero normalizes -0.0 to 0.0.
    grid_key = (
        f"concat(nanvl({lat_index}, NULL) + 0, ' ', nanvl({lon_index}, NULL) + 0)"
    )
    return snapped_df.selectExpr(
        *STAGE_COLUMNS, f"IF({HAS_CELL}, NULL, {grid_key}) AS far_cell"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with parsed `records` (null where invalid) and add any `reject_reason`.

    A record is valid if all hourly arrays are present and have the same length.
    """
    is_valid = " AND ".join(
        f"array_size(r.hourly.{name}) = array_size(r.hourly.time)" for name in MEASURES
    )
    body = text.parse_json("body", BODY_SCHEMA)
    parsed_df = with_pushdown_barrier(
        responses, records=f"transform({body}, r -> IF({is_valid}, r.hourly, NULL))"
    )
    skipped_points = (
        "array_compact(transform(records, (r, i) -> IF(r IS NULL, i + 1, NULL)))"
    )
    reason = case_when(
        {
            "no_body": "body IS NULL",
            "unreadable_body": "records IS NULL",
            "no_records": "size(records) = 0",
            "count_mismatch": "size(records) <> size(points)",
            "too_many_unusable": f"size(skipped_points) > {MAX_INVALID_RATIO} * size(records)",
        }
    )
    return with_sql_columns(
        with_sql_columns(parsed_df, skipped_points=skipped_points), reject_reason=reason
    ).drop("body")


def get_response_errors(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses with their reason, plus accepted responses with skipped records."""
    errors = parsed_df.filter(
        "reject_reason IS NOT NULL OR array_size(skipped_points) > 0"
    )
    return errors.drop("records")


def extract_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid record of each accepted response, with its `hourly` arrays.

    The cell comes from the requested point. The API returns coordinates on its own grid, which
    wouldn't join to any accident.
    """
    accepted_df = parsed_df.filter("reject_reason IS NULL")
    records = accepted_df.selectExpr("*", "posexplode(records) AS (_at, hourly)")
    return records.filter("hourly IS NOT NULL").selectExpr(
        "request_id",
        "_at + 1 AS point_no",
        "request_year AS stage_year",
        "request_month AS stage_month",
        f"{snap_to_grid('points[_at].lat')} AS cell_lat",
        f"{snap_to_grid('points[_at].lon')} AS cell_lon",
        "hourly",
    )


def explode_hourly_records(records: DataFrame) -> DataFrame:
    """Explode each record's parallel arrays into one row per hour."""
    hourly_df = records.selectExpr(
        "*", "posexplode(hourly.time) AS (_at, datetime_iso8601)"
    )
    measure_exprs = {
        column: f"hourly.{field}[_at]" for field, column in MEASURES.items()
    }
    measure_exprs["weather_code"] = f"try_cast({measure_exprs['weather_code']} AS INT)"
    return with_sql_columns(hourly_df, hour_no="_at + 1", **measure_exprs).drop(
        "hourly", "_at"
    )
