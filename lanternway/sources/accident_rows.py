"""Validation and type casting of landed accident rows (one row per party, all string fields)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanternway.functions import text
from lanternway.functions.clock import Calendar
from lanternway.functions.geo import COORDINATE_TYPE
from lanternway.functions.sql import with_sql_columns, case_when, struct_of
from lanternway.operators.reuse import with_pushdown_barrier

# Required formats of the accident key fields: yyyyMMdd, a valid HHmmss with optional leading
# zeros, and plain decimals within ±180 and ±90.
KEY_FORMATS = {
    "accident_date": "[0-9]{8}",
    "accident_time": "(?:(?:(?:(?:[01]?[0-9]|2[0-3])?[0-5])?[0-9])?[0-5])?[0-9]",
    "longitude": r"-?0*(?:(?:1[0-7][0-9]|[0-9]{1,2})(?:\.[0-9]+)?|180(?:\.0+)?)",
    "latitude": r"-?0*(?:[0-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)",
}
ROW_FORMATS = KEY_FORMATS | {
    "casualties_count": "死亡[0-9]{1,4};受傷[0-9]{1,4}",
    "party_sequence": "[0-9]{1,4}",
}

IS_VALID = "coalesce(is_well_formed AND in_calendar, false)"
OUTSIDE_CALENDAR = "outside_calendar"

# Approximate key shared by all valid rows of an accident; much cheaper than validating the rows.
APPROX_ACCIDENT_KEY = struct_of(
    day=text.number("accident_date"),
    time=text.number("accident_time"),
    latitude=text.number("latitude", COORDINATE_TYPE),
)


def matches_formats(formats: dict[str, str]) -> str:
    """Return a SQL predicate that is true if all fields match their formats.

    The fields are concatenated because a single regex match is cheaper than one per field.
    """
    concat_expr = "concat(" + ", '|', ".join(formats) + ")"
    return text.matches(concat_expr, r"\|".join(map(text.padded, formats.values())))


def parse_reported_date() -> str:
    """Return SQL that parses a row's date (null if invalid), even if other fields are invalid."""
    date_number = text.parse_integer("accident_date", KEY_FORMATS["accident_date"])
    date_parts = (
        f"{date_number} DIV 10000, {date_number} DIV 100 % 100, {date_number} % 100"
    )
    return f"date(try_make_timestamp_ntz({date_parts}, 0, 0, 0))"


def check_rows(landed: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Add typed `accident_at`, `point_lon` and `point_lat` columns and the `IS_VALID` flags."""
    numeric_df = landed.selectExpr(
        "*",
        f"{text.number('accident_date')} AS _date",
        f"{text.number('accident_time')} AS _time",
    )
    timestamp_parts = (
        f"{column} DIV 10000, {column} DIV 100 % 100, {column} % 100"
        for column in ("_date", "_time")
    )
    typed_df = with_pushdown_barrier(
        numeric_df,
        is_well_formed=matches_formats(ROW_FORMATS),
        accident_at=f"try_make_timestamp_ntz({', '.join(timestamp_parts)})",
        point_lon=text.number("longitude", COORDINATE_TYPE),
        point_lat=text.number("latitude", COORDINATE_TYPE),
    )
    return with_sql_columns(typed_df, in_calendar=calendar.covers("accident_at")).drop(
        "_date", "_time"
    )


def get_invalid_rows(
    checked_df: DataFrame, position_columns: Sequence[str]
) -> DataFrame:
    """Filter `check_rows` output to invalid rows, adding `position` and the first failed check."""
    failure_conditions = {
        f"bad_{field}": f"NOT coalesce({text.matches(field, text.padded(pattern))}, false)"
        for field, pattern in ROW_FORMATS.items()
    }
    return with_sql_columns(
        checked_df.filter(f"NOT {IS_VALID}"),
        position=f"concat_ws(':', {', '.join(position_columns)})",
        reason=case_when(
            failure_conditions | {"no_such_date": "accident_at IS NULL"},
            OUTSIDE_CALENDAR,
        ),
    )


def get_rejected_rows(landed: DataFrame) -> DataFrame:
    """Return deduplicated invalid rows with lineage, first failed check and the checked fields."""
    invalid_df = get_invalid_rows(check_rows(landed), ["row_id"])
    lineage_columns = ("delivered_at", "source_file", "position")
    return invalid_df.select(*lineage_columns, "reason", *ROW_FORMATS).distinct()
