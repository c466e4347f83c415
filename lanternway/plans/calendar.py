"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame

from lanternway.functions import clock
from lanternway.functions.sql import with_sql_columns, literal

NO_ACTIVITY = "無特殊活動"


def build_calendar(
    activities: DataFrame,
    start: date | str = clock.FIRST_DAY,
    end: date | str = clock.LAST_DAY,
    language: str = "zh_tw",
) -> DataFrame:
    """Build one row per date in the inclusive range. Weekends and activity days are holidays."""
    start = clock.parse_date_arg(start, "start")
    end = clock.parse_date_arg(end, "end")
    if end < start:
        raise ValueError(f"the calendar ends on {end}, before it starts on {start}")
    offsets = activities.sparkSession.range((end - start).days + 1, numPartitions=1)
    days = offsets.selectExpr(
        f"date_add(DATE'{start}', CAST(id AS INT)) AS activity_date"
    )
    labelled = with_sql_columns(
        days.join(activities, "activity_date", "left"),
        national_activity=f"coalesce(activity_name, {literal(NO_ACTIVITY)})",
    )
    is_holiday = (
        f"weekday(activity_date) >= 5 OR national_activity <> {literal(NO_ACTIVITY)}"
    )
    return labelled.selectExpr(
        "activity_date AS accident_date",
        f"{clock.day_id('activity_date')} AS day_id",
        f"{clock.weekday_name('activity_date', language)} AS accident_weekday",
        f"IF({is_holiday}, 1, 0) AS is_holiday",
        "national_activity",
    )
