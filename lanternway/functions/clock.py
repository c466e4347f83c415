"""Date and time helpers. Timestamps are timezone-naive and independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from lanternway.functions.sql import array_of

# Years covered by the default calendar, before any extension.
CALENDAR_YEARS = range(2021, 2027)
FIRST_DAY = date(CALENDAR_YEARS[0], 1, 1)
LAST_DAY = date(CALENDAR_YEARS[-1], 12, 31)

# Weekday names by language, Monday first.
WEEKDAY_NAMES = {
    "zh_tw": ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"),
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
}

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class Calendar:
    """The valid accident dates, stored as inclusive date ranges."""

    spans: tuple[tuple[date, date], ...] = ((FIRST_DAY, LAST_DAY),)

    @classmethod
    def of_days(cls, days: Iterable[date]) -> "Calendar":
        """Build a calendar covering exactly `days`, or the default calendar if `days` is empty."""
        days, one_day = set(days), timedelta(days=1)
        starts = sorted(
            day for day in days if day == date.min or day - one_day not in days
        )
        ends = sorted(
            day for day in days if day == date.max or day + one_day not in days
        )
        return cls(tuple(zip(starts, ends, strict=True))) if days else cls()

    def years(self) -> list[int]:
        year_ranges = (range(start.year, end.year + 1) for start, end in self.spans)
        return sorted(set().union(*year_ranges))

    def covers(self, timestamp: str) -> str:
        predicates = (
            f"{timestamp} BETWEEN TIMESTAMP_NTZ'{start}' AND TIMESTAMP_NTZ'{end} 23:59:59'"
            for start, end in self.spans
        )
        return f"({' OR '.join(predicates)})"


def parse_date_arg(value: date | str | None, name: str) -> date:
    """Parse and validate a date argument, given as a date or a yyyy-MM-dd string."""
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ValueError(
            f"{name} must be a date like 2024-01-31, not {value!r}"
        ) from None


def day_id(day: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def weekday_name(day: str, language: str = "zh_tw") -> str:
    if language not in WEEKDAY_NAMES:
        raise ValueError(
            f"language must be one of {sorted(WEEKDAY_NAMES)}, not {language!r}"
        )
    return f"{array_of(WEEKDAY_NAMES[language])}[weekday({day})]"


def time_of_day(timestamp: str) -> str:
    """Format a timestamp as HH:mm:ss."""
    return f"substring(CAST({timestamp} AS STRING), 12)"


def year_month(timestamp: str) -> str:
    """Format a date or timestamp as yyyy-MM."""
    return f"concat(year({timestamp}), '-', lpad(month({timestamp}), 2, '0'))"


def time_slot(hour: str) -> str:
    return f"IF({hour} BETWEEN 6 AND 17, 'Day', 'Night')"


def round_to_hour(timestamp: str) -> str:
    """Round to the nearest hour. Minute 30 rounds up, rolling over the day or year if needed."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return f"timestampadd(HOUR, hour({timestamp}) + minute({timestamp}) DIV 30, {midnight})"


def second_of_day(time: str) -> str:
    """Convert an HH:mm:ss string to seconds since midnight."""
    hours, minutes, seconds = (
        f"CAST(substring({time}, {pos}, 2) AS INT)" for pos in (1, 4, 7)
    )
    return f"({hours} * 3600 + {minutes} * 60 + {seconds})"
