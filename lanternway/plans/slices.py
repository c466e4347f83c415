"""The dashboard's time and area filters."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from lanternway.functions.clock import parse_date_arg
from lanternway.functions.sql import literal

_ALLOWED_VALUES = {
    "accident_quarter": range(1, 5),
    "accident_month": range(1, 13),
    "weekday_no": range(1, 8),
    "time_slot": ("Day", "Night"),
}
_DATE_BOUND_OPERATORS = {"first_day": ">=", "last_day": "<="}


@dataclass(frozen=True)
class Slice:
    """A set of filters combined with AND. None disables a filter. Monday is weekday 1.

    `Facts.during` applies the time filters to any analysis. Area filters apply to market accidents.
    """

    accident_year: int | None = None
    accident_quarter: int | None = None
    accident_month: int | None = None
    weekday_no: int | None = None
    time_slot: str | None = None
    region: str | None = None
    city: str | None = None
    first_day: date | str | None = None
    last_day: date | str | None = None

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if name in _ALLOWED_VALUES and value not in (None, *_ALLOWED_VALUES[name]):
                raise ValueError(
                    f"{name} must be one of {list(_ALLOWED_VALUES[name])}, not {value!r}"
                )

    def times(self) -> "Slice":
        return replace(self, region=None, city=None)

    def area(self) -> "Slice":
        return Slice(region=self.region, city=self.city)

    def columns(self) -> list[str]:
        """Return the columns required by `apply`."""
        return [column for column, _ in self._tests()]

    def apply(self, df: DataFrame) -> DataFrame:
        predicates = [f"{column} {condition}" for column, condition in self._tests()]
        return df.filter(" AND ".join(predicates)) if predicates else df

    def month_test(self) -> str:
        """Return a partition pruning predicate on `accident_year` and `accident_month`."""
        derived_columns = {"accident_quarter": "(accident_month + 2) DIV 3"}
        predicates = [
            f"{derived_columns.get(column, column)} {condition}"
            for column, condition in self._tests()
            if column in ("accident_year", "accident_quarter", "accident_month")
        ]
        for name, operator in _DATE_BOUND_OPERATORS.items():
            if (bound := getattr(self, name)) is not None:
                year_month = f"{parse_date_arg(bound, name):%Y%m}"
                predicates.append(
                    f"accident_year * 100 + accident_month {operator} {year_month}"
                )
        return " AND ".join(predicates) or "true"

    def _tests(self) -> list[tuple[str, str]]:
        return [
            (
                (
                    "accident_date",
                    f"{_DATE_BOUND_OPERATORS[name]} DATE'{parse_date_arg(value, name)}'",
                )
                if name in _DATE_BOUND_OPERATORS
                else (name, f"= {literal(value)}")
            )
            for name, value in asdict(self).items()
            if value is not None
        ]


def build_slice_cube(accidents: DataFrame) -> DataFrame:
    """Aggregate market accidents for every non-empty slice. Unset filters appear as 0 or 'all'.

    Accidents are pre-aggregated to the finest grain, so the 96 grouping sets expand a bounded
    number of rows rather than every accident.
    """
    return accidents.sparkSession.sql(
        """
        WITH finest AS (
            SELECT region, city, accident_year, accident_quarter, accident_month, weekday_no,
                time_slot, count(*) AS accidents, sum(pdi_score) AS pdi_total,
                sum(death_count) AS deaths, sum(injury_count) AS injuries
            FROM {accidents}
            GROUP BY ALL)
        SELECT coalesce(region, 'all') AS region, coalesce(city, 'all') AS city,
            coalesce(accident_year, 0) AS accident_year,
            coalesce(accident_quarter, 0) AS accident_quarter,
            coalesce(accident_month, 0) AS accident_month,
            coalesce(weekday_no, 0) AS weekday_no, coalesce(time_slot, 'all') AS time_slot,
            sum(accidents) AS accidents, sum(pdi_total) / sum(accidents) AS mean_pdi,
            sum(deaths) AS deaths, sum(injuries) AS injuries
        FROM finest
        GROUP BY ROLLUP (region, city),
            CUBE (accident_year, accident_quarter, accident_month, weekday_no, time_slot)
        """,
        accidents=accidents,
    )
