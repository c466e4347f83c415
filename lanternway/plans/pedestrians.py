"""Pedestrians in accidents within the national bounds, the base dataset for all market analysis."""

from pyspark.sql import DataFrame

from lanternway.functions import geo
from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.plans.columns import (
    CASUALTIES,
    ACCIDENT_KEY,
    ON_FOOT,
    PEDESTRIAN,
    PERSON_VEHICLE,
    ColumnExpr,
    select_columns,
)
from lanternway.plans.facts import Facts

INVOLVED_COLUMNS = (
    "row_hash",
    "accident_id",
    "accident_year",
    "accident_yearmonth",
    "accident_date",
    "accident_weekday",
    "is_holiday",
    "accident_time",
    "accident_hour",
    "latitude",
    "longitude",
    "region",
    "death_count",
    "injury_count",
    "cause_analysis_minor_individual",
    "cause_group",
    "party_action_major",
    "vehicle_type_major",
    "vehicle_type_minor",
    "is_primary_party_sequence",
    "serving_sharing_economy_or_delivery",
    "weather_condition",
    "light_condition",
    "road_surface_condition",
    "type_group",
)


def get_pedestrians(facts: Facts, *columns: str) -> DataFrame:
    """Return one row per pedestrian, with the accident key and the requested columns."""
    return facts.parties(*ACCIDENT_KEY, *columns, cohort=ON_FOOT).filter(
        geo.is_in_country()
    )


def get_pedestrian_accidents(facts: Facts, *columns: str) -> DataFrame:
    """Return one row per pedestrian accident. `columns` must be derivable from the accident key."""
    return select_columns(get_pedestrians(facts).distinct(), *ACCIDENT_KEY, *columns)


def build_pedestrian_involved(facts: Facts, calendar: DataFrame) -> DataFrame:
    """Build the denormalized pedestrian table with date, location, conditions and cause."""
    calendar_columns = ("accident_weekday", "is_holiday")
    pedestrians = get_pedestrians(
        facts, *(name for name in INVOLVED_COLUMNS if name not in calendar_columns)
    )
    dates = calendar.select("accident_date", *calendar_columns)
    return pedestrians.join(dates, "accident_date", "left").selectExpr(
        *INVOLVED_COLUMNS
    )


def filter_pedestrian_caused(involved: DataFrame) -> DataFrame:
    """Filter `build_pedestrian_involved` output to pedestrians who were the primary party."""
    return involved.filter("is_primary_party_sequence = 1")


def count_pedestrian_accidents_by_region(facts: Facts) -> DataFrame:
    """Count pedestrian accidents per month and geographic region."""
    key = ("accident_yearmonth", "region")
    return (
        get_pedestrian_accidents(facts, *key)
        .groupBy(*key)
        .agg(*to_named_columns(accidents="count(*)"))
    )


def flag_accident_cohorts(
    facts: Facts, *columns: str, **cohorts: ColumnExpr
) -> DataFrame:
    """Return all accidents with `columns` and one flag per cohort, true if any party is in it."""
    any_cohort = ColumnExpr(
        " OR ".join(f"({cohort.sql})" for cohort in cohorts.values()),
        tuple(
            dict.fromkeys(name for cohort in cohorts.values() for name in cohort.inputs)
        ),
    )
    key = list(facts.accident_key)
    flags = (
        facts.parties(*key, *any_cohort.inputs, cohort=any_cohort)
        .groupBy(*key)
        .agg(
            *to_named_columns(
                **{flag: f"any({cohort.sql})" for flag, cohort in cohorts.items()}
            )
        )
    )
    accidents = facts.accidents(*key, *columns)
    joined = accidents.join(flags.hint("merge"), key, "left")
    return with_sql_columns(
        joined, **{flag: f"coalesce({flag}, false)" for flag in cohorts}
    )


def summarize_pedestrian_cohorts(facts: Facts) -> DataFrame:
    """Count accidents and casualties per year and combination of the three pedestrian flags."""
    accidents = flag_accident_cohorts(
        facts,
        "accident_year",
        *CASUALTIES,
        *PERSON_VEHICLE.inputs,
        has_person_on_foot=ON_FOOT,
        has_pedestrian=PEDESTRIAN,
    )
    return (
        with_sql_columns(
            accidents, is_person_vehicle=f"coalesce({PERSON_VEHICLE.sql}, false)"
        )
        .groupBy(
            "accident_year", "has_person_on_foot", "has_pedestrian", "is_person_vehicle"
        )
        .agg(
            *to_named_columns(
                accidents="count(*)",
                deaths="sum(death_count)",
                injuries="sum(injury_count)",
            )
        )
    )
