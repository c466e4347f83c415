"""Central definitions of the accident and party columns available to analyses."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanternway.functions import categories, clock, geo, scoring, text
from lanternway.functions.sql import literal


@dataclass(frozen=True)
class ColumnExpr:
    """A SQL expression and its input columns."""

    sql: str
    inputs: tuple[str, ...]


# The natural key of an accident: its timestamp and coordinates.
ACCIDENT_KEY = ("accident_at", "longitude", "latitude")
# Columns that uniquely identify a party within an accident.
PARTY_IDENTITY = (
    "party_sequence",
    "age",
    "gender",
    "cause_analysis_minor_individual",
    "impact_point_minor_other",
)

CASUALTIES = ("death_count", "injury_count")
TYPE_ATTRIBUTES = (
    "accident_category",
    "accident_position_major",
    "accident_position_minor",
    "accident_type_major",
    "accident_type_minor",
)
ROAD_ATTRIBUTES = ("road_type_primary_party", "road_form_major", "road_form_minor")
LANE_ATTRIBUTES = (
    "lane_divider_direction_major",
    "lane_divider_direction_minor",
    "lane_divider_main_general",
    "lane_divider_fast_slow",
    "lane_edge_marking",
)
SCENE_ATTRIBUTES = (
    "road_surface_pavement",
    "road_surface_condition",
    "road_surface_defect",
    "road_obstacle",
    "sight_distance_quality",
    "sight_distance",
    "traffic_signal_type",
    "traffic_signal_action",
)
ENVIRONMENT = (
    "weather_condition",
    "light_condition",
    "speed_limit_primary_party",
    *ROAD_ATTRIBUTES,
    *LANE_ATTRIBUTES,
    *SCENE_ATTRIBUTES,
)
PARTY_ATTRIBUTES = (
    "protective_equipment",
    "mobile_device_usage",
    "party_action_major",
    "party_action_minor",
    "vehicle_type_major",
    "vehicle_type_minor",
    "cause_analysis_major_individual",
    "cause_analysis_minor_individual",
    "serving_sharing_economy_or_delivery",
    "impact_point_major_initial",
    "impact_point_minor_initial",
    "impact_point_major_other",
    "impact_point_minor_other",
)
PARTY_COLUMNS = (
    "party_sequence",
    "is_primary_party_sequence",
    "gender",
    "age",
    *PARTY_ATTRIBUTES,
    "hit_and_run",
)
# Lineage: the landed rows that supplied a record's immutable and updatable columns, respectively.
FIRST_REPORT_ORDER = ("first_delivered_at", "first_row_id")
LAST_REPORT_ORDER = ("delivered_at", "row_id")
PARTY_RECORD_COLUMNS = (
    "row_hash",
    *PARTY_COLUMNS,
    *FIRST_REPORT_ORDER,
    *LAST_REPORT_ORDER,
)

_TIMESTAMP_INPUTS = ("accident_at",)
_HOUR = "hour(accident_at)"
_ACCIDENT_HASH_INPUTS = (
    "replace(CAST(accident_at AS STRING), ' ', '|')",
    "longitude",
    "latitude",
)
_PARTY_HASH_INPUTS = [
    f"coalesce(CAST({name} AS STRING), 'nan')" for name in PARTY_IDENTITY
]
_DAY_ID = clock.day_id("accident_at")
_ACCIDENT_ID = (
    f"concat({_DAY_ID}, {text.sha256_prefix(*_ACCIDENT_HASH_INPUTS, length=16)})"
)

DERIVED_COLUMNS = {
    "accident_id": ColumnExpr(_ACCIDENT_ID, ACCIDENT_KEY),
    "row_hash": ColumnExpr(
        text.sha256_prefix(_ACCIDENT_ID, *_PARTY_HASH_INPUTS, length=32),
        (*ACCIDENT_KEY, *PARTY_IDENTITY),
    ),
    "is_primary_party_sequence": ColumnExpr(
        "IF(party_sequence = 1, 1, 0)", ("party_sequence",)
    ),
    "accident_year": ColumnExpr("year(accident_at)", _TIMESTAMP_INPUTS),
    "accident_month": ColumnExpr("month(accident_at)", _TIMESTAMP_INPUTS),
    "accident_date": ColumnExpr("CAST(accident_at AS DATE)", _TIMESTAMP_INPUTS),
    "accident_time": ColumnExpr(clock.time_of_day("accident_at"), _TIMESTAMP_INPUTS),
    "accident_quarter": ColumnExpr("quarter(accident_at)", _TIMESTAMP_INPUTS),
    "accident_hour": ColumnExpr(_HOUR, _TIMESTAMP_INPUTS),
    "accident_yearmonth": ColumnExpr(
        clock.year_month("accident_at"), _TIMESTAMP_INPUTS
    ),
    "accident_weekday": ColumnExpr(
        clock.weekday_name("accident_at"), _TIMESTAMP_INPUTS
    ),
    "day_id": ColumnExpr(_DAY_ID, _TIMESTAMP_INPUTS),
    "year_quarter": ColumnExpr(
        "concat(year(accident_at), ' Q', quarter(accident_at))", _TIMESTAMP_INPUTS
    ),
    "weekday_no": ColumnExpr("weekday(accident_at) + 1", _TIMESTAMP_INPUTS),
    "time_slot": ColumnExpr(clock.time_slot(_HOUR), _TIMESTAMP_INPUTS),
    "weather_hour": ColumnExpr(clock.round_to_hour("accident_at"), _TIMESTAMP_INPUTS),
    "cell_lat": ColumnExpr(geo.snap_to_grid("latitude"), ("latitude",)),
    "cell_lon": ColumnExpr(geo.snap_to_grid("longitude"), ("longitude",)),
    "in_country": ColumnExpr(geo.is_in_country(), ("latitude", "longitude")),
    "region": ColumnExpr(geo.geographic_region(), ("latitude", "longitude")),
    "type_group": ColumnExpr(categories.type_group(), ("accident_type_major",)),
    "vehicle_group": ColumnExpr(categories.vehicle_group(), ("vehicle_type_major",)),
    "cause_group": ColumnExpr(
        categories.cause_group(), ("cause_analysis_major_individual",)
    ),
    "severity": ColumnExpr(scoring.severity(), CASUALTIES),
    "weight": ColumnExpr(scoring.hour_weight(_HOUR), _TIMESTAMP_INPUTS),
    "pdi_score": ColumnExpr(
        scoring.pdi_score(_HOUR), (*CASUALTIES, *_TIMESTAMP_INPUTS)
    ),
    "point_class": ColumnExpr(scoring.marker_category(), CASUALTIES),
}

# The three definitions of a pedestrian accident that different reports use.
ON_FOOT = ColumnExpr(
    "vehicle_type_major = '人' AND vehicle_type_minor <> '乘客'",
    ("vehicle_type_major", "vehicle_type_minor"),
)
PEDESTRIAN = ColumnExpr("vehicle_type_minor = '行人'", ("vehicle_type_minor",))
PERSON_VEHICLE = ColumnExpr(
    f"{categories.type_group()} = {literal(categories.PERSON_VEHICLE_TYPE)}",
    ("accident_type_major",),
)


def get_source_columns(
    names: Iterable[str], precomputed: Collection[str] = ()
) -> list[str]:
    """Return the source columns required to produce the named columns."""
    to_derive = DERIVED_COLUMNS.keys() - precomputed
    dependencies = (
        DERIVED_COLUMNS[name].inputs if name in to_derive else (name,) for name in names
    )
    return list(dict.fromkeys(name for inputs in dependencies for name in inputs))


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select each named column once, deriving any that are missing from `df`."""
    existing = set(df.columns)
    requested = dict.fromkeys(names)
    return df.selectExpr(
        *(
            name if name in existing else f"{DERIVED_COLUMNS[name].sql} AS {name}"
            for name in requested
        )
    )
