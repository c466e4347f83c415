"""Warehouse table definitions: schemas, keys and upsert rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from lanternway.functions.geo import CELL_COORDINATE_TYPE, COORDINATE_TYPE
from lanternway.operators.merge import ColumnPick, first, pick_last
from lanternway.plans import columns, markets
from lanternway.plans.weather import STORED_MEASURES
from lanternway.sources.landing import ACCIDENT_TEXT_SCHEMA
from lanternway.sources.places import VIEWPORT_COLUMNS
from lanternway.sources.weather import CELL_KEY, READING_ORDER

NO_WEATHER_ID = -1


@dataclass(frozen=True)
class TableSpec:
    """A table definition and the `operators.merge.upsert` arguments used to load it.

    `period` lists the partition columns: year and, optionally, month. `identifier` is the column
    that foreign keys reference, and `references` maps foreign key columns to their parent tables.
    Both `identifier` and `natural_key` must be unique; `key` is used if there is no natural key.
    """

    name: str
    schema: str
    key: Sequence[str]
    updated: Sequence[str] = ()
    first_by: Sequence[str] = ()
    last_by: Sequence[str] = ()
    stamps: Sequence[ColumnPick] = ()
    period: Sequence[str] = ()
    identifier: str | None = None
    natural_key: Sequence[str] = ()
    required: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)


def _columns_ddl(names: Iterable[str], data_type: str = "STRING") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_dimension_spec(
    name: str, identifier: str, attributes: Sequence[str]
) -> TableSpec:
    schema = f"{_columns_ddl(attributes)}, {identifier} BIGINT"
    return TableSpec(name, schema, key=attributes, identifier=identifier)


_ACCIDENT_MONTH_COLUMNS = ("accident_year", "accident_month")
_FIRST_REPORT_DDL = "first_delivered_at TIMESTAMP_NTZ, first_row_id BIGINT"
_LAST_REPORT_DDL = f"delivered_at TIMESTAMP_NTZ, row_id BIGINT, {_columns_ddl(_ACCIDENT_MONTH_COLUMNS, 'INT')}"
_LATEST_DELIVERY_ORDER = ("delivered_at", "~row_id")

DAYS = TableSpec(
    "dim_day",
    "accident_date DATE, day_id INT, accident_weekday STRING, is_holiday INT,"
    " national_activity STRING",
    key=["accident_date"],
    updated=["accident_weekday"],
    identifier="day_id",
    required=["accident_date", "accident_weekday", "is_holiday", "national_activity"],
)
ACCIDENT_TYPES = _build_dimension_spec(
    "dim_accident_type", "accident_type_id", columns.TYPE_ATTRIBUTES
)
ROAD_DESIGNS = _build_dimension_spec(
    "dim_road_design", "road_design_id", columns.ROAD_ATTRIBUTES
)
LANE_DESIGNS = _build_dimension_spec(
    "dim_lane_design", "lane_design_id", columns.LANE_ATTRIBUTES
)

ACCIDENTS = TableSpec(
    "fact_accident",
    f"""accident_id STRING, accident_type_id BIGINT, day_id INT, weather_record_id BIGINT,
    accident_at TIMESTAMP_NTZ, longitude {COORDINATE_TYPE}, latitude {COORDINATE_TYPE}, death_count INT,
    injury_count INT, {_LAST_REPORT_DDL}""",
    key=["accident_id"],
    updated=["accident_type_id", *columns.CASUALTIES, *columns.LAST_REPORT_ORDER],
    last_by=_LATEST_DELIVERY_ORDER,
    period=_ACCIDENT_MONTH_COLUMNS,
    identifier="accident_id",
    natural_key=columns.ACCIDENT_KEY,
    required=[*columns.ACCIDENT_KEY, *columns.CASUALTIES],
    references={
        "accident_type_id": ACCIDENT_TYPES.name,
        "day_id": DAYS.name,
        "weather_record_id": "fact_hourly_weather",
    },
)
ENVIRONMENTS = TableSpec(
    "fact_environment",
    f"""accident_id STRING, weather_condition STRING, light_condition STRING,
    speed_limit_primary_party INT, road_design_id BIGINT, lane_design_id BIGINT,
    {_columns_ddl(columns.SCENE_ATTRIBUTES)}, {_FIRST_REPORT_DDL}, {_LAST_REPORT_DDL}""",
    key=["accident_id"],
    updated=["weather_condition", *columns.LAST_REPORT_ORDER],
    first_by=columns.FIRST_REPORT_ORDER,
    last_by=_LATEST_DELIVERY_ORDER,
    period=_ACCIDENT_MONTH_COLUMNS,
    identifier="accident_id",
    references={
        "accident_id": ACCIDENTS.name,
        "road_design_id": ROAD_DESIGNS.name,
        "lane_design_id": LANE_DESIGNS.name,
    },
)
PARTIES = TableSpec(
    "fact_party",
    f"""row_hash STRING, accident_id STRING, party_sequence INT, is_primary_party_sequence INT,
    gender STRING, age INT, {_columns_ddl(columns.PARTY_ATTRIBUTES)}, hit_and_run INT,
    {_FIRST_REPORT_DDL}, {_LAST_REPORT_DDL}""",
    key=["row_hash"],
    updated=["hit_and_run", *columns.LAST_REPORT_ORDER],
    first_by=columns.FIRST_REPORT_ORDER,
    last_by=columns.LAST_REPORT_ORDER,
    period=_ACCIDENT_MONTH_COLUMNS,
    identifier="row_hash",
    required=["party_sequence", "is_primary_party_sequence", "hit_and_run"],
    references={"accident_id": ACCIDENTS.name},
)
ACCIDENT_FACTS = (ACCIDENTS, ENVIRONMENTS, PARTIES)
STAR_TABLES = (DAYS, ACCIDENT_TYPES, ROAD_DESIGNS, LANE_DESIGNS, *ACCIDENT_FACTS)

WEATHER = TableSpec(
    "fact_hourly_weather",
    f"""weather_record_id BIGINT, hash_value STRING, observation_datetime TIMESTAMP_NTZ,
    {_columns_ddl(CELL_KEY, CELL_COORDINATE_TYPE)}, temperature_degree DECIMAL(6,2),
    apparent_temperature_degree DECIMAL(6,2), rain_within_hour_mm DECIMAL(6,2),
    precipitation_mm DECIMAL(6,2), weather_code INT, wind_speed_10m_km_per_h DECIMAL(6,2),
    wind_gusts_10m_km_per_h DECIMAL(6,2), request_id BIGINT, point_no INT, reading_id BIGINT,
    observation_year INT, observation_month INT""",
    key=["hash_value"],
    updated=[*STORED_MEASURES, *READING_ORDER],
    last_by=READING_ORDER,
    period=("observation_year", "observation_month"),
    identifier="weather_record_id",
    natural_key=["observation_datetime", *CELL_KEY],
    required=["hash_value", "observation_datetime", *CELL_KEY],
)
MARKETS = TableSpec(
    "fact_night_market",
    f"""{_columns_ddl(markets.CENTRE_COLUMNS, COORDINATE_TYPE)}, business_weekday STRING, market_name STRING,
    region STRING, city STRING, district STRING, zipcode STRING, area_road STRING, rating DOUBLE,
    map_url STRING, {_columns_ddl(markets.HOURS_COLUMNS)}, {_columns_ddl(VIEWPORT_COLUMNS, COORDINATE_TYPE)},
    created_on TIMESTAMP_NTZ, updated_on TIMESTAMP_NTZ, first_fetched_at TIMESTAMP_NTZ,
    first_response_id BIGINT, fetched_at TIMESTAMP_NTZ, response_id BIGINT""",
    key=[*markets.CENTRE_COLUMNS, "business_weekday"],
    updated=[*markets.HOURS_COLUMNS, *markets.LAST_RESPONSE_ORDER],
    first_by=markets.FIRST_RESPONSE_ORDER,
    last_by=markets.LAST_RESPONSE_ORDER,
    stamps=[
        first(["created_on"], by=["created_on"]),
        pick_last(["updated_on"], by=["updated_on"]),
    ],
    required=[
        *markets.CENTRE_COLUMNS,
        "business_weekday",
        "market_name",
        "created_on",
        "updated_on",
    ],
)
DIMENSIONS_AND_FACTS = (*STAR_TABLES, WEATHER, MARKETS)

LOADED_FILES = TableSpec(
    "progress/loaded_files",
    "source_file STRING, fingerprint BIGINT",
    key=["source_file"],
    updated=["fingerprint"],
)
DOWNLOADS = TableSpec(
    "progress/downloads",
    "file_name STRING, landed_at TIMESTAMP_NTZ, checksum BIGINT, delivered_at TIMESTAMP_NTZ",
    key=["file_name", "landed_at", "checksum"],
)
BATCH_COUNTS = TableSpec(
    "progress/batch_counts",
    """stream_name STRING, batch_id BIGINT, input_name STRING, read_rows BIGINT, valid_rows BIGINT,
    rejected_rows BIGINT""",
    key=["stream_name", "batch_id", "input_name"],
    updated=["read_rows", "valid_rows", "rejected_rows"],
)
# Retains all weather read by the link stream, since a late-arriving accident may match any of it.
OBSERVATIONS = TableSpec(
    "progress/observations",
    f"""weather_hour TIMESTAMP_NTZ, {_columns_ddl(CELL_KEY, CELL_COORDINATE_TYPE)},
    {_columns_ddl(STORED_MEASURES.values(), "DOUBLE")}, request_id BIGINT, point_no INT,
    reading_id BIGINT, observation_year INT, observation_month INT""",
    key=["weather_hour", *CELL_KEY],
    updated=[*STORED_MEASURES.values(), *READING_ORDER],
    last_by=READING_ORDER,
    period=WEATHER.period,
)
# Rejected rows are stored in full so they can be reprocessed once the calendar covers their date.
REJECTED_ROWS = TableSpec(
    "quarantine/accident_rows",
    f"""delivered_at TIMESTAMP_NTZ, source_file STRING, position STRING, reason STRING,
    {ACCIDENT_TEXT_SCHEMA}, delivery_year INT""",
    key=["delivered_at", "source_file", "position"],
    period=["delivery_year"],
)
RELEASED_ROWS = replace(REJECTED_ROWS, name="quarantine/released_rows")
REJECTED_FILES = TableSpec(
    "quarantine/accident_files",
    "download_id BIGINT, member_no INT, source_file STRING, problem STRING, missing_columns STRING",
    key=["download_id", "member_no", "source_file"],
    updated=["problem", "missing_columns"],
)
REJECTED_PLACES = TableSpec(
    "quarantine/place_responses",
    "response_id BIGINT, fetched_at TIMESTAMP_NTZ, query_name STRING, body STRING, reason STRING",
    key=["response_id"],
)
SKIPPED_READINGS = TableSpec(
    "quarantine/weather_readings",
    "batch_id BIGINT, staged_file STRING, reason STRING, skipped_rows BIGINT",
    key=["batch_id", "staged_file", "reason"],
    updated=["skipped_rows"],
)
QUARANTINE_TABLES = (
    REJECTED_ROWS,
    RELEASED_ROWS,
    REJECTED_FILES,
    REJECTED_PLACES,
    SKIPPED_READINGS,
)
PROGRESS_TABLES = (LOADED_FILES, DOWNLOADS, BATCH_COUNTS, OBSERVATIONS)
ALL_TABLES = (*DIMENSIONS_AND_FACTS, *QUARANTINE_TABLES, *PROGRESS_TABLES)
