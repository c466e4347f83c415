"""Schemas and readers for the landing tables."""

from pyspark.sql import DataFrame, SparkSession

# The string fields of an accident file, in their usual order.
ACCIDENT_FIELDS = (
    "accident_year",
    "accident_month",
    "accident_date",
    "accident_time",
    "accident_category",
    "police_department",
    "accident_location",
    "weather_condition",
    "light_condition",
    "road_type_primary_party",
    "speed_limit_primary_party",
    "road_form_major",
    "road_form_minor",
    "accident_position_major",
    "accident_position_minor",
    "road_surface_pavement",
    "road_surface_condition",
    "road_surface_defect",
    "road_obstacle",
    "sight_distance_quality",
    "sight_distance",
    "traffic_signal_type",
    "traffic_signal_action",
    "lane_divider_direction_major",
    "lane_divider_direction_minor",
    "lane_divider_main_general",
    "lane_divider_fast_slow",
    "lane_edge_marking",
    "accident_type_major",
    "accident_type_minor",
    "cause_analysis_major_primary",
    "cause_analysis_minor_primary",
    "casualties_count",
    "party_sequence",
    "vehicle_type_major",
    "vehicle_type_minor",
    "gender",
    "age",
    "protective_equipment",
    "mobile_device_usage",
    "party_action_major",
    "party_action_minor",
    "impact_point_major_initial",
    "impact_point_minor_initial",
    "impact_point_major_other",
    "impact_point_minor_other",
    "cause_analysis_major_individual",
    "cause_analysis_minor_individual",
    "hit_and_run",
    "longitude",
    "latitude",
    "serving_sharing_economy_or_delivery",
)
ACCIDENT_TEXT_SCHEMA = ", ".join(f"{name} STRING" for name in ACCIDENT_FIELDS)

_PAGES_SCHEMA = "page_id BIGINT, fetched_at TIMESTAMP_NTZ, url STRING, html STRING"

SCHEMAS = {
    "accident_rows": (
        f"row_id BIGINT, delivered_at TIMESTAMP_NTZ, source_file STRING, {ACCIDENT_TEXT_SCHEMA}"
    ),
    "accident_downloads": """
        download_id BIGINT, landed_at TIMESTAMP_NTZ, file_name STRING, file_type STRING,
        payload BINARY""",
    "portal_pages": _PAGES_SCHEMA,
    "market_pages": _PAGES_SCHEMA,
    "place_responses": """
        response_id BIGINT, fetched_at TIMESTAMP_NTZ, query_name STRING, body STRING""",
    "weather_responses": """
        request_id BIGINT, fetched_at TIMESTAMP_NTZ, request_year INT, request_month INT,
        points ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>, body STRING""",
    "weather_hours": """
        reading_id BIGINT, staged_file STRING, stage_year INT, stage_month INT,
        datetime_iso8601 STRING, temperature_2m_degree DOUBLE, apparent_temperature_degree DOUBLE,
        rain_mm DOUBLE, precipitation_mm DOUBLE, weather_code INT, wind_speed_10m_km_per_h DOUBLE,
        wind_gusts_10m_km_per_h DOUBLE, latitude_round DOUBLE, longitude_round DOUBLE""",
    "national_activities": "activity_date DATE, activity_name STRING",
    "city_regions": """
        city STRING, sort_order INT, load_region STRING, national_region STRING,
        compare_region STRING""",
    "csv_headers": "header_text STRING, field_name STRING, field_no INT, max_length INT",
}


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_landed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a landing table, reading at most `files_per_batch` new files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob: a plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
