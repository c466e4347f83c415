"""Builders for small test inputs. All accidents, people and places are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanternway.sources.landing import ACCIDENT_FIELDS, SCHEMAS
from lanternway.sources.regions import CityRegions
from lanternway.sources.weather import MEASURES

FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1, 17) for month in (2, 3, 4))
PEDESTRIAN_FIELDS = {"vehicle_type_major": "人", "vehicle_type_minor": "行人"}
CITIES = [
    ("臺甲市", 1, "北部", "北部", "北部"),
    ("乙山縣", 2, "東部", "東部與東部離島", "北部"),
    ("丙港市", 3, "南部", "南部", "南部"),
]
HEADERS = [
    (name.upper(), name, i, 5) for i, name in enumerate(ACCIDENT_FIELDS, start=1)
]


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_landed_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    return make_df(spark, SCHEMAS[table], rows)


def land_file(data_dir: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Add a file to a landing table by atomic rename, so streams never read a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), data_dir / file_name)
    (data_dir / file_name).rename(table_dir / file_name)


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted with nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def make_regions(spark: SparkSession) -> CityRegions:
    return CityRegions.from_table(make_landed_df(spark, "city_regions", CITIES))


def make_party_row(
    row_id: int, delivered_at: datetime = FEBRUARY, **overrides: str | None
) -> dict:
    """Build a valid party row. All rows belong to the same accident unless overridden."""
    return {
        "row_id": row_id,
        "delivered_at": delivered_at,
        "source_file": f"{delivered_at:%Y-%m}.csv",
        "accident_date": "20240101",
        "accident_time": "83000",
        "longitude": "121.5",
        "latitude": "25.0",
        "accident_category": "A2",
        "accident_type_major": "人與車",
        "casualties_count": "死亡0;受傷2",
        "party_sequence": "1",
        "gender": "女",
        "age": "30",
    } | overrides


def make_csv_bytes(
    rows: Sequence[Mapping], fields: Sequence[str] = ACCIDENT_FIELDS
) -> bytes:
    buffer = io.StringIO()
    records = ([row.get(name) for name in fields] for row in rows)
    csv.writer(buffer).writerows(
        [[name.upper() for name in fields], *records, ["printed"], ["end"]]
    )
    return buffer.getvalue().encode()


def make_zip_bytes(members: Mapping[bytes, bytes]) -> bytes:
    """Build a ZIP archive with the given raw bytes as member names and the UTF-8 flag unset."""
    buffer = io.BytesIO()
    placeholders = {
        name: f"#{i}".ljust(len(name), "#") for i, name in enumerate(members)
    }
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(placeholders[name], content)
    payload = buffer.getvalue()
    for name, placeholder in placeholders.items():
        payload = payload.replace(placeholder.encode(), name)
    return payload


def make_download(
    download_id: int, file_type: str, payload: bytes, landed_at: datetime = APRIL
) -> tuple:
    return download_id, landed_at, f"file{download_id}", file_type, payload


def period(
    open_day: int,
    open_time: str,
    close_day: int | None = None,
    close_time: str | None = None,
) -> dict:
    closing = (
        {} if close_day is None else {"close": {"day": close_day, "time": close_time}}
    )
    return {"open": {"day": open_day, "time": open_time}} | closing


def make_place_response(
    response_id: int,
    name: str = "甲夜市",
    centre: tuple[float, float] = (25.0, 121.5),
    reach: float | None = None,
    periods: Sequence[dict] = (period(1, "1700", 1, "2300"),),
    fetched_at: datetime = FEBRUARY,
    **overrides: object,
) -> tuple:
    """Build a place response with an optional square viewport of half-width `reach` degrees."""
    lat, lng = centre
    geometry = {"location": {"lat": lat, "lng": lng}}
    if reach is not None:
        geometry["viewport"] = {
            "northeast": {"lat": lat + reach, "lng": lng + reach},
            "southwest": {"lat": lat - reach, "lng": lng - reach},
        }
    result = {
        "name": name,
        "formatted_address": "100台甲市東區一路1號",
        "geometry": geometry,
        "opening_hours": {"periods": list(periods)},
    }
    return (
        response_id,
        fetched_at,
        name,
        json.dumps({"status": "OK", "result": result | overrides}),
    )


def make_weather_reading(
    reading_id: int, time: str | None, **overrides: object
) -> dict:
    """Build a staged January 2024 weather reading for the grid cell used by `make_party_row`."""
    return {
        "reading_id": reading_id,
        "staged_file": "january",
        "stage_year": 2024,
        "stage_month": 1,
        "datetime_iso8601": time,
        "latitude_round": 25.0,
        "longitude_round": 121.5,
        "rain_mm": 0.0,
    } | overrides


def make_weather_record(*times: str, **overrides: object) -> dict:
    measures = {name: [1] * len(times) for name in MEASURES}
    return {
        "latitude": 0.0,
        "longitude": 0.0,
        "hourly": {"time": times} | measures | overrides,
    }


def make_weather_response(
    request_id: int,
    body: object,
    points: Sequence[tuple[float, float]] = ((25.0, 121.5),),
    year: int = 2024,
    month: int = 1,
) -> tuple:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        request_id,
        APRIL,
        year,
        month,
        [{"lat": lat, "lon": lon} for lat, lon in points],
        text,
    )
