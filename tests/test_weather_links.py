"""Tests that linking weather does not shuffle the bucketed accident table, using synthetic data."""

from lanternway.jobs.accidents import load_accidents
from lanternway.jobs.weather import link_weather
from lanternway.sources.weather import to_stage_schema
from lanternway.storage import schema
from lanternway.storage.layout import TableLayout
from lanternway.storage.warehouse import Warehouse
from tests.builders import make_landed_df, make_party_row, make_weather_reading
from tests.comparing import settings, sum_shuffle_metric


def test_shuffles_only_weather_links(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    coordinates = {"latitude": "25.05", "longitude": "121.55"}
    rows = [
        make_party_row(i, accident_time=f"{i % 20}00{i // 20:02}", **coordinates)
        for i in range(100)
    ]
    load_accidents(warehouse, make_landed_df(spark, "accident_rows", rows))
    original_write = TableLayout.write
    shuffled_row_counts = []

    def spy_write(layout, df, *args):
        if layout.buckets:
            shuffled_row_counts.append(
                sum_shuffle_metric(df) + (0 if layout.is_dealt else df.count())
            )
        original_write(layout, df, *args)

    monkeypatch.setattr(TableLayout, "write", spy_write)
    reading = make_weather_reading(
        1, "2024-01-01T08:00", latitude_round=25.05, longitude_round=121.55
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        link_weather(
            warehouse,
            to_stage_schema(make_landed_df(spark, "weather_hours", [reading])),
        )
    accidents_df = warehouse.read(schema.ACCIDENTS)
    assert (
        shuffled_row_counts
        == [accidents_df.filter(f"weather_record_id <> {schema.NO_WEATHER_ID}").count()]
        == [5]
    )
    assert accidents_df.count() == 100 and len(accidents_df.inputFiles()) == 2
