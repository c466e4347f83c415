"""Tests for fact table layout: shuffle-free bucketed joins and spatial data skipping."""

import math
import re
from itertools import pairwise

import pytest

from lanternway.functions import geo
from lanternway.functions.geo import Box
from lanternway.jobs.accidents import load_accidents, load_rows
from lanternway.plans.hotspots import find_hotspots
from lanternway.plans.pedestrians import get_pedestrians
from lanternway.plans.slices import Slice
from lanternway.sources.accident_rows import IS_VALID, check_rows
from lanternway.storage import schema
from lanternway.storage.dealing import prepare_facts
from lanternway.storage.layout import TableLayout
from lanternway.storage.warehouse import Warehouse
from tests.builders import (
    MARCH,
    PEDESTRIAN_FIELDS,
    make_landed_df,
    make_party_row,
    collect_sorted,
)
from tests.comparing import (
    iter_plan_nodes,
    count_scanned_rows,
    settings,
    sum_shuffle_metric,
)
from tests.deliveries import assert_facts_match

NUM_ACCIDENTS = 60_000
HISTORY_ROWS = [
    make_party_row(
        i,
        accident_date=f"2024{i % 3 + 1:02}01",
        accident_time=str(i),
        **PEDESTRIAN_FIELDS,
    )
    for i in range(30)
]
INCREMENTAL_ROWS = [
    make_party_row(
        30,
        MARCH,
        accident_time="3",
        weather_condition="雨",
        age="7",
        **PEDESTRIAN_FIELDS,
    )
]


def count_three_way_join_shuffles(warehouse):
    pedestrians_df = get_pedestrians(
        warehouse.facts(), "death_count", "weather_condition", "type_group"
    )
    node_names = [node.nodeName() for node in iter_plan_nodes(pedestrians_df)]
    assert node_names.count("SortMergeJoin") == 2
    return node_names.count("Exchange")


def test_facts_stay_colocated_across_upserts_sessions_and_rebucketing(spark, tmp_path):
    location = str(tmp_path / "a warehouse")
    warehouse = Warehouse(spark, location, buckets=3)
    load_rows(warehouse, make_landed_df(spark, "accident_rows", HISTORY_ROWS))
    assert count_three_way_join_shuffles(warehouse) == 0

    for (table,) in collect_sorted(
        spark.sql("SHOW TABLES LIKE 'lanternway_*'"), "tableName"
    ):
        spark.sql(f"DROP TABLE {table}")
    reopened = Warehouse(spark.newSession(), location, buckets=5)
    load_rows(
        reopened, make_landed_df(reopened.spark, "accident_rows", INCREMENTAL_ROWS)
    )
    assert reopened.buckets() == 3 and count_three_way_join_shuffles(reopened) == 0
    assert_facts_match(reopened, HISTORY_ROWS + INCREMENTAL_ROWS)

    february_facts = warehouse.facts().during(
        Slice(first_day="2024-02-01", last_day="2024-02-29")
    )
    assert (
        count_scanned_rows(get_pedestrians(february_facts, "weather_condition"))
        == 3 * 10
    )

    warehouse.rebucket(0)
    assert count_three_way_join_shuffles(warehouse) > 0
    warehouse.rebucket()
    assert count_three_way_join_shuffles(warehouse) == 0
    assert_facts_match(warehouse, HISTORY_ROWS + INCREMENTAL_ROWS)


@pytest.mark.parametrize("buckets", [0, 1])
def test_writes_one_file_per_month_with_aqe_disabled(spark, tmp_path, buckets):
    df = spark.range(0, 300, 1, 6).selectExpr("id", "int(id % 3) AS month")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        TableLayout(bucket_by="id", buckets=buckets).write(
            df, f"{tmp_path}/rows", ["month"]
        )
    assert len(list(tmp_path.glob("rows/month=*/*.parquet"))) == 3


def test_initial_load_shuffles_rows_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    rows = [
        make_party_row(
            i, accident_date=f"2024{i % 3 * 2 + 1:02}01", latitude=f"25.{i % 4500:04}"
        )
        for i in range(6000)
    ]
    valid_df = check_rows(make_landed_df(spark, "accident_rows", rows)).filter(IS_VALID)
    parties_df = prepare_facts(warehouse, valid_df, ["row_id"]).parties(
        "accident_id", "hit_and_run"
    )
    assert (
        sum_shuffle_metric(parties_df) == len(rows)
        and parties_df.rdd.getNumPartitions() > 1
    )
    load_rows(warehouse, make_landed_df(spark, "accident_rows", rows))
    assert_facts_match(warehouse, rows)
    for spec in schema.ACCIDENT_FACTS:
        assert len(warehouse.read(spec).inputFiles()) == 3 * 2


def test_initial_load_deduplicates_heavily_repeated_rows_before_shuffle(
    spark, warehouse
):
    valid_df = check_rows(
        make_landed_df(spark, "accident_rows", [make_party_row(1)] * 5000)
    ).filter(IS_VALID)
    assert (
        sum_shuffle_metric(
            prepare_facts(warehouse, valid_df, ["row_id"]).parties("hit_and_run")
        )
        < 500
    )


@pytest.mark.parametrize("buckets", [0, 1])
def test_hash_column_compresses_to_near_binary_size(spark, tmp_path, buckets):
    df = spark.range(10_000).selectExpr("md5(string(id)) AS id", "1 AS month")
    TableLayout(bucket_by="id", buckets=buckets).write(
        df, f"{tmp_path}/rows", ["month"]
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("rows/*/*.parquet"))
        < 22 * 10_000
    )


def test_bucket_count_scales_with_square_root_of_row_count(warehouse):
    warehouse.expect(rows=4 * 10**12)
    warehouse.expect(rows=1)
    assert warehouse.buckets() == 4000


def test_standalone_accident_load_sets_bucket_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr("lanternway.storage.warehouse.ROWS_IN_ONE_BUCKET", 1)
    monkeypatch.setattr("lanternway.storage.warehouse.CORES_PER_BUCKET", 10**6)
    warehouse.create_tables()
    load_accidents(warehouse, make_landed_df(spark, "accident_rows", HISTORY_ROWS[:9]))
    assert warehouse.buckets() == 3


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cell_size = 360 / 2**geo.HILBERT_LEVELS
    cells_df = spark.range(32 * 32).selectExpr("id % 32 AS x", "id DIV 32 AS y")
    key = geo.hilbert_key(
        f"(y + 3200.5) * {cell_size}D", f"(x - 96 + 0.5) * {cell_size}D"
    )
    ordered_cells = collect_sorted(cells_df, key, "x", "y")
    assert all(
        b[0] - a[0] == 1 == math.dist(a[1:], b[1:]) for a, b in pairwise(ordered_cells)
    )


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    """Return a warehouse with a year of synthetic accidents, three per uniformly spread point."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("country")), buckets=2)
    accidents_df = spark.range(NUM_ACCIDENTS).selectExpr(
        "string(id) AS accident_id",
        "22 + pmod(hash(id DIV 3, 1), 3000000) / 1e6 AS latitude",
        "120 + pmod(hash(id DIV 3, 2), 2000000) / 1e6 AS longitude",
        "id % 2 AS death_count",
        "1 AS injury_count",
        "2024 AS accident_year",
        "id % 12 + 1 AS accident_month",
    )
    warehouse.upsert(
        schema.ACCIDENTS,
        warehouse.read(schema.ACCIDENTS).unionByName(accidents_df, True),
    )
    return warehouse


@pytest.mark.parametrize(
    "box", [Box.around(23.5, 121, 3), Box("24.9", "25", "120", "120.1")]
)
def test_small_bounding_box_scans_under_10_percent_of_accidents(spark, country, box):
    hotspots_df = find_hotspots(country.facts(), area=box.holds())
    assert 0 < count_scanned_rows(hotspots_df) < NUM_ACCIDENTS / 10
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}):
        assert (
            collect_sorted(hotspots_df)
            == collect_sorted(find_hotspots(country.facts(), area=box.holds()))
            != []
        )


def test_bounding_box_rounds_centre_half_up_and_has_inclusive_bounds():
    bounds = re.findall(r"-?[\d.]+", Box.around(25.00005, "-0.00005", 0.111).holds())
    assert bounds == ["24.999100", "25.001100", "-0.001100", "0.000900"]
    assert "24.995496 AND 25.004504" in Box.around(25, 121).holds()
    for radius in (-1, math.nan):
        with pytest.raises(ValueError):
            Box.around(25, 121, radius)
