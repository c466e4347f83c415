"""Tests that spatial joins of dense synthetic markets and pedestrians avoid shuffling the pairs."""

import pytest
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from lanternway.operators import spatial
from lanternway.plans import proximity
from lanternway.plans.markets import MARKET_KEY
from tests.builders import collect_sorted
from tests.comparing import sum_shuffle_metric


@pytest.fixture
def markets(spark):
    return spark.range(150).selectExpr(
        "CAST(25 + id / 5000 AS DECIMAL(10,6)) AS market_lat",
        "CAST(121.5 AS DECIMAL(10,6)) AS market_lon",
    )


@pytest.fixture
def walkers(spark):
    pedestrians_df = spark.range(400).selectExpr(
        "string(id) AS row_hash",
        "string(id % 390) AS accident_id",
        "make_date(2024, id % 2 + 1, 1) AS accident_date",
        "2024 AS accident_year",
        "CAST(25 + id % 390 / 20000 AS DECIMAL(10,6)) AS latitude",
        "CAST(121.51 AS DECIMAL(10,6)) AS longitude",
    )
    missing_columns = set(proximity.NEARBY_COLUMNS).difference(pedestrians_df.columns)
    return pedestrians_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )


def test_spatial_join_uses_small_partitions_aligned_by_month(
    markets, walkers, monkeypatch
):
    monkeypatch.setattr(spatial, "TILE_SIDE", 16)
    monkeypatch.setattr(spatial, "PAIRS_PER_TASK", 5000)
    nearby_df = proximity.nearby_box(walkers, markets)
    expected = collect_sorted(
        proximity.join_within_box(walkers, markets), *MARKET_KEY, "row_hash"
    )
    assert collect_sorted(nearby_df, *MARKET_KEY, "row_hash") == expected
    assert sum_shuffle_metric(nearby_df) < len(expected) / 50
    partition_counts_df = nearby_df.groupBy(
        spark_partition_id(), "accident_date"
    ).count()
    partition_ids, _, row_counts = zip(*collect_sorted(partition_counts_df))
    assert (
        max(row_counts) < 10_000 and len(partition_ids) <= len(set(partition_ids)) + 1
    )


def test_nearby_set_sizes_avoid_shuffling_single_pedestrian_accidents(markets, walkers):
    pairs_df = proximity.with_min_radius(
        proximity.join_within_box(walkers.coalesce(1), markets)
    )
    sizes_df = proximity.compute_nearby_set_sizes(pairs_df)
    assert sum_shuffle_metric(sizes_df) < pairs_df.count() / 5
    for radius in (500, 3000):
        by_market = pairs_df.filter(f"min_radius_m <= {radius}").groupBy(*MARKET_KEY)
        expected_df = by_market.agg(count("*"), count_distinct("accident_id"))
        actual_df = sizes_df.filter(f"radius_m = {radius} AND year_target = '2024'")
        assert collect_sorted(
            actual_df, *MARKET_KEY, "pedestrian_rows", "accidents"
        ) == collect_sorted(expected_df)
