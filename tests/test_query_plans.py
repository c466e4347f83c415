"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from lanternway.operators.joins import adaptive_skew_join
from lanternway.plans.facts import LandedFacts
from lanternway.queries.catalogue import get_all_queries
from tests.builders import make_landed_df, make_party_row
from tests.comparing import settings


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    return lambda name: get_final_plan(
        get_all_queries()[name](spark, str(data_root / "sf0.001")), capsys
    )


@pytest.mark.parametrize("name", ["nearby_box", "within_radius"])
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python|MapInArrow", plan_of(name))


def test_weather_is_filtered_to_accident_hours_before_first_shuffle(plan_of):
    plan_above_scan = plan_of("weather_facts").split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan.rsplit("Exchange", 1)[1]


def test_duplicates_are_partially_aggregated_before_shuffle(spark, capsys):
    facts = LandedFacts(
        make_landed_df(spark, "accident_rows", [make_party_row(1)] * 20)
    )
    plan = get_final_plan(facts.accidents("accident_id", "death_count"), capsys)
    assert "Window" not in plan
    assert plan.index("Exchange") < plan.index("partial_max")


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "hash(id) AS v", "IF(id % 3 > 0, 0, id) AS k"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        plan = get_final_plan(
            adaptive_skew_join(df, df.groupBy("k").count(), ["k"]), capsys
        )
    assert "skew=true" in plan
