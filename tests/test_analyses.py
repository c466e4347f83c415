"""Boundary tests for the marts and the area and market analyses."""

import pyarrow.compute as pc
import pytest

from lanternway.functions import categories, scoring
from tests.builders import make_df, collect_sorted

MARKET_ACCIDENTS_SCHEMA = """market_name STRING, city STRING, region STRING, accident_year INT,
    weekday_no INT, death_count INT, injury_count INT, pdi_score DOUBLE"""


@pytest.fixture
def accidents(spark):
    """Return market accidents with no fatalities and no 2022 rows for city "a"."""
    rows = [
        ("a", 2021, 2.0),
        ("a", 2023, 2.0),
        ("b", 2021, 4.0),
        ("b", 2022, 4.0),
        ("b", 2022, 4.0),
    ]
    return make_df(
        spark,
        MARKET_ACCIDENTS_SCHEMA,
        [
            ("m", city, "north", year, year - 2020, 0, 1, score)
            for city, year, score in rows
        ],
    )


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"no INT, x {data_type}", enumerate(values))
    return [result for _, result in collect_sorted(df, "no", expression)]


def test_age_band_starts_at_nearest_multiple_of_ten(spark):
    bands = {
        -1: "未知",
        0: "未知",
        17: "< 18歲",
        19: "18 & 19歲",
        24: "20 - 29歲",
        25: "30 - 39歲",
        85: "90 - 99歲",
        90: "未知",
    }
    assert evaluate(spark, categories.age_band("x"), "INT", bands) == list(
        bands.values()
    )


def test_pdi_score_is_50_percent_higher_during_market_hours(spark):
    scores = {0: 21, 1: 14, 12: 14, 16: 14, 17: 21, 23: 21}
    assert evaluate(spark, scoring.pdi_score("x", "1", "2"), "INT", scores) == list(
        scores.values()
    )


def test_risk_level_at_thresholds(spark):
    levels = {
        None: "無資料",
        0.31: "極危險",
        0.3: "危險",
        0.15: "注意",
        0.05: "基準水準",
        -0.05: "基準水準",
        -0.06: "安全",
    }
    assert evaluate(spark, scoring.risk_level("x"), "DOUBLE", levels) == list(
        levels.values()
    )
