import numpy as np
import pytest

from lanternway.models import fatality
from lanternway.models.fatality import FEATURES, FatalityModel
from lanternway.models.forecast import forecast_monthly_accidents
from lanternway.models.profiles import TRAITS, cluster_risk_profiles
from lanternway.plans.facts import LandedFacts
from lanternway.queries import inputs, market_risk
from lanternway.storage.folder import StorageDirectory
from tests.builders import make_df, make_landed_df, make_party_row, collect_sorted


def features(spark, num_rows, is_fatal, light="'day'"):
    constant_exprs = (f"'x' AS {name}" for name in FEATURES if name != "light")
    return spark.range(num_rows).selectExpr(
        "string(id) AS accident_id",
        f"{is_fatal} AS is_fatal",
        f"{light} AS light",
        *constant_exprs,
    )


def test_fatality_model_auc_and_calibration_on_holdout_years(
    spark, data_root, tmp_path
):
    facts = inputs.facts(spark, str(data_root / "sf0.1"))
    scored_pdf = fatality.train_and_score(facts, str(tmp_path)).toArrow().to_pandas()
    num_fatal = scored_pdf.is_fatal.sum()
    num_rows = len(scored_pdf)
    rank_sum = scored_pdf.fatal_probability.rank()[scored_pdf.is_fatal].sum()
    auc = (rank_sum - num_fatal * (num_fatal + 1) / 2) / (
        num_fatal * (num_rows - num_fatal)
    )

    assert set(scored_pdf.accident_id.str[:4]) == {"2025", "2026"}
    assert auc > 0.72
    assert 0.8 < scored_pdf.fatal_probability.sum() / num_fatal < 1.25
    metrics = StorageDirectory(spark, str(tmp_path)).read_note("quality.json")
    assert metrics["auc"] == pytest.approx(auc, abs=0.002)


def test_reloaded_model_scores_identically_and_handles_unseen_categories(
    spark, tmp_path
):
    model = FatalityModel.fit(
        features(spark, 400, "id % 4 = 0", "IF(id % 2 = 0, 'dark', 'day')")
    )
    model.save(spark, str(tmp_path))
    test_df = features(spark, 3, "false", "array('day', 'unseen', 'dark')[id]")
    scores = collect_sorted(FatalityModel.load(spark, str(tmp_path)).score(test_df))
    assert scores == collect_sorted(model.score(test_df))
    day_prob, unseen_prob, dark_prob = (probability for _, _, probability in scores)
    assert 0 < day_prob < unseen_prob < dark_prob < 1


@pytest.mark.parametrize(
    "count, is_fatal, expected", [(0, "true", 0), (5, "false", 0), (5, "true", 1)]
)
def test_single_class_or_empty_training_set_predicts_constant(
    spark, tmp_path, count, is_fatal, expected
):
    FatalityModel.fit(features(spark, count, is_fatal)).save(spark, str(tmp_path))
    scored_df = FatalityModel.load(spark, str(tmp_path)).score(
        features(spark, 1, "true")
    )
    assert collect_sorted(scored_df, "fatal_probability") == [(expected,)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    forecasts = forecast_monthly_accidents(
        inputs.facts(spark, str(data_root / "sf0.1"))
    ).collect()
    absolute_error = sum(
        abs(row.forecast_accidents - row.actual_accidents) for row in forecasts
    )
    assert absolute_error < sum(
        abs(row.last_year_accidents - row.actual_accidents) for row in forecasts
    )


def test_forecast_extrapolates_trend_without_holdout_leakage(spark):
    counts_by_year = {2022: 1, 2023: 2, 2024: 3, 2025: 4, 2026: 50}
    rows = [
        make_party_row(
            year * 100 + i, accident_date=f"{year}0301", accident_time=str(i)
        )
        for year, count in counts_by_year.items()
        for i in range(count)
    ]
    rows += [
        make_party_row(1, accident_date="20210301", latitude="22.5"),
        make_party_row(2, accident_date="20260301", latitude="24"),
    ]
    facts = LandedFacts(make_landed_df(spark, "accident_rows", rows))
    march_df = forecast_monthly_accidents(facts).where("accident_month = 3")
    assert collect_sorted(march_df) == [("北部", 3, 50, 4, 5), ("南部", 3, 0, 0, 0)]


def test_clusters_are_compact_and_markets_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    markets_pdf = (
        market_risk.market_risk_profiles(spark, data_dir).toArrow().to_pandas()
    )
    features_pdf = markets_pdf[list(TRAITS)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(markets_pdf.profile_no).mean()
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_pdi.is_monotonic_increasing
    assert np.mean(squared_distances.argmin(axis=1) == markets_pdf.profile_no) >= 0.98
    assert (
        squared_distances.min(axis=1).sum() < 0.7 * (scaled_pdf.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "scores, expected", [([], []), ([0.1] * 3, [0] * 3), ([9.0, 1.0, 9.0], [1, 0, 1])]
)
def test_clustering_handles_few_or_identical_markets(spark, scores, expected):
    constant_exprs = (f"5D AS {name}" for name in TRAITS[1:])
    markets_df = make_df(
        spark, "market_lat INT, mean_pdi DOUBLE", enumerate(scores)
    ).selectExpr(
        "*",
        "0 AS market_lon",
        "'all' AS time_slot",
        "10 AS pedestrian_rows",
        *constant_exprs,
    )
    assert [
        profile_no
        for _, profile_no in collect_sorted(
            cluster_risk_profiles(markets_df), "market_lat", "profile_no"
        )
    ] == expected
