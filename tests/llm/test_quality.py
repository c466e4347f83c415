import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanternway.llm.batches import matrix_to_list_array
from lanternway.llm.quality import (
    SCORE_BIN_WIDTH,
    STATISTIC_NAMES,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_quality_scores,
)
from lanternway.llm.queries import document_quality
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_labelled_texts(count):
    """Yield `(text, label)` pairs of clean prose (1), corrupting every third text (0)."""
    rng = random.Random(0)
    for i in range(count):
        words = (text := generate_prose(rng, rng.randint(30, 400))).split()
        corrupted = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:1] * len(words)),
        ]
        yield (text, 1) if i % 3 else (rng.choice(corrupted), 0)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 5))
    feature_map = FourierFeatures(
        np.zeros(5), np.ones(5), rng.normal(0, 1 / 2, (5, 8000))
    )
    features = feature_map(matrix_to_list_array(points))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    knots, levels = fit_isotonic_curve(
        [(0.0, 0, 2), (1.0, 3, 4), (2.0, 1, 4), (3.0, 1, 1)]
    )
    assert (knots.tolist(), levels.tolist()) == ([0, 1.5, 3], [0, 0.5, 1])


def test_fit_matches_dense_ridge_regression_with_leave_one_out_calibration(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(120, len(STATISTIC_NAMES)))
    labels = 1.0 * (points[:, :3].sum(axis=1) + rng.normal(size=120) > 0)
    df = make_df(
        spark, "statistics ARRAY<DOUBLE>, label DOUBLE", zip(points.tolist(), labels)
    )
    model = fit_quality_model(df.repartition(5), frequencies=16, penalty=0.3)
    angles = (
        (points - points.mean(axis=0)) / points.std(axis=0) @ model.features.frequencies
    )
    features = np.hstack([np.cos(angles), np.sin(angles)]) / 4

    def fit_ridge(train_rows):
        x, y = features[train_rows], labels[train_rows]
        return np.linalg.solve(x.T @ x + 0.3 * np.eye(32), x.T @ y)

    bins = np.rint(
        [
            features[i] @ fit_ridge(np.arange(120) != i) / SCORE_BIN_WIDTH
            for i in range(120)
        ]
    )
    unique_bins = np.unique(bins)
    bin_stats = [
        (b * SCORE_BIN_WIDTH, labels[bins == b].sum(), sum(bins == b))
        for b in unique_bins
    ]
    expected = np.interp(
        features @ fit_ridge(slice(None)), *fit_isotonic_curve(bin_stats)
    )
    assert model.probabilities(matrix_to_list_array(points)) == pytest.approx(
        expected, abs=1e-6
    )


def test_scores_are_calibrated_against_noisy_labels(spark):
    texts, true_labels = zip(*generate_labelled_texts(1500))
    rng = random.Random(1)
    noisy_labels = [
        (i, label ^ (rng.random() < 0.2)) for i, label in enumerate(true_labels[:1200])
    ]
    scored = compute_quality_scores(
        documents(spark, texts),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, noisy_labels)),
    )
    _, scores, predicted = np.array(collect_sorted(scored)[1200:]).T
    is_good = np.array(true_labels[1200:]) == 1
    assert (predicted == is_good).mean() > 0.95
    assert (scores[is_good].mean(), scores[~is_good].mean()) == pytest.approx(
        (0.8, 0.2), abs=0.06
    )


def test_handles_edge_case_texts_and_labels(spark):
    texts, true_labels = zip(*generate_labelled_texts(90))
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 300_000), texts[1]]
    labels = [*enumerate(true_labels), (1, 1), (2, None), (3, 7), (None, 0), (10**9, 0)]
    rows = [*enumerate([*texts, *edge_cases]), (None, texts[1]), (1, texts[1])]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    scored = collect_sorted(
        compute_quality_scores(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert len(scored) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert scores[90] == scores[91] == scores[92]
    assert scores[1] == scores[98] == scores[None] > 0.5 > scores[0]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_returns_constant_score_with_too_few_labels(spark, labels, score):
    scored = compute_quality_scores(
        documents(spark, ["a b", "c"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert collect_sorted(scored, "score") == [(score,)] * 2


def test_empty_input_returns_empty_output(spark):
    assert compute_quality_scores(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [(0, 1)])
    ).isEmpty()


def test_query_does_not_train_on_held_out_labels(spark, tmp_path):
    texts, true_labels = zip(*generate_labelled_texts(150))
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(150)]

    def run_query(name, labels):
        documents(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        make_df(spark, LABELS_SCHEMA, enumerate(labels)).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return np.array(collect_sorted(document_quality(spark, f"{tmp_path}/{name}")))

    baseline = run_query("honest", true_labels)
    assert baseline[:, 1].tolist() == held_out
    assert np.allclose(
        baseline, run_query("flipped", map(int.__xor__, true_labels, held_out))
    )


def test_held_out_accuracy_on_corpus(spark, data_dir):
    scored = document_quality(spark, data_dir).where("held_out").toArrow().to_pandas()
    joined = scored.merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    ).dropna()
    assert (joined.predicted == joined.quality).mean() > 0.95
