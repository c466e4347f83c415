"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting only
requires the normal equations, which are accumulated per partition. Isotonic regression on the
leave-one-out scores then calibrates each score into the probability that a document is high quality.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, expr

from lanternway.llm.batches import (
    to_bytes_list,
    to_padded_matrix,
    map_text_batches,
    matrix_to_list_array,
    slice_batches,
)
from lanternway.operators.fetch import collect_small, collect_aggregates
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.reuse import materialize

# Byte classes whose relative frequencies in a text are used as statistics.
BYTE_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:?",
    "symbols": b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTIC_NAMES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "repeated_lines",
    "finished_lines",
    "compressed_size",
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in BYTE_CLASSES.values()], float
)

MAX_Z_SCORE = 5.0
ROW_BATCH_SIZE = 2_048
SCORE_BIN_WIDTH = 0.001


def compute_document_statistics(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `(id, statistics)` for each full text, in `STATISTIC_NAMES` order; zeros if it has no words."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.array([_compute_text_statistics(text) for text in to_bytes_list(texts)])
        )

    statistics = map_text_batches(text_col, compute_batch, "ARRAY<DOUBLE>")
    return docs.select(col(id_col).alias("id"), statistics.alias("statistics"))


def _compute_text_statistics(text: bytes) -> list[float]:
    word_counts = Counter(text.lower().split())
    if not word_counts:
        return [0.0] * len(STATISTIC_NAMES)
    counts = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    n_words = counts.sum()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    class_fractions = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return [
        *np.sqrt(class_fractions),
        math.log(n_words),
        math.log(lengths @ counts / n_words),
        counts[lengths <= 3].sum() / n_words,
        len(word_counts) / n_words,
        math.sqrt(counts.max() / n_words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line[-1] in b'.?!"' for line in lines) / len(lines),
        min(1.0, len(zlib.compress(text, 1)) / len(text)),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        z_scores = (
            to_padded_matrix(statistics, len(self.mean)) - self.mean
        ) / self.deviation
        angles = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve through `(knots, levels)`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, statistics: pa.Array) -> np.ndarray:
        scores = (self.features(statistics) * self.weights).sum(axis=1)
        return np.interp(scores, self.knots, self.levels).round(9)


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    **fit_params: float,
) -> DataFrame:
    """Train on all documents labelled 0 or 1 in `labels` and score every document's text.

    Returns one row per row of `docs`: the id, `score` (the probability of label 1) and `predicted`
    (1 if the score is at least 0.5). `fit_params` are passed to `fit_quality_model`.

    Null, empty and blank texts all get the same score, and long texts are not truncated. Labels
    that are null or neither 0 nor 1 are ignored, and multiple labels for an id are averaged. Rows
    with a null id are scored but excluded from training. Without labels, every score is 0.5. Empty
    input returns no rows, and other columns are ignored.
    """
    statistics_df = materialize(
        compute_document_statistics(docs, id_col=id_col, text_col=text_col)
    )
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    model = fit_quality_model(
        adaptive_skew_join(statistics_df, labels_df, ["id"]), **fit_params
    )
    return predict_quality(statistics_df, model).withColumnRenamed("id", id_col)


def predict_quality(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return `(id, score, predicted)` for the output of `compute_document_statistics`."""

    @arrow_udf("DOUBLE")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, ROW_BATCH_SIZE):
            yield pa.array(model.probabilities(batch))

    scored_df = statistics_df.select(
        "id", predict_probability("statistics").alias("score")
    )
    return scored_df.withColumn("predicted", expr("CAST(score >= 0.5 AS INT)"))


def fit_quality_model(
    examples: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit on all `(statistics, label)` rows, collecting only bounded-size aggregates to the driver.

    Each frequency yields two features. `bandwidth` is the kernel bandwidth in standard deviations.
    """
    examples = materialize(examples.select("statistics", "label"))
    mean, std = _compute_mean_and_std(examples)
    frequency_matrix = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(mean), frequencies)
    )
    feature_map = FourierFeatures(mean, np.maximum(std, 0.01), frequency_matrix)
    normal_equations = _build_normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(
        normal_equations[:, :-1] + penalty * np.eye(feature_map.width)
    )
    weights = gram_inverse @ normal_equations[:, -1]
    score_bins = _bin_leave_one_out_scores(examples, feature_map, weights, gram_inverse)
    return QualityModel(feature_map, weights, *fit_isotonic_curve(score_bins))


def _compute_mean_and_std(examples: DataFrame) -> np.ndarray:
    """Return the mean and standard deviation of each statistic."""

    def build_aggregate_sql(aggregate: str) -> str:
        expressions = (
            f"coalesce({aggregate}(statistics[{i}]), 0)"
            for i in range(len(STATISTIC_NAMES))
        )
        return f"array({', '.join(expressions)}) AS {aggregate}"

    return np.array(
        collect_aggregates(
            examples, build_aggregate_sql("avg"), build_aggregate_sql("stddev_pop")
        )
    )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix `X.T @ X` with `X.T @ y` appended as the last column."""
    shape = feature_map.width, feature_map.width + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slice_batches(batches, ROW_BATCH_SIZE):
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["label"]])
        if sums.any():
            yield pa.record_batch(
                {"line": np.arange(len(sums)), "sums": matrix_to_list_array(sums)}
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        total = to_padded_matrix(partial_sums["sums"], shape[1]).sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {"line": partial_sums["line"][:1], "sums": matrix_to_list_array(total)}
        )

    schema = "line BIGINT, sums ARRAY<DOUBLE>"
    sums_df = (
        examples.mapInArrow(aggregate_partition, schema)
        .groupBy("line")
        .applyInArrow(merge_partial_sums, schema)
    )
    sums = np.zeros(shape)
    for row in collect_small(sums_df, "normal equations", limit=feature_map.width):
        sums[row.line] = row.sums
    return sums


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return `(score, label_sum, n_rows)` bins of the leave-one-out scores, in ascending order."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ROW_BATCH_SIZE):
            features = feature_map(batch["statistics"])
            label = batch["label"].to_numpy()
            leverage = (features @ gram_inverse * features).sum(axis=1)
            score = (features @ weights - leverage * label) / (1 - leverage)
            yield pa.record_batch(
                {"step": np.rint(score.clip(-1, 2) / SCORE_BIN_WIDTH), "label": label}
            )

    scored_df = examples.mapInArrow(score_leave_one_out, "step DOUBLE, label DOUBLE")
    score_bins = collect_small(
        scored_df.groupBy("step").agg(F.sum("label"), count("*")), "score steps"
    )
    return [
        (bin_index * SCORE_BIN_WIDTH, label_sum, n_rows)
        for bin_index, label_sum, n_rows in sorted(score_bins)
    ]


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on `(score, label_sum, n_rows)` bins.

    Returns the mean score and positive rate of each pool.
    """
    if not score_bins:
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for score, label_sum, n_rows in score_bins:
        pool = np.array([score * n_rows, label_sum, n_rows])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sum, label_sum, n_rows = np.transpose(pools)
    return score_sum / n_rows, label_sum / n_rows
