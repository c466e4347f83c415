"""Logistic regression model that predicts whether an accident is fatal from its conditions."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lanternway.errors import JobError
from lanternway.functions.sql import with_sql_columns, to_named_columns
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.reuse import materialize
from lanternway.plans.columns import ON_FOOT
from lanternway.plans.facts import Facts
from lanternway.storage.folder import StorageDirectory

log = logging.getLogger(__name__)

# Avoid target leakage: category, casualty and delivery details would reveal the outcome.
ACCIDENT_FEATURES = {
    "hours": "accident_hour DIV 3",
    "region": "region",
    "type_group": "type_group",
    "weather": "weather_condition",
    "light": "light_condition",
    "speed_limit": "speed_limit_primary_party",
}
_ACCIDENT_INPUTS = (
    "accident_hour",
    "region",
    "type_group",
    "weather_condition",
    "light_condition",
    "speed_limit_primary_party",
)
PARTY_FEATURES = {
    "oldest_decade": "max(IF(age BETWEEN 1 AND 120, least(age DIV 10, 8), NULL))",
    "has_person_on_foot": f"any({ON_FOOT.sql})",
    "has_heavy_vehicle": "any(vehicle_type_major RLIKE '^大|聯結|曳引')",
    "has_two_wheeler": "any(vehicle_type_major IN ('機車', '慢車'))",
    "has_unprotected_party": "any(protective_equipment RLIKE '^(沒有|未)')",
}
_PARTY_INPUTS = ("age", *ON_FOOT.inputs, "protective_equipment")
FEATURES = (*ACCIDENT_FEATURES, *PARTY_FEATURES)

NUM_HASHED_FEATURES = 4096
# Regularization strength as an equivalent number of accidents, so it weakens as the data grows.
PRIOR_ACCIDENTS = 3.0


def build_accident_features(facts: Facts) -> DataFrame:
    """Return one row per accident with its year, the `is_fatal` label and `FEATURES` as strings."""
    join_key = list(facts.accident_key)
    parties_df = (
        facts.parties(*join_key, *_PARTY_INPUTS)
        .groupBy(*join_key)
        .agg(*to_named_columns(**PARTY_FEATURES))
    )
    accident_columns = (
        *join_key,
        "accident_id",
        "accident_year",
        "death_count",
        *_ACCIDENT_INPUTS,
    )
    accidents_df = facts.accidents(*accident_columns).join(
        parties_df.hint("merge"), join_key, "left"
    )
    feature_exprs = ACCIDENT_FEATURES | {name: name for name in PARTY_FEATURES}
    return accidents_df.selectExpr(
        "accident_id",
        "accident_year",
        "death_count > 0 AS is_fatal",
        *(
            f"coalesce(CAST({sql} AS STRING), '') AS {name}"
            for name, sql in feature_exprs.items()
        ),
    )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics for scored accidents. `auc` is None unless both classes are present."""

    accidents: int
    fatal_share: float | None
    mean_probability: float | None
    auc: float | None


@dataclass(frozen=True)
class FatalityModel:
    """A fitted regression, or the base rate `fatal_share` if the training data lacked a class."""

    fatal_share: float
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(cls, features_df: DataFrame) -> "FatalityModel":
        """Fit the model, grouping identical examples into weighted rows to bound the input size."""
        weighted_df = materialize(features_df.groupBy(*FEATURES, "is_fatal").count())
        total_count, fatal_count = collect_aggregates(
            weighted_df, "sum(count)", "sum(IF(is_fatal, count, 0))"
        )
        if not total_count or fatal_count in (0, total_count):
            return cls(fatal_count / total_count if total_count else 0.0)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_ACCIDENTS / total_count,
            standardization=False,
            maxIter=25,
        )
        training_df = with_sql_columns(
            _hash_features(weighted_df), label="CAST(is_fatal AS DOUBLE)"
        )
        return cls(fatal_count / total_count, estimator.fit(training_df))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FatalityModel":
        metadata = StorageDirectory(spark, location).read_note("model.json")
        if metadata is None:
            raise JobError(f"there is no complete model at {location}")
        if not metadata["has_regression"]:
            return cls(metadata["fatal_share"])
        return cls(
            metadata["fatal_share"],
            LogisticRegressionModel.load(f"{location}/regression"),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new location."""
        if self.regression:
            self.regression.save(f"{location}/regression")
        metadata = {
            "fatal_share": self.fatal_share,
            "has_regression": self.regression is not None,
        }
        StorageDirectory(spark, location).write_note("model.json", metadata)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Predict each accident's `fatal_probability`. Values unseen in training have no effect."""
        probability_sql = f"{self.fatal_share}D"
        if self.regression:
            scored_df = self.regression.transform(_hash_features(features_df))
            features_df = scored_df.withColumn(
                "probability", vector_to_array("probability")
            )
            probability_sql = "round(probability[1], 8)"
        return features_df.selectExpr(
            "accident_id", "is_fatal", f"{probability_sql} AS fatal_probability"
        )


def evaluate_scores(scored_df: DataFrame) -> EvaluationMetrics:
    """Compute evaluation metrics, approximating ROC AUC with 10,001 probability bins."""
    bins_df = scored_df.groupBy(
        *to_named_columns(bin="floor(fatal_probability * 10000)")
    ).agg(
        *to_named_columns(
            fatal="CAST(count_if(is_fatal) AS DOUBLE)",
            other="CAST(count_if(NOT is_fatal) AS DOUBLE)",
            expected="sum(fatal_probability)",
        )
    )
    summary = collect_aggregates(
        with_sql_columns(
            bins_df, outranked="sum(other) OVER (ORDER BY bin) - other / 2"
        ),
        "CAST(coalesce(sum(fatal + other), 0) AS BIGINT)",
        "sum(fatal) / sum(fatal + other)",
        "sum(expected) / sum(fatal + other)",
        "try_divide(sum(fatal * outranked), sum(fatal) * sum(other))",
    )
    return EvaluationMetrics(*summary)


def train_and_score(
    facts: Facts, location: str, last_training_year: int = 2024
) -> DataFrame:
    """Train through `last_training_year`, score later years, and save the model and its metrics."""
    features_df = materialize(build_accident_features(facts))
    spark = features_df.sparkSession
    model = FatalityModel.fit(
        features_df.filter(f"accident_year <= {last_training_year}")
    )
    model.save(spark, location)
    scored_df = materialize(
        model.score(features_df.filter(f"accident_year > {last_training_year}"))
    )
    metrics = evaluate_scores(scored_df)
    StorageDirectory(spark, location).write_note("quality.json", asdict(metrics))
    log.info("fatality model after %d: %s", last_training_year, metrics)
    return scored_df


def _hash_features(features_df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    return hasher.transform(features_df)
