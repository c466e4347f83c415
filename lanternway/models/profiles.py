"""Clustering of markets into risk profiles by danger, rain, darkness and wet-road patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from lanternway.functions.sql import with_sql_columns, recode
from lanternway.operators.fetch import collect_aggregates
from lanternway.operators.reuse import materialize
from lanternway.plans.markets import MARKET_KEY

TRAITS = ("mean_pdi", "rain_pct", "dark_pct", "wet_pct")
MIN_TASKS = 4
MARKETS_PER_TASK = 100_000


def cluster_risk_profiles(
    diagnosis_df: DataFrame, num_profiles: int = 4, min_rows: int = 10, seed: int = 42
) -> DataFrame:
    """Cluster markets with enough data by k-means on standardized features. Profile 0 is safest."""
    eligible_df = diagnosis_df.filter(
        f"time_slot = 'all' AND pedestrian_rows >= {min_rows}"
    )
    markets_df = materialize(eligible_df.select(*MARKET_KEY, *TRAITS))
    moments = (
        f"array(round(avg({name}), 9), round(stddev_pop({name}), 9))" for name in TRAITS
    )
    distinct_count, *moments = collect_aggregates(
        markets_df, f"count(DISTINCT {', '.join(TRAITS)})", *moments
    )
    if distinct_count < 2:
        return with_sql_columns(markets_df, profile_no="0")

    z_scores = (
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(TRAITS, moments, strict=True)
    )
    # The initial centroids depend on partitioning and row order, so make both deterministic.
    partitioned_df = markets_df.repartition(
        max(distinct_count // MARKETS_PER_TASK, MIN_TASKS), *MARKET_KEY
    )
    features_df = partitioned_df.sortWithinPartitions(*MARKET_KEY).withColumn(
        "features", array_to_vector(array(*z_scores))
    )
    model = KMeans(
        k=min(num_profiles, distinct_count), seed=seed, maxIter=100, tol=0.01
    ).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    clusters_by_risk = sorted(range(len(centroids)), key=centroids.__getitem__)
    profile_sql = recode(
        "prediction", {cluster: rank for rank, cluster in enumerate(clusters_by_risk)}
    )
    return model.transform(features_df).selectExpr(
        *markets_df.columns, f"{profile_sql} AS profile_no"
    )
