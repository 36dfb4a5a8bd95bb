"""Cluster products by forecast error profile so each segment can share a planning policy."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.analysis.history import SERIES_KEY, build_error_metrics
from aftercast.operators.fact import FACT_AMOUNTS
from aftercast.operators.relational import sum_columns
from aftercast.session import run_concurrently
from aftercast.storage import materialize

FEATURES = ("stats_wape", "marketing_wape", "stats_bias", "marketing_bias")
MIN_MONTHS = 6
FEATURE_LIMIT = 2.0

_POINTS_PER_TASK = 250_000
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_error_profiles(history: DataFrame) -> DataFrame:
    """Compute each side's clipped WAPE and bias per series with enough months and actuals > 0."""
    low = F.lit(-FEATURE_LIMIT)
    high = F.lit(FEATURE_LIMIT)
    return (
        history.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("months"), *sum_columns(*FACT_AMOUNTS))
        .filter(f"months >= {MIN_MONTHS} AND actuals > 0")
        .select(*SERIES_KEY, *build_error_metrics())
        .withColumns({name: F.least(F.greatest(name, low), high) for name in FEATURES})
    )


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the k-means centroids, sorted so segment IDs are stable across runs."""
    distinct_sample = profiles.select(*FEATURES).distinct().take(num_segments + 1)
    if len(distinct_sample) <= num_segments:
        return sorted(map(list, distinct_sample)) or [[0.0] * len(FEATURES)]
    # Seeded initialization depends on partitioning and row order, so repartition and sort to
    # make both deterministic.
    points = (
        profiles.repartition(profiles.count() // _POINTS_PER_TASK + 1, *SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY)
        .select(array_to_vector(F.array(*FEATURES)).alias("features"))
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=1e-3, solver="row") for seed in _SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        centroid.round(9).tolist() for centroid in best_model.clusterCenters()
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            F.expr(
                " + ".join(
                    f"pow({name} - {coord:e}, 2)"
                    for name, coord in zip(FEATURES, centroid)
                )
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_error_segments(history: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each series' error profile and ``segment``, numbered by ascending stats WAPE."""
    profiles = materialize(build_error_profiles(history), "profiles")
    return profiles.withColumn(
        "segment", _nearest_centroid(_fit_centroids(profiles, num_segments))
    )
