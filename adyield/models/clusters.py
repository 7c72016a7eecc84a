"""Audience segmentation based on behaviour rather than demographics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from adyield.functions.columns import all_not_null
from adyield.session import run_concurrently
from adyield.sources.scratch import materialize

FEATURES = ("log_impressions", "click_rate", "engagement")

# A standard deviation below this is floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def _standardize_features(users: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    moments = users.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        if stddev is not None and stddev > _ZERO_VARIANCE_TOLERANCE
    ]


def audience_clusters(
    interactions: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster users by impressions, click rate and engagement.

    k-means can converge to a poor local optimum, so several runs with different seeds are fitted
    concurrently and the model with the lowest training cost is used.
    """
    users = materialize(
        interactions.filter(
            all_not_null("user_id") & col("engagement_score").between(0, 1)
        )
        .groupBy("user_id")
        .agg(
            log(avg("impressions")).alias("log_impressions"),
            (F.sum("clicks") / F.sum("impressions")).alias("click_rate"),
            avg("engagement_score").alias("engagement"),
        )
    )
    scaled_features = _standardize_features(users)
    if not scaled_features:
        return users.withColumn("cluster_no", lit(0))
    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster_no"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        users.sparkSession, lambda estimator: estimator.fit(user_vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(user_vectors).drop("features")
