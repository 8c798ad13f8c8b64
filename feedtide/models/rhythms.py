"""Cluster pages by their daily activity profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from feedtide.functions import exprs, evaluate_once
from feedtide.functions.series import total
from feedtide.models import UNBOUNDED_MAX_ITER
from feedtide.operators.series import PAGE_KEYS
from feedtide.session import materialize_with_metrics, run_concurrently


def cluster_activity_profiles(
    series: DataFrame, num_clusters: int = 4, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Return each page's edit ``count``, k-means ``cluster`` and Euclidean ``distance`` to the cluster centroid.

    Profiles are normalised to each hour's share of the page's edits, so volume doesn't affect similarity.
    Initialising from outliers wastes clusters, so one model is fitted per seed and the lowest-cost one is used.
    """
    profiles, metrics = materialize_with_metrics(
        series.selectExpr("*", evaluate_once(total("counts"), "count")).selectExpr(
            *PAGE_KEYS, "count", "transform(counts, c -> c / count) AS shape"
        ),
        "shapes",
        "max(size(shape)) AS hours",
        "min(shape) < max(shape) AS varied",
    )
    if not metrics["varied"]:
        return profiles.selectExpr(
            *PAGE_KEYS, "count", "0 AS cluster", "0D AS distance"
        )
    features_df = profiles.withColumn("features", array_to_vector("shape"))
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=UNBOUNDED_MAX_ITER,
            predictionCol="cluster",
        )
        for seed in seeds
    ]
    models = run_concurrently(
        series.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    # Pages can still change cluster within the convergence tolerance, so recompute centroids from the final assignments.
    mean_exprs = ", ".join(f"avg(shape[{hour}])" for hour in range(metrics["hours"]))
    centroids = assignments.groupBy("cluster").agg(
        *exprs(f"array({mean_exprs}) AS centre")
    )
    squared_diffs = "zip_with(shape, centre, (a, b) -> (a - b) * (a - b))"
    return assignments.join(centroids.hint("broadcast"), "cluster").selectExpr(
        *PAGE_KEYS,
        "count",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (running, d) -> running + d)) AS distance",
    )
