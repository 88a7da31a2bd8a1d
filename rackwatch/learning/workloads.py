"""Clustering and classification of server workloads by mean resource usage."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from rackwatch.functions.sql import comma_join, literal, to_aliased_columns
from rackwatch.learning.classifier import IS_HELD_OUT, predict_class_probabilities
from rackwatch.session import run_concurrently
from rackwatch.storage import checkpoint_frame, materialize

RESOURCES = (
    "cpu_utilization",
    "memory_utilization",
    "disk_utilization",
    "network_in",
    "network_out",
    "disk_read",
    "disk_write",
)


def compute_mean_usage(readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the rows of `servers` that have readings, with their mean usage of each resource."""
    means = readings.groupBy("server_id").agg(
        *to_aliased_columns(**{metric: f"avg({metric})" for metric in RESOURCES})
    )
    return means.join(servers, "server_id")


def cluster_workloads(
    readings: DataFrame, servers: DataFrame, num_clusters: int = 5, num_runs: int = 8
) -> DataFrame:
    """Cluster servers by standardized resource usage and return each server's distance to its centroid.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost
    model is used. Clusters are numbered in centroid order. There are fewer than `num_clusters`
    only if there are fewer distinct feature vectors.
    """
    usage = materialize(compute_mean_usage(readings, servers.select("server_id")))
    points = _standardize_usage(usage).withColumn("features", array_to_vector("point"))
    num_clusters = min(num_clusters, points.select("point").distinct().count())
    if num_clusters < 2:
        return usage.selectExpr("server_id", "0 AS cluster_no", "0D AS distance")
    model = _fit_best_kmeans(points, num_clusters, num_runs)

    centers = [center.tolist() for center in model.clusterCenters()]
    cluster_ids = comma_join(str(sorted(centers).index(center)) for center in centers)
    assigned_center = f"array({comma_join(f'array({comma_join(map(literal, center))})' for center in centers)})[prediction]"
    squared_diffs = f"zip_with(point, {assigned_center}, (x, center) -> (x - center) * (x - center))"
    return model.transform(points).selectExpr(
        "server_id",
        f"array({cluster_ids})[prediction] AS cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )


def predict_profiles(readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Predict workload profiles for unlabelled servers (`fill`) and held-out servers (`test`)."""
    usage = materialize(compute_mean_usage(readings, servers))
    is_training_row = f"workload_profile IS NOT NULL AND NOT {IS_HELD_OUT}"
    train_df = usage.filter(is_training_row)
    inference_df = usage.filter(f"NOT ({is_training_row})")
    top_prediction = "array_max(arrays_zip(map_values(chances), map_keys(chances)))"
    return predict_class_probabilities(
        train_df, inference_df, RESOURCES, "workload_profile", penalty=0.02
    ).selectExpr(
        "server_id",
        "if(workload_profile IS NULL, 'fill', 'test') AS row_role",
        f"{top_prediction}.`1` AS predicted_profile",
        f"{top_prediction}.`0` AS confidence",
    )


def _standardize_usage(usage: DataFrame) -> DataFrame:
    """Convert usage to z-scores. Equal means can differ by rounding, so near-zero variance is treated as constant."""
    stats = usage.selectExpr(
        *(f"struct(avg({metric}), stddev_pop({metric}))" for metric in RESOURCES)
    ).first()
    z_scores = (
        (
            f"({metric} - {literal(mean)}) / {literal(stddev)}"
            if stddev and stddev > 1e-12 * abs(mean)
            else "0D"
        )
        for metric, (mean, stddev) in zip(RESOURCES, stats, strict=True)
    )
    return usage.selectExpr("server_id", f"array({comma_join(z_scores)}) AS point")


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost.

    Initialization samples by position within a partition, so reproducibility requires fixed partitioning and row order.
    """
    sorted_points = points.repartition(
        points.count() // 100_000 + 1, "server_id"
    ).sortWithinPartitions("server_id")
    features = checkpoint_frame(sorted_points.select("features"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, tol=0, maxIter=1000)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
