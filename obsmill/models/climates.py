"""K-means climate clustering of stations by mean temperature, humidity and wind speed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import pivot_readings
from obsmill.sources.folders import cached, materialize

MEANS = {
    "mean_temperature": "air_temperature",
    "mean_humidity": "relative_humidity",
    "mean_wind": "wind_speed",
}
# Summation order is nondeterministic. Rounding stops floating-point noise from changing clusters.
POINT_DECIMALS = 8
STATIONS_PER_TASK = 200_000
MAX_STARTS = 10
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.55


def cluster_stations(observations: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each station's three means and a deterministic `cluster_no`."""
    stations = (
        pivot_readings(observations, list(MEANS.values()))
        .groupBy("wigos_id")
        .agg(*(F.avg(source).alias(name) for name, source in MEANS.items()))
    )
    stations = materialize(stations.dropna(), "station-means")
    rounded = [F.round(name, POINT_DECIMALS) for name in MEANS]
    num_stations, num_distinct, *feature_stats = stations.agg(
        F.count("*"),
        F.count_distinct(*rounded),
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in rounded),
    ).first()
    if min(num_clusters, num_distinct) < 2:
        return stations.withColumn("cluster_no", F.lit(0))
    standardised = [
        F.round((value - mean) / stddev, POINT_DECIMALS + 2)
        for value, (mean, stddev) in zip(rounded, feature_stats)
        if stddev > 0
    ]
    points = stations.withColumn("features", array_to_vector(F.array(*standardised)))
    # Seeded initialisation depends on partitioning and row order, so both are fixed here.
    partitioned = points.repartition(num_stations // STATIONS_PER_TASK + 1, "wigos_id")
    with cached(partitioned.sortWithinPartitions("wigos_id")) as train_df:
        model = _fit_best_kmeans(
            train_df,
            min(num_clusters, num_distinct),
            total_cost=num_stations * len(standardised),
        )
    return model.transform(points).drop("features")


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_cost: float
) -> KMeansModel:
    """Retry with a new seed while a cluster is empty or the fit is poor; return the best model."""
    models = {}
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
        )
        model = kmeans.setPredictionCol("cluster_no").fit(points)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = round(model.summary.trainingCost / total_cost, 6)
        models.setdefault((num_empty, unexplained_ratio), model)
        if not num_empty and unexplained_ratio <= MAX_UNEXPLAINED_VARIANCE_RATIO:
            break
    return models[min(models)]
