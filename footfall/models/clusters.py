"""Cluster access points by their normalised daily traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from footfall.functions.slots import hour_of_day
from footfall.models.matrix import SEED
from footfall.sources.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6
_N_ATTEMPTS = 5


def compute_daily_shapes(slots: DataFrame) -> DataFrame:
    """Compute each access point's ``shape``: its 24 hourly mean slot values, normalised to sum to 1.

    Hours with no slots or a negative mean are treated as 0. Access points with no positive hourly mean are dropped.
    """
    hourly_means = slots.groupBy("ap_tag", hour_of_day("slot").alias("hour")).agg(
        avg("total").alias("mean")
    )
    means = [
        greatest(F.max(when(col("hour") == hour, col("mean"))), lit(0.0))
        for hour in _HOURS
    ]
    profiles = (
        hourly_means.groupBy("ap_tag")
        .agg(array(*means).alias("means"))
        .withColumn("sum", _array_sum(col("means")))
    )
    shares = transform("means", lambda mean: mean / col("sum"))
    return profiles.filter(col("sum") > 0).select("ap_tag", shares.alias("shape"))


def cluster_shapes(shapes: DataFrame, n_clusters: int, seed: int = SEED) -> DataFrame:
    """Add a k-means ``cluster_id`` and the Euclidean ``distance`` to the cluster centroid.

    Produces fewer than ``n_clusters`` clusters only if there are fewer distinct shapes.
    """
    if n_clusters < 1:
        raise ValueError("at least one cluster is needed")
    clustered = _assign_clusters(materialize(shapes), n_clusters, seed)
    mean_shape = array(*(avg(col("shape")[hour]) for hour in _HOURS))
    centroids = clustered.groupBy("cluster_id").agg(mean_shape.alias("centre"))
    distance = sqrt(
        _array_sum(zip_with("shape", "centre", lambda x, mean: (x - mean) ** 2))
    )
    # The centroids are safe to broadcast: one row per cluster.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *clustered.columns, distance.alias("distance")
    )


def _assign_clusters(shapes: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    k = min(n_clusters, shapes.select("shape").distinct().count())
    if k < 2:
        return shapes.withColumn("cluster_id", lit(0))
    points = shapes.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=k,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    )
    # Retry because random initialisation can leave a cluster empty, especially when most shapes are identical.
    for attempt in range(_N_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt * k).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).drop("features")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
