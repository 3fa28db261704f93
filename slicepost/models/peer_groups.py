"""Cluster similar regions into peer groups using k-means on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, stddev_pop

from slicepost.sources.storage import materialize

# k-means can converge to a poor local optimum. Try up to this many seeds, stopping once no cluster
# is empty and the within-cluster sum of squares is at most this fraction of the total.
_MAX_INITIALISATIONS = 8
_GOOD_SHARE = 0.4


def with_peer_group(
    df: DataFrame, feature_cols: Sequence[str], n_clusters: int = 4
) -> DataFrame:
    """Add ``peer_group``, numbered from 1 by ascending cluster mean of the first feature."""
    df = materialize(df)
    point = array(*(_standardise(df, name) for name in feature_cols))
    points = materialize(df.withColumn("point", point))
    n_clusters = points.select("point").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return df.withColumn("peer_group", lit(1))

    points = points.withColumn("features", array_to_vector(col("point")))
    model = _fit_best_kmeans(points, len(feature_cols), n_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    peer_group = get(cluster_ranks, "prediction").alias("peer_group")
    return model.transform(points).select(*df.columns, peer_group)


def _standardise(df: DataFrame, column: str) -> Column:
    mean, stddev = df.agg(avg(column), stddev_pop(column)).first()
    is_constant = mean is None or stddev <= 1e-12 * abs(mean)
    return lit(0.0) if is_constant else (col(column) - mean) / stddev


def _fit_best_kmeans(
    points: DataFrame, n_features: int, n_clusters: int
) -> KMeansModel:
    total_sum_of_squares = points.agg(
        F.sum(sum(col("point")[i] ** 2 for i in range(n_features)))
    ).first()[0]
    models_by_score = {}
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-3
        ).fit(points)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        models_by_score[n_empty, model.summary.trainingCost] = model
        if min(models_by_score) <= (0, _GOOD_SHARE * total_sum_of_squares):
            break
    return models_by_score[min(models_by_score)]
