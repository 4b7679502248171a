"""K-means clustering of customers, used to cross-check the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit, log, stddev_pop

from orderlens.plans.lineage import checkpoint

# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 300
MAX_STARTS = 10


class ClusteringError(RuntimeError):
    """Raised when no k-means run converges with all clusters non-empty."""


def cluster_accounts(
    accounts: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a ``cluster`` to the accounts with non-null recency and positive spend.

    Clusters are numbered by ascending mean spend. Frequency and spend are log-transformed and all
    three features are standardised, so that neither the largest accounts nor feature scale dominate
    the result. There are fewer than `num_clusters` clusters only if there are fewer distinct
    points. A result that has not converged is never returned.
    """
    accounts = checkpoint(
        accounts.filter(col("recency").isNotNull() & (col("monetary") > 0))
    )
    features = [col("recency").cast("double"), log("frequency"), log("monetary")]
    feature_stats = accounts.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    )
    means, stddevs = feature_stats.first()
    if not any(stddevs):
        return accounts.withColumn("cluster", lit(1).cast("bigint"))

    scaled = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    points = accounts.withColumn("features", array_to_vector(array(*scaled)))
    # Random initialisation can leave a cluster empty even when there are enough distinct points.
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed + attempt, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        )
        model = kmeans.setInitSteps(2 + attempt).fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            continue
        predictions = model.transform(points)
        mean_spend = predictions.groupBy("prediction").agg(
            avg("monetary").alias("mean")
        )
        sorted_labels = [
            row.prediction
            for row in mean_spend.orderBy("mean", "prediction").take(num_clusters)
        ]
        if (
            len(sorted_labels) == num_clusters
            or len(sorted_labels) == points.select(*features).distinct().count()
        ):
            cluster = array_position(lit(sorted_labels), col("prediction"))
            return predictions.select(*accounts.columns, cluster.alias("cluster"))
    raise ClusteringError(
        f"{num_clusters} clusters did not settle in {MAX_STARTS} starts"
    )
