"""User segmentation by clustering latent factors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickreel.functions.sampling import DEFAULT_SEED
from clickreel.functions.vectors import distance
from clickreel.recommender.model import RatingModel


def cluster_users(
    model: RatingModel,
    segments: int = 8,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on user factors and return each user's segment, centroid and distance to it."""
    users = model.users.select("user_id", "factors")
    distinct_factors = [
        row.factors for row in users.select("factors").distinct().take(2)
    ]
    if len(distinct_factors) < 2:
        # Spark's k-means fails with fewer than two distinct points.
        assigned = users.withColumn("segment", lit(0))
        centroids = distinct_factors or [[0.0] * model.rank]
    else:
        features = users.withColumn("features", array_to_vector("factors"))
        kmeans = KMeans(
            predictionCol="segment", k=segments, maxIter=iterations, seed=seed
        )
        kmeans_model = kmeans.fit(features)
        assigned = kmeans_model.transform(features).drop("features")
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    with_centroid = assigned.withColumn("centre", lit(centroids)[col("segment")])
    return with_centroid.withColumn(
        "distance", distance("factors", "centre", model.rank)
    )
