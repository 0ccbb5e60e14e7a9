"""User segmentation by k-means clustering of normalised user vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import (
    distance,
    map_dimensions,
    normalize_vectors,
    vector_mean,
    get_vector_size,
)
from tastemap.sources.scratch import materialize

# Unit vectors within this tolerance are treated as equal. Rounding error from scaling is far smaller.
_DIRECTION_TOLERANCE = 1e-9


def segment(
    user_vectors: DataFrame, num_segments: int = 8, iterations: int = 30, seed: int = 42
) -> DataFrame:
    """Return a zero-based ``segment`` and the ``distance`` to its centroid for each user with a nonzero vector.

    Produces ``num_segments`` non-empty segments, unless there are fewer distinct directions.
    """
    dim = get_vector_size(user_vectors)
    quantized = map_dimensions(
        f"rint(vector[{{i}}] / {_DIRECTION_TOLERANCE}) * {_DIRECTION_TOLERANCE} + 0D",
        dim,
    )
    users = materialize(
        normalize_vectors(user_vectors.select("user_id", "vector"))
    ).withColumn("vector", quantized)
    if users.isEmpty():
        return users.selectExpr("user_id", "0 AS segment", "0D AS distance")

    points = users.withColumn("features", array_to_vector("vector"))
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        maxIter=iterations,
        tol=1e-3,
        solver="row",
        seed=seed,
        predictionCol="segment",
    )
    assignments = kmeans.fit(points).transform(points).drop("features")
    while True:
        centroids = dict(
            assignments.groupBy("segment").agg(vector_mean("vector", dim)).collect()
        )
        centroid = F.create_map(
            *(F.lit(x) for entry in centroids.items() for x in entry)
        )[F.col("segment")]
        with_distance = assignments.withColumn("centre", centroid).withColumn(
            "distance", distance("vector", "centre", dim)
        )
        empty_segments = sorted(set(range(num_segments)) - set(centroids))
        farthest = (
            with_distance.orderBy(F.desc("distance"), "user_id").first()
            if empty_segments
            else None
        )
        if not empty_segments or farthest.distance < 10 * _DIRECTION_TOLERANCE:
            return with_distance.select("user_id", "segment", "distance")
        # K-means can leave a segment empty. Reseed it with the vector farthest from its own centroid.
        is_farthest = F.col("vector") == F.lit(farthest.vector)
        assignments = assignments.withColumn(
            "segment",
            F.when(is_farthest, empty_segments[0]).otherwise(F.col("segment")),
        )
