"""Segments of users with similar taste, by k-means over their factor vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.session import materialize


def user_taste_segments(user_factors: DataFrame, k: int = 10, starts: int = 5) -> DataFrame:
    """Each user's ``segment`` (0 to k - 1) and ``distance`` to the segment's centre.

    Of ``starts`` seeded groupings, each run until its centres rest, the one with the
    least squared distance is kept.  With fewer than two distinct vectors all
    users are in segment 0.
    """
    users = materialize(user_factors.select(
        F.col("id").cast("int").alias("userId"), array_to_vector(F.col("features").cast("array<double>")).alias("features")))
    if users.select("features").distinct().limit(2).count() < 2:
        return users.select("userId", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    fits = [KMeans(k=k, seed=seed, maxIter=300, tol=1e-4, initSteps=5, predictionCol="segment").fit(users)
            for seed in range(starts)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    centres = F.array(*[F.array(*map(F.lit, map(float, c))) for c in best.clusterCenters()])
    squares = F.zip_with(vector_to_array("features"), centres[F.col("segment")], lambda a, b: (a - b) * (a - b))
    return best.transform(users).select(
        "userId", "segment", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("distance"))
