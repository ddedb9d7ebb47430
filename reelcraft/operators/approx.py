"""Approximate per-movie figures for very large rating logs.

* distinct raters: a HyperLogLog sketch per movie (mergeable, fixed memory),
* rating quantiles: Greenwald-Khanna summaries with a bounded rank error,
* heavy hitters: exact counts after map-side combining, compared with a
  threshold computed in the same plan as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^14 registers give a relative
# standard error of about 0.8%.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct users per movie."""
    rated = ratings.filter(F.col("movieId").isNotNull())
    sketches = rated.groupBy("movieId").agg(F.hll_sketch_agg("userId", lg_k).alias("sketch"))
    return sketches.select("movieId", F.hll_sketch_estimate("sketch").cast("bigint").alias("est_users"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count with approximate median and 90th percentile per movie."""
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    agg = rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("movieId", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rows with a movie, with their counts.

    Per-movie counts are combined inside each task before the shuffle, so the
    exchange carries one row per movie and task; the total is a scalar
    subquery evaluated once.
    """
    rated = ratings.filter(F.col("movieId").isNotNull())
    total = rated.agg(F.count(F.lit(1))).scalar()
    counts = rated.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.filter(F.col("est_count") >= total * F.lit(share))


HEAVY_HITTER_MOVIES_SQL = """
SELECT movieId, count(*) AS est_count FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings WHERE movieId IS NOT NULL)
"""
