"""How many users two genres share in any period, from small stored summaries.

A summary is a theta sketch of the users who rated a genre's movies in one month.
Sketches have a limited size whatever the audience, and can be united over months
and intersected between genres without reading ratings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.time import utc_month
from reelcraft.operators.catalog import movie_genres

SKETCH_BITS = 14  # up to 2^14 user hashes in a sketch: a standard error below 0.8%


def monthly_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, month, audience``: one sketch of users for each genre and UTC month with ratings."""
    rated = ratings.select("userId", "movieId", utc_month("timestamp").alias("month")).where("movieId IS NOT NULL AND month IS NOT NULL")
    return rated.join(movie_genres(movies), "movieId").groupBy("genre", "month").agg(
        F.theta_sketch_agg("userId", SKETCH_BITS).alias("audience"))


def audience_overlap(audiences: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """For each ``period`` (an expression of ``month``) and pair of genres, the estimated users of both and of either."""
    united = audiences.groupBy(period.alias(name), "genre").agg(F.theta_union_agg("audience", SKETCH_BITS).alias("audience"))
    a, b = (united.select(name, F.col("genre").alias(f"genre_{s}"), F.col("audience").alias(s)) for s in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, name).where("genre_a < genre_b").select(
        name, "genre_a", "genre_b", F.least(both, either).alias("est_both"), either.alias("est_either"))
