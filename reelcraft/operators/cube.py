"""Rating counts and averages by genre, year and month with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.time import utc_day
from reelcraft.operators.catalog import MOVIE_GENRES_SQL, movie_genres


def rating_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row for each combination of each subset of (genre, year, month).

    ``grouping_id`` adds 4 where genre is summed over, 2 for year and 1 for month, so subtotals
    and real NULLs stay apart.  A rating counts under each genre of its movie, but once in a
    total over genres.  Ratings are first reduced to one row per movie and month.
    """
    day = utc_day("timestamp")
    monthly = ratings.groupBy("movieId", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    by_genre = monthly.join(movie_genres(movies), "movieId", "left")
    figures = (F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("rated")).alias("avg_rating"))
    genre, year, month = F.col("genre"), F.col("year"), F.col("month")
    within = by_genre.groupingSets([[genre, year, month], [genre, year], [genre, month], [genre]], genre, year, month)
    across = monthly.groupingSets([[year, month], [year], [month], []], year, month)
    found = within.agg(F.grouping_id().cast("int").alias("grouping_id"), *figures).unionByName(
        across.agg((F.grouping_id() + 4).cast("int").alias("grouping_id"), *figures).withColumn("genre", F.lit(None).cast("string")))
    return found.select("grouping_id", "genre", "year", "month", "n_ratings", "avg_rating")


RATING_CUBE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL}),
r AS (SELECT movieId, rating, CASE WHEN timestamp BETWEEN 0 AND 2147483647 THEN make_timestamp(timestamp * 1000000) END AS t FROM ratings),
d AS (SELECT movieId, rating, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month FROM r)
SELECT CAST(GROUPING(genre, year, month) AS INTEGER) AS grouping_id, genre, year, month, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM d LEFT JOIN g ON d.movieId = g.movieId GROUP BY GROUPING SETS ((genre, year, month), (genre, year), (genre, month), (genre))
UNION ALL
SELECT CAST(4 + GROUPING(year, month) AS INTEGER), NULL, year, month, count(*), avg(rating) FROM d GROUP BY CUBE (year, month)
"""
