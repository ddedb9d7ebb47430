"""Rating statistics per movie, user, month, genre and year.

Aggregations are written so that Spark can combine rows map-side before the
shuffle.  Genre-level figures first reduce ratings to one row per movie and
only then join the (small, per-movie) genre lists, so a heavily rated movie
never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.time import utc_month
from reelcraft.operators.catalog import MOVIE_GENRES_SQL, TITLE_YEAR_SQL, movie_genres, with_title_year


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count, distinct users, mean, minimum and maximum rating per movie."""
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("userId").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId
"""


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Volume, breadth, mean rating and active period per user."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movieId").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


USER_ACTIVITY_STATS_SQL = """
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS avg_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings GROUP BY userId
"""


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of rows at each rating value, NULL included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Ratings, active users and mean rating per UTC calendar month."""
    return (ratings.withColumn("month", utc_month("timestamp"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_ratings"),
                                  F.countDistinct("userId").alias("n_users"),
                                  F.avg("rating").alias("avg_rating")))


MONTHLY_RATING_VOLUME_SQL = """
SELECT CASE WHEN timestamp BETWEEN 0 AND 2147483647
            THEN CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) END AS month,
       count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""


def _per_movie_sums(ratings: DataFrame) -> DataFrame:
    """Rows and rating sum per movie, over rows with a movie and a rating."""
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows, rated movies and mean rating per genre."""
    joined = _per_movie_sums(ratings).join(movie_genres(movies), "movieId")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


GENRE_RATING_STATS_SQL = """
WITH g AS (""" + MOVIE_GENRES_SQL + """)
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT r.movieId) AS n_movies, avg(r.rating) AS avg_rating
FROM ratings r JOIN g ON r.movieId = g.movieId
WHERE r.rating IS NOT NULL
GROUP BY g.genre
"""


def _rank_rows(df: DataFrame, order, k: int, partition_by=None) -> DataFrame:
    """Keep the first k rows by ``order`` (per partition key) and number them 1..k.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so at most k rows per key and task are exchanged.
    """
    w = Window.orderBy(*order) if partition_by is None else Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_rated_movies(stats: DataFrame, min_ratings: int = 50, k: int = 20) -> DataFrame:
    """The k best-rated movies among those with at least ``min_ratings`` ratings."""
    eligible = stats.filter(F.col("n_ratings") >= min_ratings)
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()]
    top = eligible.orderBy(*order).limit(k)
    return _rank_rows(top, order, k).select(F.col("rank").cast("int"), "movieId", "n_ratings", "avg_rating")


TOP_RATED_MOVIES_SQL = """
WITH s AS (""" + MOVIE_RATING_STATS_SQL + """)
SELECT CAST(rank AS INTEGER) AS rank, movieId, n_ratings, avg_rating FROM (
  SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movieId ASC) AS rank
  FROM s WHERE n_ratings >= 50)
WHERE rank <= 20
"""


def top_movies_per_genre(stats: DataFrame, movies: DataFrame, min_ratings: int = 20,
                         k: int = 10) -> DataFrame:
    """Per genre, the k best-rated movies with at least ``min_ratings`` ratings."""
    eligible = stats.filter(F.col("n_ratings") >= min_ratings).join(movie_genres(movies), "movieId")
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()]
    ranked = _rank_rows(eligible, order, k, partition_by=["genre"])
    return ranked.select("genre", F.col("rank").cast("int"), "movieId", "n_ratings", "avg_rating")


TOP_MOVIES_PER_GENRE_SQL = """
WITH s AS (""" + MOVIE_RATING_STATS_SQL + """), g AS (""" + MOVIE_GENRES_SQL + """)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, n_ratings, avg_rating FROM (
  SELECT g.genre, s.movieId, s.n_ratings, s.avg_rating,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.n_ratings DESC, s.movieId ASC) AS rank
  FROM s JOIN g ON s.movieId = g.movieId WHERE s.n_ratings >= 20)
WHERE rank <= 10
"""


def genre_year_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies, ratings and mean rating per genre and release year."""
    years = (with_title_year(movies).filter(F.col("year").isNotNull() & F.col("movieId").isNotNull())
             .select("movieId", "year").distinct())
    movie_keys = movie_genres(movies).join(years, "movieId")
    sums = _per_movie_sums(ratings)
    joined = movie_keys.join(sums, "movieId", "left")
    return joined.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )


GENRE_YEAR_TRENDS_SQL = """
WITH g AS (""" + MOVIE_GENRES_SQL + """),
y AS (SELECT DISTINCT movieId, year FROM (""" + TITLE_YEAR_SQL + """) WHERE year IS NOT NULL AND movieId IS NOT NULL),
k AS (SELECT g.genre, y.year, g.movieId FROM g JOIN y ON g.movieId = y.movieId),
r AS (SELECT movieId, count(*) AS n, sum(rating) AS s FROM ratings WHERE rating IS NOT NULL AND movieId IS NOT NULL GROUP BY movieId)
SELECT k.genre, k.year, count(*) AS n_movies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       sum(r.s) / sum(r.n) AS avg_rating
FROM k LEFT JOIN r ON k.movieId = r.movieId GROUP BY k.genre, k.year
"""


def user_genre_preferences(latest: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating per user and genre, from de-duplicated ratings."""
    rated = latest.filter(F.col("rating").isNotNull())
    joined = rated.join(movie_genres(movies), "movieId")
    return joined.groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                 F.avg("rating").alias("avg_rating"))


def _user_genre_preferences_sql() -> str:
    from reelcraft.operators.quality import DEDUPE_RATINGS_SQL
    return ("WITH d AS (" + DEDUPE_RATINGS_SQL + "), g AS (" + MOVIE_GENRES_SQL + """)
SELECT d.userId, g.genre, count(*) AS n_ratings, avg(d.rating) AS avg_rating
FROM d JOIN g ON d.movieId = g.movieId WHERE d.rating IS NOT NULL GROUP BY d.userId, g.genre
""")


USER_GENRE_PREFERENCES_SQL = _user_genre_preferences_sql()


def weekly_active_users(ratings: DataFrame) -> DataFrame:
    """Active users and ratings per UTC week (weeks start on Monday).

    Rows without a usable epoch-second time fall in one row with week NULL.
    """
    from reelcraft.functions.time import utc_day
    week = F.date_trunc("week", utc_day("timestamp")).cast("date")
    return (ratings.withColumn("week", week).groupBy("week")
            .agg(F.countDistinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")))


WEEKLY_ACTIVE_USERS_SQL = """
SELECT CASE WHEN timestamp BETWEEN 0 AND 2147483647
            THEN CAST(date_trunc('week', make_timestamp(timestamp * 1000000)) AS DATE) END AS week,
       count(DISTINCT userId) AS n_users, count(*) AS n_ratings
FROM ratings GROUP BY 1
"""


def user_retention_cohorts(ratings: DataFrame) -> DataFrame:
    """Share of the users who began in a month that still rate in each later month.

    A user's months are gathered into one short list, so that ratings are
    shuffled once, reduced to a row per user and month.
    """
    active = ratings.select("userId", utc_month("timestamp").alias("month")).na.drop()
    months = active.groupBy("userId").agg(F.collect_set("month").alias("months"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_users")))
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", cohort_size.alias("cohort_size"), "n_users",
                         (F.col("n_users") / cohort_size).alias("retention"))


USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month
           FROM ratings WHERE timestamp BETWEEN 0 AND 2147483647 AND userId IS NOT NULL),
c AS (SELECT userId, min(month) AS cohort FROM a GROUP BY userId),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS n_users, count(*) / s.cohort_size AS retention
FROM a JOIN c ON a.userId = c.userId JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, date_diff('month', c.cohort, a.month), s.cohort_size
"""
