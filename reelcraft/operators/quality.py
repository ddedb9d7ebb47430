"""Data quality: rule checks, de-duplication and the clean training input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.genres import is_valid_genre_list
from reelcraft.functions.ratings import on_scale
from reelcraft.functions.time import MAX_EPOCH_SECONDS
from reelcraft.session import materialize


def latest_per_pair(ratings: DataFrame, keys=("userId", "movieId")) -> DataFrame:
    """One row per key: largest timestamp, then largest rating; NULL counts as smallest.

    A single aggregation of a struct maximum, so map-side partial aggregation
    collapses repeated deliveries before the shuffle.
    """
    ordered = F.struct(
        F.col("timestamp").isNotNull().alias("has_ts"),
        F.coalesce(F.col("timestamp"), F.lit(0)).alias("ts"),
        F.col("rating").isNotNull().alias("has_rating"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("r"),
        F.col("rating").alias("rating"),
        F.col("timestamp").alias("timestamp"),
    )
    best = ratings.groupBy(*keys).agg(F.max(ordered).alias("best"))
    return best.select(*keys, "best.rating", "best.timestamp")


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Latest rating of each user for each movie; rows with a NULL id are dropped."""
    clean = ratings.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    return latest_per_pair(clean).select("userId", "movieId", "rating", "timestamp")


DEDUPE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
WHERE rn = 1
"""


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``error``: NULL, or the first failing rule.

    Rules in order: null_field, off_scale, bad_time, unknown_movie.  The
    catalogue ids are de-duplicated before the left join so no row is
    multiplied; Spark broadcasts them when they are measured small.
    """
    known = movies.select(F.col("movieId").alias("_known")).distinct()
    joined = ratings.join(known, ratings["movieId"] == known["_known"], "left")
    any_null = (F.col("userId").isNull() | F.col("movieId").isNull()
                | F.col("rating").isNull() | F.col("timestamp").isNull())
    ts = F.col("timestamp")
    error = (F.when(any_null, "null_field")
             .when(~on_scale("rating"), "off_scale")
             .when((ts < 0) | (ts > MAX_EPOCH_SECONDS), "bad_time")
             .when(F.col("_known").isNull(), "unknown_movie"))
    return joined.select("userId", "movieId", "rating", "timestamp", error.alias("error"))


VALIDATE_RATINGS_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp,
  CASE WHEN r.userId IS NULL OR r.movieId IS NULL OR r.rating IS NULL OR r.timestamp IS NULL THEN 'null_field'
       WHEN NOT (r.rating >= 0.5 AND r.rating <= 5.0 AND r.rating * 2 = floor(r.rating * 2)) THEN 'off_scale'
       WHEN r.timestamp < 0 OR r.timestamp > 2147483647 THEN 'bad_time'
       WHEN m.movieId IS NULL THEN 'unknown_movie' END AS error
FROM ratings r LEFT JOIN (SELECT DISTINCT movieId FROM movies) m ON r.movieId = m.movieId
"""


def write_validated(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Valid rows to a clean table and invalid rows, with their reason, to a
    quarantine table, in one pass: the rows are written once, partitioned by
    outcome, so the checks run once and nothing is cached.  Returns the paths
    of the two tables (``<folder>/outcome=clean`` and
    ``<folder>/outcome=quarantine``)."""
    outcome = F.when(F.col("error").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    validated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return f"{folder}/outcome=clean", f"{folder}/outcome=quarantine"


def read_validated(spark, folder: str, schema) -> DataFrame:
    """Both tables written by ``write_validated`` as one DataFrame (``schema``
    is the validated rows' schema); an outcome with no rows is simply absent."""
    from pyspark.sql import types as T
    full = T.StructType(schema.fields + [T.StructField("outcome", T.StringType())])
    return spark.read.schema(full).parquet(folder).drop("outcome")


def training_interactions(validated: DataFrame) -> DataFrame:
    """Clean model input: the latest valid rating per pair, typed INT, INT, FLOAT."""
    valid = validated.filter(F.col("error").isNull())
    latest = latest_per_pair(valid)
    return latest.select(F.col("userId").cast("int"), F.col("movieId").cast("int"),
                         F.col("rating").cast("float"))


TRAINING_INTERACTIONS_SQL = """
WITH v AS (""" + VALIDATE_RATINGS_SQL + """)
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       CAST(rating AS FLOAT) AS rating FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY timestamp DESC, rating DESC) AS rn
  FROM v WHERE error IS NULL)
WHERE rn = 1
"""


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Pairs rated with at least two distinct (timestamp, rating) versions.

    One aggregation grouped by the pair: Spark plans the distinct count with a
    single shuffle on (userId, movieId), and the first and last versions come
    from struct minimum and maximum in the same pass.
    """
    full = ratings.na.drop(subset=["userId", "movieId", "rating", "timestamp"])
    agg = full.groupBy("userId", "movieId").agg(
        F.countDistinct("timestamp", "rating").alias("n_versions"),
        F.min(F.struct("timestamp", "rating")).alias("first"),
        F.max(F.struct("timestamp", "rating")).alias("last"),
    )
    return agg.filter(F.col("n_versions") >= 2).select(
        "userId", "movieId", "n_versions",
        F.col("first.timestamp").alias("first_ts"), F.col("last.timestamp").alias("last_ts"),
        F.col("first.rating").alias("first_rating"), F.col("last.rating").alias("last_rating"))


RATING_CHANGES_SQL = """
SELECT userId, movieId, count(DISTINCT (timestamp, rating)) AS n_versions,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       arg_min(rating, (timestamp, rating)) AS first_rating,
       arg_max(rating, (timestamp, rating)) AS last_rating
FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
GROUP BY userId, movieId
HAVING count(DISTINCT (timestamp, rating)) >= 2
"""


def _rule(name: str, value) -> DataFrame:
    return value.select(F.lit(name).alias("rule"),
                        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def dataset_audit(ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame,
                  genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """One row per rule with the number of breaches.

    Ratings and genome scores are read once: they are reduced to one stored row
    per key with the counts that the rules need, and the rules add those up.
    Rules that compare two tables anti-join per-id counts rather than the rows;
    repeated keys are rows minus groups of the key.  The genome density check
    multiplies counts instead of building the movie-by-tag grid.
    """
    one = F.lit(1)
    rated = materialize(ratings.groupBy("userId", "movieId").agg(
        F.count(one).alias("count"),
        F.count_if(F.col("rating").isNotNull() & ~on_scale("rating")).alias("off_scale"),
        F.count_if(F.col("userId").isNull() | F.col("movieId").isNull()
                   | F.col("rating").isNull() | F.col("timestamp").isNull()).alias("null_field")))
    row_checks = rated.agg(F.sum("off_scale").alias("off_scale"), F.sum("null_field").alias("null_field"))
    per_user = rated.groupBy("userId").agg(F.sum("count").alias("n"))
    per_movie = rated.filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(F.sum("count").alias("n"))
    tags_per_user = tags.groupBy("userId").agg(F.count(one).alias("n"))
    known_movies = movies.select("movieId").distinct()
    rating_users = rated.select("userId").distinct()

    def repeated(per_key: DataFrame) -> DataFrame:
        return per_key.agg((F.sum("count") - F.count(one)).alias("violations"))

    listed_tags = genome_tags.select("tagId").distinct()
    n_tags = listed_tags.agg(F.count(one)).scalar()
    cells = materialize(genome_scores.groupBy("movieId", "tagId").count())
    n_movies = cells.select("movieId").distinct().agg(F.count(one)).scalar()
    n_cells = cells.join(listed_tags, "tagId", "left_semi").agg(F.count(one)).scalar()
    spark = ratings.sparkSession
    parts = [
        _rule("rating_off_scale", row_checks.select(F.col("off_scale").alias("violations"))),
        _rule("ratings_null_field", row_checks.select(F.col("null_field").alias("violations"))),
        _rule("user_under_20_ratings", per_user.filter(F.col("n") < 20).agg(F.count(one).alias("violations"))),
        _rule("rating_unknown_movie", per_movie.join(known_movies, "movieId", "left_anti")
              .agg(F.sum("n").alias("violations"))),
        _rule("tag_unknown_user", tags_per_user.join(rating_users, "userId", "left_anti")
              .agg(F.sum("n").alias("violations"))),
        _rule("genre_invalid", movies.agg(F.count_if(~is_valid_genre_list("genres")).alias("violations"))),
        _rule("genome_cell_missing", spark.range(1).select((n_tags * n_movies - n_cells).alias("violations"))),
        _rule("repeated_key_ratings", repeated(rated)),
        _rule("repeated_key_tags", repeated(tags.groupBy("userId", "movieId", "tag").count())),
        _rule("repeated_key_movies", repeated(movies.groupBy("movieId").count())),
        _rule("repeated_key_links", repeated(links.groupBy("movieId").count())),
        _rule("repeated_key_genome_scores", repeated(cells)),
        _rule("repeated_key_genome_tags", repeated(genome_tags.groupBy("tagId").count())),
    ]
    return reduce(DataFrame.unionByName, parts)


_GENRE_LIST = ("'Action','Adventure','Animation','Children''s','Comedy','Crime','Documentary',"
               "'Drama','Fantasy','Film-Noir','Horror','Musical','Mystery','Romance','Sci-Fi',"
               "'Thriller','War','Western','(no genres listed)'")

DATASET_AUDIT_SQL = """
SELECT 'rating_off_scale' AS rule, count(*)::BIGINT AS violations FROM ratings
  WHERE rating IS NOT NULL AND NOT (rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))
UNION ALL SELECT 'ratings_null_field', count(*) FROM ratings
  WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL
UNION ALL SELECT 'user_under_20_ratings', count(*) FROM
  (SELECT userId FROM ratings GROUP BY userId HAVING count(*) < 20)
UNION ALL SELECT 'rating_unknown_movie', count(*) FROM ratings r
  WHERE r.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
UNION ALL SELECT 'tag_unknown_user', count(*) FROM tags t
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = t.userId)
UNION ALL SELECT 'genre_invalid', count(*) FROM movies
  WHERE genres IS NULL
     OR len(list_filter(string_split(genres, '|'), lambda x: x NOT IN (""" + _GENRE_LIST + """))) > 0
     OR (list_contains(string_split(genres, '|'), '(no genres listed)') AND len(string_split(genres, '|')) > 1)
UNION ALL SELECT 'genome_cell_missing', count(*) FROM
  (SELECT DISTINCT movieId FROM genome_scores) gm CROSS JOIN genome_tags gt
  WHERE NOT EXISTS (SELECT 1 FROM genome_scores s WHERE s.movieId = gm.movieId AND s.tagId = gt.tagId)
UNION ALL SELECT 'repeated_key_ratings', count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_key_tags', count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, tag FROM tags)) FROM tags
UNION ALL SELECT 'repeated_key_movies', count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId FROM movies)) FROM movies
UNION ALL SELECT 'repeated_key_links', count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId FROM links)) FROM links
UNION ALL SELECT 'repeated_key_genome_scores', count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId, tagId FROM genome_scores)) FROM genome_scores
UNION ALL SELECT 'repeated_key_genome_tags', count(*) - (SELECT count(*) FROM (SELECT DISTINCT tagId FROM genome_tags)) FROM genome_tags
"""
