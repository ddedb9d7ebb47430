"""Free-text tags: cleaning, counts per movie, popularity and agreement with
the tag genome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.text import normalize_tag, with_tag_norm
from reelcraft.operators.stats import _rank_rows


def normalized_tags(tags: DataFrame) -> DataFrame:
    """One row per (userId, movieId, cleaned tag) with its first time.

    Cleaning is NFC, lower case and collapsed white space (see
    ``functions.text``); empty results are dropped.
    """
    present = tags.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                          & F.col("tag").isNotNull())
    cleaned = with_tag_norm(present.select("userId", "movieId", "tag", "timestamp")).drop("tag")
    return (cleaned.filter(F.col("tag_norm") != "")
            .groupBy("userId", "movieId", "tag_norm")
            .agg(F.min("timestamp").alias("first_ts")))


def tag_counts_per_movie(norm: DataFrame) -> DataFrame:
    """Distinct users per movie and cleaned tag (rows of ``norm`` are distinct per user)."""
    return norm.groupBy("movieId", "tag_norm").agg(F.count(F.lit(1)).alias("n_users"))


def popular_tags(norm: DataFrame, k: int = 20) -> DataFrame:
    """The k cleaned tags applied by the most users, then to the most movies."""
    per_tag = norm.groupBy("tag_norm").agg(F.countDistinct("userId").alias("n_users"),
                                           F.countDistinct("movieId").alias("n_movies"))
    order = [F.col("n_users").desc(), F.col("n_movies").desc(), F.col("tag_norm").asc()]
    top = per_tag.orderBy(*order).limit(k)
    return _rank_rows(top, order, k).select(F.col("rank").cast("int"), "tag_norm", "n_users", "n_movies")


def tag_genome_agreement(norm: DataFrame, genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Users who applied a genome tag to a movie, beside the genome's relevance."""
    names = genome_tags.select("tagId", normalize_tag("tag").alias("tag_norm"))
    matched = norm.join(names, "tag_norm")
    users = matched.groupBy("movieId", "tagId").agg(F.count(F.lit(1)).alias("n_users"))
    scores = genome_scores.select("movieId", "tagId", "relevance")
    return users.join(scores, ["movieId", "tagId"], "left").select("movieId", "tagId", "n_users", "relevance")


_NORM_SQL = "regexp_replace(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g'), '^ | $', '', 'g')"

NORMALIZED_TAGS_SQL = """
SELECT userId, movieId, tag_norm, min(timestamp) AS first_ts FROM (
  SELECT userId, movieId, """ + _NORM_SQL.format(c="tag") + """ AS tag_norm, timestamp
  FROM tags WHERE userId IS NOT NULL AND movieId IS NOT NULL AND tag IS NOT NULL)
WHERE tag_norm <> '' GROUP BY userId, movieId, tag_norm
"""

TAG_COUNTS_PER_MOVIE_SQL = """
SELECT movieId, tag_norm, count(*) AS n_users FROM (""" + NORMALIZED_TAGS_SQL + """) GROUP BY movieId, tag_norm
"""

POPULAR_TAGS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, tag_norm, n_users, n_movies FROM (
  SELECT tag_norm, n_users, n_movies,
         row_number() OVER (ORDER BY n_users DESC, n_movies DESC, tag_norm ASC) AS rank
  FROM (SELECT tag_norm, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies
        FROM (""" + NORMALIZED_TAGS_SQL + """) GROUP BY tag_norm))
WHERE rank <= 20
"""

TAG_GENOME_AGREEMENT_SQL = """
WITH n AS (""" + NORMALIZED_TAGS_SQL + """),
g AS (SELECT tagId, """ + _NORM_SQL.format(c="tag") + """ AS tag_norm FROM genome_tags),
u AS (SELECT n.movieId, g.tagId, count(DISTINCT n.userId) AS n_users FROM n JOIN g ON n.tag_norm = g.tag_norm
      GROUP BY n.movieId, g.tagId)
SELECT u.movieId, u.tagId, u.n_users, s.relevance FROM u
LEFT JOIN genome_scores s ON s.movieId = u.movieId AND s.tagId = u.tagId
"""
