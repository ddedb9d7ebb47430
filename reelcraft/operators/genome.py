"""The tag genome: per-movie relevance of a fixed list of tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.operators.stats import _rank_rows


def genome_labels(genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Relevance rows with the tag's name."""
    names = genome_tags.select("tagId", "tag")
    return (genome_scores.join(names, "tagId", "left")
            .select("movieId", "tagId", "tag", "relevance"))


GENOME_LABELS_SQL = """
SELECT s.movieId, s.tagId, t.tag, s.relevance FROM genome_scores s LEFT JOIN genome_tags t ON s.tagId = t.tagId
"""


def tag_positions(genome_tags: DataFrame) -> DataFrame:
    """tagId and its 0-based position in ascending tagId order.

    Every movie's vector holds one value per tag, so the list is never longer
    than one row's array and can be numbered in one partition.
    """
    w = Window.orderBy("tagId")
    return genome_tags.select("tagId").distinct().withColumn("pos", F.row_number().over(w) - 1)


def genome_vectors(genome_scores: DataFrame, genome_tags: DataFrame, fill=None) -> DataFrame:
    """One relevance array per movie in tagId order; missing cells are ``fill``.

    Each movie's group holds at most one row per genome tag, a fixed bound, so
    the per-movie map is small.  ``n_missing`` counts the missing cells.
    """
    n_tags = genome_tags.select("tagId").distinct().count()
    positions = tag_positions(genome_tags)
    cells = genome_scores.join(positions, "tagId")
    per_movie = cells.groupBy("movieId").agg(F.map_from_entries(
        F.collect_list(F.struct("pos", "relevance"))).alias("cells"))
    fill_value = F.lit(fill).cast("double")
    found = F.coalesce("cells", F.create_map().cast("map<int,double>"))
    gaps = F.array_except(F.sequence(F.lit(0), F.lit(n_tags - 1)), F.map_keys(found)) if n_tags else F.array().cast("array<int>")
    every = F.concat(F.map_entries(found), F.transform(gaps, lambda i: F.struct(i.alias("key"), fill_value.alias("value"))))
    vector = F.transform(F.array_sort(every), lambda cell: F.coalesce(cell["value"], fill_value))
    missing = F.lit(n_tags) - F.size("cells")
    movies = genome_scores.select("movieId").distinct()
    return (movies.join(per_movie, "movieId", "left")
            .select("movieId", vector.alias("relevance"),
                    F.coalesce(missing, F.lit(n_tags)).cast("int").alias("n_missing")))


GENOME_VECTORS_SQL = """
WITH m AS (SELECT DISTINCT movieId FROM genome_scores),
grid AS (SELECT m.movieId, t.tagId FROM m CROSS JOIN genome_tags t)
SELECT g.movieId, list(s.relevance ORDER BY g.tagId) AS relevance,
       CAST(count(*) - count(s.relevance) AS INTEGER) AS n_missing
FROM grid g LEFT JOIN genome_scores s ON s.movieId = g.movieId AND s.tagId = g.tagId
GROUP BY g.movieId
"""


def movie_genome_top_tags(genome_scores: DataFrame, genome_tags: DataFrame, k: int = 5) -> DataFrame:
    """Each genome movie's k most relevant tags, ties broken by smaller tagId."""
    order = [F.col("relevance").desc(), F.col("tagId").asc()]
    top = _rank_rows(genome_scores.select("movieId", "tagId", "relevance"), order, k,
                     partition_by=["movieId"])
    names = genome_tags.select("tagId", "tag")
    return (top.join(names, "tagId", "left")
            .select("movieId", F.col("rank").cast("int"), "tagId", "tag", "relevance"))


MOVIE_GENOME_TOP_TAGS_SQL = """
SELECT movieId, CAST(rank AS INTEGER) AS rank, tagId, tag, relevance FROM (
  SELECT s.movieId, s.tagId, t.tag, s.relevance,
         row_number() OVER (PARTITION BY s.movieId ORDER BY s.relevance DESC, s.tagId ASC) AS rank
  FROM genome_scores s LEFT JOIN genome_tags t ON s.tagId = t.tagId)
WHERE rank <= 5
"""
