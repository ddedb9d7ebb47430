"""The movie catalogue: genres, release years, external addresses, one clean
row per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.genres import genre_elements, real_genres
from reelcraft.functions.links import SITE_BASE, imdb_url, site_url, tmdb_url
from reelcraft.functions.titles import title_year


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per movies row and genre element, as written; NULL lists give none."""
    return movies.select("movieId", F.explode(genre_elements("genres")).alias("genre"))


EXPLODE_GENRES_SQL = """
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) over all rows of a movie, without the empty-list
    marker or empty elements.  One row per movie and genre, so joins to it
    never multiply a rating more than once per genre."""
    return (movies.select("movieId", F.explode(real_genres("genres")).alias("genre"))
            .filter(F.col("movieId").isNotNull()).distinct())


MOVIE_GENRES_SQL = """
SELECT DISTINCT movieId, genre FROM (
  SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
WHERE genre <> '' AND genre <> '(no genres listed)' AND movieId IS NOT NULL
"""


def with_title_year(movies: DataFrame) -> DataFrame:
    """movieId, title and the release year at the end of the title."""
    return movies.select("movieId", "title", title_year("title").alias("year"))


TITLE_YEAR_SQL = """
SELECT movieId, title,
  CASE WHEN regexp_matches(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\((\\d{4})\\)$')
       THEN CAST(regexp_extract(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\((\\d{4})\\)$', 1) AS INTEGER)
  END AS year
FROM movies
"""


def external_urls(links: DataFrame, site_base: str = SITE_BASE) -> DataFrame:
    """The rating-site, IMDb and TMDB page of every links row; NULL ids give NULL."""
    return links.select("movieId", site_url("movieId", site_base).alias("site_url"),
                        imdb_url("imdbId").alias("imdb_url"), tmdb_url("tmdbId").alias("tmdb_url"))


EXTERNAL_URLS_SQL = """
SELECT movieId, 'https://movielens.org/movies/' || CAST(movieId AS VARCHAR) AS site_url,
       CASE WHEN imdbId IS NOT NULL THEN 'http://www.imdb.com/title/tt' || lpad(CAST(imdbId AS VARCHAR), CAST(greatest(7, length(CAST(imdbId AS VARCHAR))) AS INTEGER), '0') || '/' END AS imdb_url,
       CASE WHEN tmdbId IS NOT NULL THEN 'https://www.themoviedb.org/movie/' || CAST(tmdbId AS VARCHAR) END AS tmdb_url
FROM links
"""


def movie_dimension(movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per movie: smallest title, its year, sorted distinct genres and URLs.

    Genres are made distinct per movie before they are collected, so a
    movie's list is bounded by the number of genre names however often the
    movie is listed.  The links table is unique by movieId, so the left join
    adds at most one row.
    """
    titles = movies.groupBy("movieId").agg(F.min("title").alias("title"))
    genres = movie_genres(movies).groupBy("movieId").agg(F.array_sort(F.collect_list("genre")).alias("genres"))
    per_movie = (titles.join(genres, "movieId", "left")
                 .select("movieId", "title", F.coalesce("genres", F.array().cast("array<string>")).alias("genres")))
    urls = links.select("movieId", imdb_url("imdbId").alias("imdb_url"),
                        tmdb_url("tmdbId").alias("tmdb_url"))
    return (per_movie.join(urls, "movieId", "left")
            .select("movieId", "title", title_year("title").alias("year"), "genres",
                    "imdb_url", "tmdb_url"))


MOVIE_DIMENSION_SQL = """
WITH g AS (""" + MOVIE_GENRES_SQL + """),
t AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId)
SELECT t.movieId, t.title,
  CASE WHEN regexp_matches(regexp_replace(t.title, '^\\s+|\\s+$', '', 'g'), '\\((\\d{4})\\)$')
       THEN CAST(regexp_extract(regexp_replace(t.title, '^\\s+|\\s+$', '', 'g'), '\\((\\d{4})\\)$', 1) AS INTEGER)
  END AS year,
  coalesce((SELECT list(genre ORDER BY genre) FROM g WHERE g.movieId = t.movieId), []::VARCHAR[]) AS genres,
  CASE WHEN l.imdbId IS NOT NULL THEN 'http://www.imdb.com/title/tt' || lpad(CAST(l.imdbId AS VARCHAR), CAST(greatest(7, length(CAST(l.imdbId AS VARCHAR))) AS INTEGER), '0') || '/' END AS imdb_url,
  CASE WHEN l.tmdbId IS NOT NULL THEN 'https://www.themoviedb.org/movie/' || CAST(l.tmdbId AS VARCHAR) END AS tmdb_url
FROM t LEFT JOIN links l ON l.movieId = t.movieId
"""


EVENT_TIME_SQL = """
SELECT userId, movieId, rating, timestamp,
       CASE WHEN timestamp >= 0 AND timestamp < 253402300800 THEN make_timestamp(timestamp * 1000000) END AS event_time
FROM ratings
"""
