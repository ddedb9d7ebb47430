"""Page addresses of a movie on the rating site, IMDb and TMDB."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movie-page prefixes documented with the dataset.
SITE_BASE = "https://movielens.org/movies/"
IMDB_BASE = "http://www.imdb.com/title/tt"
TMDB_BASE = "https://www.themoviedb.org/movie/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_url(movie_id: Column | str, site_base: str = SITE_BASE) -> Column:
    m = _col(movie_id)
    return F.when(m.isNotNull(), F.concat(F.lit(site_base), m.cast("string")))


def imdb_url(imdb_id: Column | str) -> Column:
    """IMDb ids are padded to at least seven digits and never cut."""
    i = _col(imdb_id)
    return F.when(i.isNotNull(),
                  F.concat(F.lit(IMDB_BASE), F.format_string("%07d", i), F.lit("/")))


def tmdb_url(tmdb_id: Column | str) -> Column:
    t = _col(tmdb_id)
    return F.when(t.isNotNull(), F.concat(F.lit(TMDB_BASE), t.cast("string")))
