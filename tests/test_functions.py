"""Column functions on small made-up rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from reelcraft.functions.genres import is_valid_genre_list
from reelcraft.functions.links import imdb_url
from reelcraft.functions.text import normalize_tag
from reelcraft.functions.titles import title_year


def test_title_year(spark):
    titles = ["Toy Story (1995)", "  Spaced (2001)  ", "Range (2007-2009)", "Square [1999]",
              "Alt (Other) (1988)", "After (1999) cut", "No year", None]
    got = [r.y for r in spark.createDataFrame([(t,) for t in titles], "t string")
           .select(title_year("t").alias("y")).collect()]
    assert got == [1995, 2001, None, None, 1988, None, None, None]


def test_imdb_url_pads_but_never_cuts(spark):
    got = [r.u for r in spark.createDataFrame([(114709,), (12345678,), (None,)], "i long")
           .select(imdb_url("i").alias("u")).collect()]
    assert got == ["http://www.imdb.com/title/tt0114709/", "http://www.imdb.com/title/tt12345678/", None]


def test_tag_normalisation(spark):
    tags = ["  Dark   Humor ", "dark\thumor", "Café", "Café", "\n", "ÉMOJI \U0001F600"]
    got = [r.n for r in spark.createDataFrame([(t,) for t in tags], "t string")
           .select(normalize_tag("t").alias("n")).collect()]
    assert got == ["dark humor", "dark humor", "café", "café", "", "émoji \U0001F600"]


def test_genre_validity(spark):
    lists = ["Comedy|Drama", "(no genres listed)", "Comedy|(no genres listed)", "IMAX", "comedy",
             "Drama||War", None]
    got = [r.v for r in spark.createDataFrame([(g,) for g in lists], "g string")
           .select(is_valid_genre_list("g").alias("v")).collect()]
    assert got == [True, True, False, False, False, False, False]
