"""reelcraft: ratings analytics and batch recommendation on Spark.

The package turns a movie-ratings dataset (ratings, movies, tags, links and a
tag-relevance genome) into clean tables, statistics, trained factor models and
per-user recommendations.  Every job is written with the DataFrame, SQL,
Structured Streaming and MLlib APIs so that the same code runs on a laptop and
on a large cluster.

Sub-packages:

* ``functions``  column expressions (times, titles, genres, tag text, vectors)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``sources``    table readers, CSV loading, JDBC, catalogue feeds
* ``plans``      end-to-end jobs that read a folder of tables
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
