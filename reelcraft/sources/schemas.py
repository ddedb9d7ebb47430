"""Fixed schemas of the six dataset files, as loaded into typed tables.

Ids are 32-bit integers, as the model jobs need, relevance and ratings are
8-byte floats and times stay epoch seconds in a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

LINKS = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("imdbId", T.IntegerType()),
    T.StructField("tmdbId", T.IntegerType()),
])

GENOME_SCORES = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("tagId", T.IntegerType()),
    T.StructField("relevance", T.DoubleType()),
])

GENOME_TAGS = T.StructType([
    T.StructField("tagId", T.IntegerType()),
    T.StructField("tag", T.StringType()),
])

# Table name -> (file name in the dataset, schema).  Files whose text fields may
# hold quoted line breaks must be read whole (multiLine); the others split.
DATASET_FILES = {
    "movies": ("movies.csv", MOVIES, True),
    "ratings": ("ratings.csv", RATINGS, False),
    "tags": ("tags.csv", TAGS, True),
    "links": ("links.csv", LINKS, False),
    "genome_scores": ("genome-scores.csv", GENOME_SCORES, False),
    "genome_tags": ("genome-tags.csv", GENOME_TAGS, True),
}

# Source types of the Parquet tables (ids stored as BIGINT).
RATINGS_SOURCE = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS_SOURCE = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])
