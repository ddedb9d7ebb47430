"""Columnar storage of the ratings, partitioned by the UTC year of the rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcraft.functions.time import utc_year
from reelcraft.session import run_folder
from reelcraft.sources.schemas import RATINGS_SOURCE
from reelcraft.sources.tables import read_table

RATINGS_BY_YEAR = T.StructType(RATINGS_SOURCE.fields + [T.StructField("year", T.IntegerType())])


def write_ratings_by_year(ratings: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Replace the table at ``path`` with the ratings partitioned by ``year``.

    Rows without a usable epoch-second time go to the NULL-year partition.
    Rows are not shuffled by year: each task writes its own files per year,
    so a year holding a large share of the rows cannot become a hot task.
    """
    (ratings.withColumn("year", utc_year("timestamp"))
     .write.mode("overwrite").partitionBy("year")
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))


def read_ratings_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATINGS_BY_YEAR).parquet(path)


def convert_ratings_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ratings table partitioned by year (twice, to show a rerun
    replaces it) and return the rows read back."""
    path = f"{run_folder(spark, 'ratings-by-year')}/ratings"
    ratings = read_table(spark, tables_dir, "ratings")
    for _ in range(2):
        write_ratings_by_year(ratings, path)
    return read_ratings_by_year(spark, path)


CONVERT_RATINGS_TO_PARQUET_SQL = """
SELECT userId, movieId, rating, timestamp,
       CASE WHEN timestamp BETWEEN 0 AND 2147483647 THEN CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) END AS year
FROM ratings
"""
