"""Every version of each movie's catalogue entry, kept up to date delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY = "movieId int, version int, title string, genres string, first_batch long, last_batch long, is_current boolean"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY)


def apply_delivery(history: DataFrame, records: DataFrame) -> DataFrame:
    """The history after one more delivery; ``records`` holds its valid ``batch, line_no, movieId, title, genres``.

    Of several records for a movie, the one with the largest line counts.  A changed title or genre
    list starts a new version; NULL equals NULL but not an empty text.  A movie's record from a
    batch no newer than its last one is passed over, so a repeated delivery changes nothing.
    """
    entry = records.groupBy("movieId", "batch").agg(F.max(F.struct("line_no", "title", "genres")).alias("r")).select(
        "movieId", F.col("batch").alias("new_batch"), F.col("r.title").alias("new_title"), F.col("r.genres").alias("new_genres"))
    # A full join deals both sides to the tasks; neither is copied to all of them by way of the driver.
    met = history.where("is_current").join(entry, "movieId", "full")
    counts = F.col("new_batch").isNotNull() & (F.col("last_batch").isNull() | (F.col("new_batch") > F.col("last_batch")))
    same = F.col("version").isNotNull() & F.col("title").eqNullSafe(F.col("new_title")) & F.col("genres").eqNullSafe(F.col("new_genres"))
    carried = F.struct("version", "title", "genres", "first_batch",
                       F.when(counts & same, F.col("new_batch")).otherwise(F.col("last_batch")).alias("last_batch"),
                       (~counts | same).alias("is_current"))
    begun = F.struct((F.coalesce("version", F.lit(0)) + 1).alias("version"), F.col("new_title").alias("title"),
                     F.col("new_genres").alias("genres"), F.col("new_batch").alias("first_batch"),
                     F.col("new_batch").alias("last_batch"), F.lit(True).alias("is_current"))
    versions = F.array_compact(F.array(F.when(F.col("version").isNotNull(), carried), F.when(counts & ~same, begun)))
    now = met.select("movieId", F.explode(versions).alias("v")).select("movieId", "v.*")
    return history.where("NOT is_current").unionByName(now).select(*history.columns)


def apply_deliveries(records: DataFrame, folder: str) -> DataFrame:
    """The history after all batches of ``records``, applied in ascending order.

    The history after each delivery is stored below ``folder`` and is the start of the next."""
    spark = records.sparkSession
    history = empty_history(spark)
    for (batch,) in sorted(records.select("batch").distinct().collect()):
        apply_delivery(history, records.where(F.col("batch") == batch)).write.parquet(f"{folder}/after-{batch}")
        history = spark.read.parquet(f"{folder}/after-{batch}")
    return history
