"""Streaming jobs over folders where rating or tag files arrive.

Every job reads Parquet files with a fixed schema, saves its progress in a
checkpoint folder after each micro-batch and can be stopped and restarted
from there without losing or repeating rows:

* ``start_ratings_ingest``: append the rows to a Parquet table (the file
  sink commits each batch exactly once),
* ``start_daily_rating_counts``: per-UTC-day counts by event time with a
  watermark, merged into a keyed table,
* ``start_latest_ratings``: each user's latest rating per movie, merged into
  a keyed table by the de-duplication rule,
* ``start_tagged_ratings``: a user's rating of a movie joined with the tags they
  give it around the same time, whichever arrives first,
* ``start_burst_alerts``: an alert when many users rate a movie in quick succession,
* ``start_tag_counts``: usage counts of cleaned tags, from a per (tag, user)
  running count kept in the state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelcraft.functions.text import with_tag_norm
from reelcraft.functions.time import day_of_instant, is_epoch_seconds
from reelcraft.session import ship_package
from reelcraft.sources.schemas import RATINGS_SOURCE, TAGS_SOURCE
from reelcraft.streaming.bursts import burst_alerts
from reelcraft.streaming.sink import append_winners, read_winners

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("n_rated", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

TAG_USER_SCHEMA = T.StructType([
    T.StructField("tag_norm", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])

# Schema, key columns and the columns whose largest values win, of each keyed table.
DAILY_TABLE = (DAILY_SCHEMA, ["day"], ["batch_id"])
LATEST_TABLE = (RATINGS_SOURCE, ["userId", "movieId"], ["timestamp", "rating"])
TAG_USER_TABLE = (TAG_USER_SCHEMA, ["tag_norm", "userId"], ["n_rows"])


def read_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# RocksDB holds state outside the heap, and a join has one store for each part, not four.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow memory; the session's settings are restored.

    Saving a part of the state costs about a second a batch however small the part, so there are no more parts than
    tasks that run at once.  A stream restarted from a checkpoint keeps the kind and the parts of state that it began with."""
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, spark.sparkContext.defaultParallelism))
    settings = DISK_STATE | {"spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_ratings_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving rating files to the Parquet table at ``sink_dir``."""
    stream = read_file_stream(spark, source_dir, RATINGS_SOURCE, max_files_per_trigger)
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).start(sink_dir))


# How late a rating may arrive and still count.  Day windows are tiny state
# (three numbers per day), so a generous bound costs little; rows more than a
# month late do occur in real logs.
DEFAULT_LATENESS = "365 days"


def daily_rating_counts(ratings: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Running per-day figures of a rating stream, by event time.

    A row later than ``lateness`` behind the newest event time seen in an
    earlier batch is dropped, and day windows older than that are released
    from the state store.
    """
    valid = ratings.filter(is_epoch_seconds("timestamp"))
    timed = valid.withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", lateness)
    agg = timed.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("rating").alias("n_rated"),
        F.sum("rating").alias("sum_rating"))
    return agg.select(day_of_instant(F.col("window.start")).alias("day"), "n_ratings", "n_rated", "sum_rating")


def start_daily_rating_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Keep per-day counts in the keyed table at ``table_dir``.

    The window state lives in the state store; each batch's updated days are
    merged into the table, the row of the later batch winning.
    """
    counts = daily_rating_counts(read_file_stream(spark, source_dir, RATINGS_SOURCE, max_files_per_trigger),
                                 lateness)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_winners(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), table_dir, *DAILY_TABLE)

    return (counts.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).start())


def read_daily_rating_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    t = read_winners(spark, table_dir, *DAILY_TABLE)
    return t.select("day", "n_ratings", (F.col("sum_rating") / F.col("n_rated")).alias("avg_rating"))


def start_latest_ratings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each batch into the table of latest ratings keyed by (userId, movieId).

    A row replaces the stored one only when it has a larger timestamp, or an
    equal one and a larger rating (NULL below any value), so neither arrival
    order nor a replayed batch changes the result.
    """
    stream = read_file_stream(spark, source_dir, RATINGS_SOURCE, max_files_per_trigger)
    keyed = stream.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull())

    def merge(batch: DataFrame, _batch_id: int) -> None:
        append_winners(batch, table_dir, *LATEST_TABLE)

    return (keyed.writeStream.outputMode("append").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).start())


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_winners(spark, table_dir, *LATEST_TABLE).select("userId", "movieId", "rating", "timestamp")


def start_tag_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running counts per cleaned tag and user; the state store holds the
    totals and each batch merges its changed (tag, user) totals into the table."""
    stream = read_file_stream(spark, source_dir, TAGS_SOURCE, max_files_per_trigger)
    present = stream.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                            & F.col("tag").isNotNull())
    cleaned = with_tag_norm(present.select("tag", "userId")).select("tag_norm", "userId").filter(
        F.col("tag_norm") != "")
    per_user = cleaned.groupBy("tag_norm", "userId").agg(F.count(F.lit(1)).alias("n_rows"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        append_winners(batch, table_dir, *TAG_USER_TABLE)

    return (per_user.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).start())


def read_tag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    t = read_winners(spark, table_dir, *TAG_USER_TABLE)
    return t.groupBy("tag_norm").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))


TAG_WINDOW_DAYS = 7


def tagged_ratings(ratings: DataFrame, tags: DataFrame, lateness: str | None = None) -> DataFrame:
    """Pairs of a rating and a tag by one user for one movie, at most seven days apart; works on streams and tables.

    Without ``lateness`` every row waits for partners for good.  With it, a row that comes later
    than that behind the newest time of its stream is dropped, and state is released once no partner can come.
    """
    sides = []
    for rows, value in ((ratings, "rating"), (tags, "tag")):
        valid = rows.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col(value).isNotNull() & is_epoch_seconds("timestamp"))
        side = valid.select(F.col("userId").alias(f"{value}_user"), F.col("movieId").alias(f"{value}_movie"), value,
                            F.col("timestamp").alias(f"{value}_timestamp"), F.timestamp_seconds("timestamp").alias(f"{value}_time"))
        sides.append(side.withWatermark(f"{value}_time", lateness) if lateness else side)
    near = F.expr(f"""rating_user = tag_user AND rating_movie = tag_movie
        AND tag_time >= rating_time - INTERVAL {TAG_WINDOW_DAYS} DAYS AND tag_time <= rating_time + INTERVAL {TAG_WINDOW_DAYS} DAYS""")
    return sides[0].join(sides[1], near).select(
        F.col("rating_user").alias("userId"), F.col("rating_movie").alias("movieId"), "rating", "rating_timestamp", "tag", "tag_timestamp")


def start_tagged_ratings(spark: SparkSession, ratings_dir: str, tags_dir: str, sink_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, lateness: str | None = None) -> StreamingQuery:
    """Append each pair of a rating and a tag once to the Parquet table at ``sink_dir``."""
    pairs = tagged_ratings(read_file_stream(spark, ratings_dir, RATINGS_SOURCE, max_files_per_trigger),
                           read_file_stream(spark, tags_dir, TAGS_SOURCE, max_files_per_trigger), lateness)
    with state_on_disk(spark):
        return (pairs.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir).start(sink_dir))


def start_burst_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert to the table at ``sink_dir`` as soon as a burst has enough users (see ``bursts``)."""
    ship_package(spark)
    ratings = read_file_stream(spark, source_dir, RATINGS_SOURCE, max_files_per_trigger)
    with state_on_disk(spark):
        return (burst_alerts(ratings).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir).start(sink_dir))
