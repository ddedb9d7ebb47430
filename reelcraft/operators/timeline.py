"""Questions about the order of events in time: the last rating before a tag, sittings, and lasting shifts.

All of them need running values over one user's or one movie's history.  The rows are
dealt once, by user or movie.  A very long history is cut into days: days are summed up first, and
each then continues from the sum of the earlier ones, so no task holds such a history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.time import SECONDS_PER_DAY, is_epoch_seconds

SESSION_GAP = 1800
SHIFT_STRENGTH = 5.0
BURST_GAP, BURST_USERS = 3600, 5
LONG_HISTORY = 500_000    # rows from which on a history is cut into days, and about as many go to a task
UNCUT = -1 << 40          # the part of all rows in a shorter history; no day has this number
USER_BUCKETS = 1 << 22    # users are hashed to so many numbers to pass over ratings by those who gave no tag


def in_parts(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``part``, the day in a very long history of ``key``, dealt by both."""
    long = rows.groupBy(key).agg(F.count("*").alias("held")).where(F.col("held") >= LONG_HISTORY)
    day = F.when(F.col("held").isNotNull(), F.floor(F.col("timestamp") / SECONDS_PER_DAY))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // LONG_HISTORY)
    return (rows.join(F.broadcast(long), key, "left")
            .select(*rows.columns, F.coalesce(day, F.lit(UNCUT)).alias("part")).repartition(tasks, key, "part"))


def running(dealt: DataFrame, key: str, columns: list[str], how: str, before: bool = False) -> DataFrame:
    """``dealt`` with ``<column>_so_far``: the ``max`` or ``sum`` over the key's rows up to the row's second.

    ``dealt`` comes from ``in_parts``.  With ``before``, rows of the same second do not count.
    """
    total = {"max": F.max, "sum": F.sum}[how]
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.where(F.col("part") != UNCUT).groupBy(key, "part").agg(*[total(c).alias(c) for c in columns])
               .select(key, "part", *[total(c).over(earlier).alias(f"{c}_earlier") for c in columns]))
    in_part = Window.partitionBy(key, "part").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1 if before else 0)

    def so_far(c: str) -> Column:
        parts = total(c).over(in_part), F.col(f"{c}_earlier")
        joined = F.greatest(*parts) if how == "max" else F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))
        return joined.alias(f"{c}_so_far")

    return dealt.join(carried, [key, "part"], "left").select(*dealt.columns, *map(so_far, columns))


def tags_with_prior_rating(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tags row with the rating its user had given last at that moment, in the same second at the latest.

    Of ratings in one second, the largest movieId counts, then the largest rating.  The three ``prior``
    columns are NULL for a tag without a time or without an earlier rating.
    """
    rated = ratings.where(" AND ".join(f"{c} IS NOT NULL" for c in ("userId", "movieId", "rating", "timestamp")))
    # Few users give tags.  The numbers are bounded, so they may go to every task; users who share one by chance do no harm.
    bucket = F.pmod(F.xxhash64(F.col("userId").cast("long")), F.lit(USER_BUCKETS)).alias("bucket")
    by_taggers = rated.select("*", bucket).join(F.broadcast(tags.select(bucket).distinct()), "bucket", "left_semi")
    given = by_taggers.select("userId", "timestamp", F.struct("timestamp", "movieId", "rating").alias("last"))
    tagged = tags.select("userId", "timestamp", F.struct("movieId", "tag").alias("tagged"))
    both = in_parts(given.unionByName(tagged, allowMissingColumns=True), "userId")
    return running(both, "userId", ["last"], "max").where("tagged IS NOT NULL").select(
        "userId", "tagged.movieId", "tagged.tag", "timestamp", F.col("last_so_far.movieId").alias("prior_movieId"),
        F.col("last_so_far.rating").alias("prior_rating"), F.col("last_so_far.timestamp").alias("prior_timestamp"))


TAGS_WITH_PRIOR_RATING_SQL = """
WITH r AS (
  SELECT userId, timestamp, movieId, rating FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId, timestamp ORDER BY movieId DESC, rating DESC) = 1)
SELECT t.userId, t.movieId, t.tag, t.timestamp, r.movieId AS prior_movieId, r.rating AS prior_rating,
  r.timestamp AS prior_timestamp
FROM tags t ASOF LEFT JOIN r ON t.userId = r.userId AND t.timestamp >= r.timestamp
"""


def in_runs(rated: DataFrame, key: str, gap: int) -> DataFrame:
    """Distinct rows of ``rated`` with their ``part`` and ``started_at``: the first time of the row's run, in which each
    of the key's rows comes at most ``gap`` seconds after the one before."""
    dealt = in_parts(rated, key).distinct().withColumn("at", F.col("timestamp"))
    pause = F.col("timestamp") - F.col("at_so_far")
    begun = (running(dealt, key, ["at"], "max", before=True)
             .select(*rated.columns, "part", F.when(pause.isNull() | (pause > gap), F.col("timestamp")).alias("began")))
    return running(begun, key, ["began"], "max").select(*rated.columns, "part", F.col("began_so_far").alias("started_at"))


def by_run(runs: DataFrame, key: str, *figures: Column) -> DataFrame:
    """``figures`` of each run of ``in_runs``.

    The runs of an uncut history lie in one task already; only those of histories cut into days are dealt again."""
    uncut = runs.where(F.col("part") == UNCUT).groupBy(key, "part", "started_at").agg(*figures).drop("part")
    return uncut.unionByName(runs.where(F.col("part") != UNCUT).groupBy(key, "started_at").agg(*figures))


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sittings of each user: runs of ratings in which each comes at most ``gap`` seconds after the one before.

    Rows without a plausible time do not count, and equal rows count once."""
    rated = ratings.where(F.col("userId").isNotNull() & is_epoch_seconds("timestamp")).select("userId", "movieId", "rating", "timestamp")
    return by_run(
        in_runs(rated, "userId", gap), "userId",
        F.max("timestamp").alias("ended_at"), F.count("*").alias("n_ratings"), F.count_distinct("movieId").alias("n_movies"))


RATING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE timestamp BETWEEN 0 AND 2147483647),
b AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS pause FROM r),
s AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800)
        OVER (PARTITION BY userId ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session FROM b)
SELECT userId, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_ratings,
  count(DISTINCT movieId) AS n_movies
FROM s GROUP BY userId, session
"""


def rating_bursts(ratings: DataFrame, gap: int = BURST_GAP, enough: int = BURST_USERS) -> DataFrame:
    """Runs of a movie's ratings, each at most ``gap`` seconds after the one before, by at least ``enough`` users."""
    known = F.col("userId").isNotNull() & F.col("movieId").isNotNull() & is_epoch_seconds("timestamp")
    rated = ratings.where(known).select("userId", "movieId", "timestamp")
    return by_run(
        in_runs(rated, "movieId", gap), "movieId",
        F.max("timestamp").alias("ended_at"), F.count_distinct("userId").alias("n_users")).where(F.col("n_users") >= enough)


RATING_BURSTS_SQL = """
WITH r AS (SELECT movieId, userId, timestamp FROM ratings
      WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp BETWEEN 0 AND 2147483647),
b AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY movieId ORDER BY timestamp) AS pause FROM r),
s AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 3600)
        OVER (PARTITION BY movieId ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS run FROM b)
SELECT movieId, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(DISTINCT userId) AS n_users
FROM s GROUP BY movieId, run HAVING count(DISTINCT userId) >= 5
"""


def rating_shift_points(valid: DataFrame, shift_strength: float = SHIFT_STRENGTH) -> DataFrame:
    """The moment that best divides each movie's ratings into a lower and a higher part.

    ``valid`` holds checked ratings; equal rows count once.  ``strength`` is the difference of both
    means in standard deviations, weighted by the sizes of both parts, and ``is_shift`` tells
    whether it reaches ``shift_strength``.  Movies whose ratings or times are all equal have no row.
    """
    rated = in_parts(valid.select("userId", "movieId", "rating", "timestamp"), "movieId").distinct()
    moments = rated.groupBy("movieId", "part", "timestamp").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    whole = rated.groupBy("movieId").agg(F.count("*").alias("n_all"), F.sum("rating").alias("total_all"), F.stddev_pop("rating").alias("spread"),
                                         (F.min("rating") != F.max("rating")).alias("varied")).where("varied")
    around = rated.select("movieId", "part").distinct().join(whole, "movieId")  # few rows, unlike the moments
    parts = running(moments, "movieId", ["n", "total"], "sum", before=True).where("n_so_far > 0").join(around, ["movieId", "part"]).select(
        "movieId", "part", "timestamp", F.col("n_so_far").alias("n_before"), (F.col("n_all") - F.col("n_so_far")).alias("n_after"), "n_all", "spread",
        (F.col("total_so_far") / F.col("n_so_far")).alias("mean_before"),
        ((F.col("total_all") - F.col("total_so_far")) / (F.col("n_all") - F.col("n_so_far"))).alias("mean_after"))
    weight = F.sqrt(F.col("n_before").cast("double") * F.col("n_after") / F.col("n_all"))
    best = parts.withColumn("strength", F.abs(F.col("mean_after") - F.col("mean_before")) * weight / F.col("spread"))
    for scope in (("movieId", "part"), ("movieId",)):  # only the best of each part are compared across parts
        best = (best.withColumn("most", F.max("strength").over(Window.partitionBy(*scope)))
                .where(F.col("strength") >= F.col("most") * (1 - 1e-9)))
    figures = ("n_before", "n_after", "mean_before", "mean_after", "strength")
    first = best.groupBy("movieId").agg(F.min(F.struct("timestamp", *figures)).alias("s"))
    return first.select("movieId", F.col("s.timestamp").alias("shift_at"), *[f"s.{c}" for c in figures],
                        (F.col("s.strength") >= shift_strength).alias("is_shift"))


RATING_SHIFT_POINTS_SQL = """
WITH r AS (
  SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings
  WHERE userId IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
    AND timestamp BETWEEN 0 AND 2147483647 AND movieId IN (SELECT movieId FROM movies)),
t AS (SELECT movieId, timestamp, count(*) AS n, sum(rating) AS total FROM r GROUP BY ALL),
w AS (SELECT movieId, count(*) AS n_all, sum(rating) AS total_all, stddev_pop(rating) AS spread FROM r
      GROUP BY movieId HAVING min(rating) <> max(rating)),
b AS (SELECT movieId, timestamp AS shift_at, sum(n) OVER before AS n_before, sum(total) OVER before AS total_before FROM t
      WINDOW before AS (PARTITION BY movieId ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT movieId, shift_at, n_before, n_all - n_before AS n_after, total_before / n_before AS mean_before,
        (total_all - total_before) / (n_all - n_before) AS mean_after, spread, n_all
      FROM b JOIN w USING (movieId) WHERE n_before IS NOT NULL),
s AS (SELECT *, abs(mean_after - mean_before) * sqrt(n_before * n_after / n_all) / spread AS strength FROM m)
SELECT movieId, shift_at, CAST(n_before AS BIGINT) AS n_before, CAST(n_after AS BIGINT) AS n_after, mean_before, mean_after,
  strength, strength >= 5 AS is_shift
FROM (SELECT *, max(strength) OVER (PARTITION BY movieId) AS most FROM s)
WHERE strength >= most * (1 - 1e-9) QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY shift_at) = 1
"""
