"""Model input: user-item-rating interactions, splits, caps and joins.

``prepare_interactions`` gives the three columns with the types the factor
model needs.  Nothing is cleaned there; ``quality.training_interactions`` is
the cleaned variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.session import run_folder

PREPARE_INTERACTIONS_SQL = """
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       CAST(rating AS FLOAT) AS rating
FROM ratings
"""


def prepare_interactions(ratings: DataFrame, user_col: str = "userId",
                         item_col: str = "movieId", rating_col: str = "rating") -> DataFrame:
    """Project to (user INT, item INT, rating FLOAT), keeping every row.

    Ids outside the 32-bit range raise under ANSI mode rather than wrap, since
    wrapping would merge different users.
    """
    return ratings.select(
        F.col(user_col).cast("int").alias(user_col),
        F.col(item_col).cast("int").alias(item_col),
        F.col(rating_col).cast("float").alias(rating_col),
    )


def split_unit(seed: int, *cols: str) -> F.Column:
    """A pseudo-random number in [0, 1) that depends only on the seed and the
    given columns, so a split is the same however the rows are partitioned.

    The first 32 bits of an MD5 digest are used; the same expression is easy to
    state in other SQL engines, which lets the split be checked outside Spark.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return head / F.lit(4294967296.0)


def label_split(df: DataFrame, weights=(0.8, 0.2), names=("train", "test"), seed: int = 42,
                key_cols=("userId", "movieId"), label_col: str = "split") -> DataFrame:
    """Label every row with one part of a weighted random split.

    Rows go to part i when the seeded hash of their key falls in the i-th slice
    of [0, 1).  Unlike ``randomSplit`` this depends on neither partitioning nor
    row order, so a rerun reproduces it.  Rows with equal keys share a part.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = split_unit(seed, *key_cols)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(label_col, expr)


def train_test_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42,
                     key_cols=("userId", "movieId")) -> tuple[DataFrame, DataFrame]:
    """The training and test parts of ``label_split`` as two DataFrames."""
    labelled = label_split(df, (train_weight, 1.0 - train_weight), ("train", "test"), seed, key_cols)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    return train, test


TRAIN_TEST_SPLIT_SQL = """
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       CAST(rating AS FLOAT) AS rating,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(CAST(userId AS INTEGER) AS VARCHAR),
                                               CAST(CAST(movieId AS INTEGER) AS VARCHAR))), 1, 8))::BIGINT
                 / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM ratings
"""


def cap_stored_rows(stored: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` rows of a table read from Parquet files (all if it has fewer), without a shuffle.

    ``stored`` must come unfiltered from ``spark.read.parquet``.  One pass
    counts the rows of each file; the cap then keeps whole files and the first
    rows of one file by their stored position, which does not depend on how
    the files are split into tasks.  One number per file reaches the driver.
    """
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    counts = stored.groupBy(path.alias("path")).count().orderBy("path").collect()
    whole, left = [], max(n, 0)
    for row in counts:
        if row["count"] > left:
            return stored.filter(path.isin(whole) | ((path == row["path"]) & (place < left)))
        whole.append(row["path"])
        left -= row["count"]
    return stored


def row_cap(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` rows of any ``df`` (all if it has fewer), in no defined order.

    The rows are stored in the shared folder first, since a computed result
    may be partitioned differently each time it is used."""
    folder = run_folder(df.sparkSession, "row-cap")
    df.write.parquet(folder)
    return cap_stored_rows(df.sparkSession.read.schema(df.schema).parquet(folder), n)


def known_interactions(prepared: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                       user_col: str = "userId", item_col: str = "movieId") -> DataFrame:
    """Rows whose user and item both have a factor vector.

    Semi joins never multiply rows and drop NULL ids; Spark picks broadcast or
    sort-merge by the measured size of the factor ids.
    """
    users = user_factors.select(F.col("id").cast("int").alias(user_col))
    items = item_factors.select(F.col("id").cast("int").alias(item_col))
    cols = prepared.columns
    return prepared.join(users, user_col, "left_semi").join(items, item_col, "left_semi").select(*cols)


KNOWN_INTERACTIONS_SQL = """
SELECT CAST(userId AS INTEGER) AS userId, CAST(movieId AS INTEGER) AS movieId,
       CAST(rating AS FLOAT) AS rating
FROM ratings
WHERE CAST(userId AS INTEGER) IN (SELECT CAST(id AS INTEGER) FROM user_factors)
  AND CAST(movieId AS INTEGER) IN (SELECT CAST(id AS INTEGER) FROM item_factors)
"""


def ratings_with_titles(prepared: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join of interactions to every catalogue row of the same movie."""
    m = movies.select(F.col("movieId").cast("int").alias("movieId"), "title", "genres")
    return prepared.join(m, "movieId", "left").select("userId", "movieId", "rating", "title", "genres")


RATINGS_WITH_TITLES_SQL = """
SELECT CAST(r.userId AS INTEGER) AS userId, CAST(r.movieId AS INTEGER) AS movieId,
       CAST(r.rating AS FLOAT) AS rating, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON CAST(r.movieId AS INTEGER) = CAST(m.movieId AS INTEGER)
"""
