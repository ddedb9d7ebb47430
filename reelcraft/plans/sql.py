"""Ad hoc SQL over the loaded and published tables.

Tables are registered as temporary views under their names and the text runs
through ``spark.sql`` with optional named parameters, so Catalyst plans it
like any other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.sources.tables import DATASET_TABLES, read_table

# A dashboard query: ratings volume and mean per listed movie, with its title.
MOVIE_SCORECARD_SQL = """
SELECT t.movieId, t.title, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId) t
JOIN ratings r ON r.movieId = t.movieId
GROUP BY t.movieId, t.title
HAVING count(r.rating) >= :min_ratings
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
            args: dict | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``sql`` with named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def sql_query(spark: SparkSession, tables_dir: str, sql: str = MOVIE_SCORECARD_SQL,
              args: dict | None = None) -> DataFrame:
    """Run SQL over the six dataset tables of a folder."""
    tables = {t: read_table(spark, tables_dir, t) for t in DATASET_TABLES}
    return run_sql(spark, tables, sql, args if args is not None else {"min_ratings": 1})


MOVIE_SCORECARD_ORACLE_SQL = MOVIE_SCORECARD_SQL.replace(":min_ratings", "1")
