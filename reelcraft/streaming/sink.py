"""A keyed table kept up to date from micro-batches.

Every batch appends its winners, one row per key, and readers reduce the table
to one winner per key.  The winner of a key is the row with the largest
``order`` columns.  Stored rows are never replaced or removed, so a stop at any
moment loses nothing, and a batch written twice - which happens when a stream
restarts from its saved progress - leaves the result unchanged.  To compact a
table, write what ``read_winners`` returns to a new folder while the stream is stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def winners(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the largest ``order`` columns; NULL orders below any value."""
    values = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("v")) for c in order],
                      *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_w"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in df.columns])


def append_winners(updates: DataFrame, table_dir: str, schema: T.StructType, keys: list[str], order: list[str]) -> None:
    """Add one batch (columns of ``schema``) to the table at ``table_dir``."""
    winners(updates.select(*schema.names), keys, order).write.mode("append").parquet(table_dir)


def read_winners(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], order: list[str]) -> DataFrame:
    """The current row of every key; empty when nothing was written yet."""
    try:
        return winners(spark.read.schema(schema).parquet(table_dir), keys, order)
    except AnalysisException:
        return spark.createDataFrame([], schema)
