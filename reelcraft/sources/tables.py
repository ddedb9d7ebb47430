"""Reading the dataset's tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table.  Reading is lazy, so
column pruning and filter pushdown reach the Parquet scan for every job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DATASET_TABLES = ("movies", "ratings", "tags", "links", "genome_scores", "genome_tags")
MODEL_TABLES = ("user_factors", "item_factors")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def switch_table(rows: DataFrame, table: str, location: str) -> None:
    """Replace the rows of a registered Parquet table, which ``rows`` may be derived from.

    They are written to a folder of their own beside ``location``, and the table
    is pointed at it only when that write is complete, so a failure at any
    moment leaves the old rows in place.  The old folder is not removed.
    """
    folder = f"{location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    rows.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def replace_folder(rows: DataFrame, folder: str) -> DataFrame:
    """Put a complete table of ``rows`` in the place of the Parquet table at ``folder``, and return it as read.

    The rows are written beside it first, so a write that fails leaves the old table in service.
    The old table stays at ``<folder>-before-<id>``.
    """
    spark = rows.sparkSession
    hadoop, run = spark.sparkContext._jvm.org.apache.hadoop.fs, uuid.uuid4().hex[:12]
    place, new, old = (f"{folder.rstrip('/')}{end}" for end in ("", f"-{run}", f"-before-{run}"))
    rows.write.parquet(new)
    files = hadoop.Path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    replaced = files.exists(hadoop.Path(place))
    if replaced and not files.rename(hadoop.Path(place), hadoop.Path(old)):
        raise OSError(f"{place} could not be moved aside; the new rows are at {new}")
    if not files.rename(hadoop.Path(new), hadoop.Path(place)):
        if replaced:
            files.rename(hadoop.Path(old), hadoop.Path(place))
        raise OSError(f"{new} could not be moved to {place}")
    return spark.read.parquet(place)
