"""Jobs over the catalogue delivery feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.operators import history
from reelcraft.session import materialize, run_folder
from reelcraft.sources import feed
from reelcraft.sources.tables import read_table


def parse_catalog_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every delivery; write valid rows and the quarantine; return both."""
    folder = run_folder(spark, "catalog-feed")
    parsed = feed.parse_catalog_feed(read_table(spark, tables_dir, "catalog_lines"))
    feed.write_feed(parsed, folder)
    return feed.read_feed(spark, folder)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each movie's catalogue entry, with the first and last delivery that carried it."""
    parsed = feed.parse_catalog_feed(read_table(spark, tables_dir, "catalog_lines"))
    return history.apply_deliveries(materialize(parsed.where("error IS NULL")), run_folder(spark, "catalog-history"))
