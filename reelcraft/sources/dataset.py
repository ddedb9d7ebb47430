"""Loading the six dataset files as one job: append, replace or resume.

A manifest maps each table name to its CSV file.  Loads are independent: one
failure neither stops nor undoes the others, and the job reports each
table's outcome as a small DataFrame.  The reason of a failure is logged.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcraft.sources.csv_load import append_load, replace_load
from reelcraft.sources.schemas import DATASET_FILES

REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_added", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])


log = logging.getLogger(__name__)


def _location(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}"


def _attempt(load: Callable[..., int], spark: SparkSession, csv_path: str, table: str, tables_base: str,
             table_prefix: str) -> tuple[str, str, int]:
    """The table's line of the report: loaded with its number of rows, or failed."""
    _file, schema, multi_line = DATASET_FILES[table]
    try:
        return table, "loaded", load(spark, csv_path, table_prefix + table, _location(tables_base, table), schema, multi_line)
    except Exception as reason:
        log.error("loading %s from %s failed: %s", table, csv_path, reason)
        return table, "failed", 0


def load_dataset(spark: SparkSession, manifest: dict[str, str], tables_base: str,
                 table_prefix: str = "") -> DataFrame:
    """Append every manifest file to its table and report table, status, rows_added."""
    report = [_attempt(append_load, spark, path, table, tables_base, table_prefix) for table, path in manifest.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def reload_dataset(spark: SparkSession, manifest: dict[str, str], tables_base: str,
                   table_prefix: str = "") -> DataFrame:
    """Replace every table by its file's rows; a failed file leaves its table as it was."""
    report = [_attempt(replace_load, spark, path, table, tables_base, table_prefix) for table, path in manifest.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def finished_tables(spark: SparkSession, ledger_path: str) -> set[str]:
    """Tables whose load has committed, from the load ledger (empty if none)."""
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).select("table").distinct().collect()
    except AnalysisException:
        return set()
    return {r["table"] for r in rows}


def resume_dataset_load(spark: SparkSession, manifest: dict[str, str], tables_base: str,
                        ledger_path: str, table_prefix: str = "") -> DataFrame:
    """Load the tables not yet finished, recording each one as it commits.

    A table counts as finished only once its ledger row is written, which
    happens after its load committed.  Unfinished tables are written with
    overwrite, so rows left by a load that committed just before a stop are
    replaced, never doubled.
    """
    done = finished_tables(spark, ledger_path)
    report = []
    for table, csv_path in manifest.items():
        if table in done:
            report.append((table, "skipped", 0))
            continue
        report.append(_attempt(replace_load, spark, csv_path, table, tables_base, table_prefix))
        if report[-1][1] == "loaded":
            entry = [(table, report[-1][2], dt.datetime.now(dt.timezone.utc))]
            spark.createDataFrame(entry, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def table_row_counts(spark: SparkSession, tables: list[str], table_prefix: str = "") -> DataFrame:
    """table, row_count for each named table."""
    counts = [(t, spark.table(table_prefix + t).count()) for t in tables]
    return spark.createDataFrame(counts, "table string, row_count bigint")
