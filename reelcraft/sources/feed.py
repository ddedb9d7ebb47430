"""Catalogue delivery feeds: raw CSV lines to typed movie records.

Each delivery (``batch``) is a CSV document split into lines.  A record may
span lines when a quoted field holds a line break, so lines are first grouped
into records, then records are split into fields.

Grouping is a running count: a line starts a new record exactly when the
number of double quotes in the earlier lines of its batch is even (a doubled
quote adds two and keeps the parity).  The running counts are two-level
prefix sums over chunks of a batch (see ``feed_records``), so a batch of any
size is spread over many tasks; a group-by then joins each record's lines.

Splitting a record into fields is a small Arrow-batched helper: commas
outside quoted sections separate fields, a double quote opens or closes a
quoted section, inside which two quotes stand for one; an unquoted empty
field is NULL and a quoted empty one an empty string.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcraft.session import materialize, ship_package
from reelcraft.sources.tables import switch_table


def split_csv_record(text: str) -> list[str | None]:
    """Fields of one CSV record in the dataset's dialect."""
    fields: list[str | None] = []
    cur: list[str] = []
    quoted = False
    in_quotes = False
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cur.append(c)
        elif c == '"':
            in_quotes = True
            quoted = True
        elif c == ",":
            fields.append("".join(cur) if (cur or quoted) else None)
            cur, quoted = [], False
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur) if (cur or quoted) else None)
    return fields


@F.pandas_udf(T.ArrayType(T.StringType()))
def csv_fields(records: pd.Series) -> pd.Series:
    return records.map(split_csv_record)


FEED_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

# Lines per chunk of a batch in the two-level running counts.
DEFAULT_CHUNK_LINES = 100_000


def feed_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``batch, line_no, text, is_header``: one row per CSV record of each batch.

    The running quote count is a two-level prefix sum, so no batch is ever
    numbered inside a single task: lines are cut into chunks of
    ``chunk_lines`` by line number, each chunk's quote total is summed, the
    chunk totals (a few rows per batch) are accumulated per batch, and each
    chunk then finishes its own running count from that offset.  The first
    line of each record is carried across chunks the same way.
    """
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    base = lines.select("batch", "line_no", "line", quotes.alias("q"),
                        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"))
    by_chunk = Window.partitionBy("batch").orderBy("chunk")
    earlier_chunks = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (base.groupBy("batch", "chunk")
              .agg(F.sum("q").alias("chunk_quotes"), F.min("line_no").alias("chunk_first"))
              .select("batch", "chunk",
                      F.coalesce(F.sum("chunk_quotes").over(earlier_chunks), F.lit(0)).alias("quotes_before"),
                      F.min("chunk_first").over(Window.partitionBy("batch")).alias("first_line")))
    in_chunk = Window.partitionBy("batch", "chunk").orderBy("line_no")
    before = F.col("quotes_before") + F.coalesce(
        F.sum("q").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = base.join(chunks, ["batch", "chunk"]).select(
        "batch", "chunk", "line_no", "line", "first_line",
        F.when(before % 2 == 0, F.col("line_no")).alias("start"))
    carried = (marked.groupBy("batch", "chunk").agg(F.max("start").alias("last_start"))
               .select("batch", "chunk", F.max("last_start").over(earlier_chunks).alias("carry")))
    grouped = marked.join(carried, ["batch", "chunk"]).withColumn(
        "record", F.greatest(F.max("start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
                             F.col("carry")))
    records = grouped.groupBy("batch", "record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        F.min("first_line").alias("first_line"))
    return records.select(
        "batch", F.col("record").alias("line_no"),
        F.concat_ws("\n", F.transform("parts", lambda p: p["line"])).alias("text"),
        (F.col("record") == F.col("first_line")).alias("is_header"))


def parse_catalog_feed(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every non-header record with its typed fields and an error reason or NULL.

    ``error`` is 'field_count' unless there are exactly three fields, else
    'bad_id' unless the first field, trimmed of spaces, is an integer that
    fits INT (leading zeros allowed).
    """
    ship_package(lines.sparkSession)
    records = feed_records(lines, chunk_lines).filter(~F.col("is_header"))
    fields = records.select("batch", "line_no", csv_fields("text").alias("f"))
    first = F.regexp_replace(F.col("f")[0], r"^ +| +$", "")
    id_value = F.when(first.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(regexp_replace(f[0], '^ +| +$', '') AS INT)"))
    error = (F.when(F.size("f") != 3, F.lit("field_count"))
             .when(id_value.isNull(), F.lit("bad_id")))
    return fields.select(
        "batch", "line_no",
        F.when(error.isNull(), id_value).alias("movieId"),
        F.try_element_at("f", F.lit(2)).alias("title"),
        F.try_element_at("f", F.lit(3)).alias("genres"),
        error.alias("error"))


def write_feed(parsed: DataFrame, folder: str) -> tuple[str, str]:
    """Valid records as typed rows and invalid ones with their reason, in one
    pass partitioned by outcome; returns the paths of the valid table and of
    the quarantine (``<folder>/outcome=valid``, ``<folder>/outcome=quarantine``)."""
    outcome = F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    parsed.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return f"{folder}/outcome=valid", f"{folder}/outcome=quarantine"


def read_feed(spark, folder: str) -> DataFrame:
    """Both tables written by ``write_feed`` as one DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(folder).drop("outcome")


def newest_feed_records(valid: DataFrame) -> DataFrame:
    """Each fed movie's newest record: largest batch, then largest line_no."""
    newest = valid.groupBy("movieId").agg(
        F.max(F.struct("batch", "line_no", "title", "genres")).alias("r"))
    return newest.select(F.col("movieId").cast("long").alias("movieId"), "r.title", "r.genres")


def merge_movies(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """Movies with every fed id replaced by (or added as) its newest record.

    The newest records are stored first, so that the feed is parsed once."""
    newest = materialize(newest_feed_records(valid))
    kept = movies.join(newest.select("movieId"), "movieId", "left_anti")
    return kept.select("movieId", "title", "genres").unionByName(newest)


def upsert_movies_from_feed(table: str, location: str, lines: DataFrame) -> DataFrame:
    """Merge the feed into the registered movies table, whose data lie at or beside ``location``.

    A merge that fails leaves the table as it was (see ``switch_table``).  Running
    it again with the same feed changes nothing.
    """
    spark = lines.sparkSession
    parsed = parse_catalog_feed(lines)
    switch_table(merge_movies(spark.table(table), parsed.filter(F.col("error").isNull())), table, location)
    return spark.table(table)
