"""Catalogue feed parsing against a whole-document parser written here."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from reelcraft.sources.feed import merge_movies, parse_catalog_feed, split_csv_record, upsert_movies_from_feed


def _reference(lines_by_batch):
    """Parse each batch as one document, character by character."""
    out = []
    for batch, lines in lines_by_batch.items():
        doc = "\n".join(line for _, line in lines)
        starts, cur, in_q = [], 0, False
        line_of = []
        line_no = lines[0][0]
        for i, ch in enumerate(doc):
            line_of.append(line_no)
            if ch == "\n":
                line_no += 1
        records, start, in_q = [], 0, False
        for i, ch in enumerate(doc):
            if ch == '"':
                in_q = not in_q
            elif ch == "\n" and not in_q:
                records.append((start, doc[start:i]))
                start = i + 1
        records.append((start, doc[start:]))
        for n, (pos, text) in enumerate(records):
            if n == 0:
                continue
            first_line = lines[0][0] + doc[:pos].count("\n")
            f = split_csv_record(text)
            title = f[1] if len(f) > 1 else None
            genres = f[2] if len(f) > 2 else None
            if len(f) != 3:
                out.append((batch, first_line, None, title, genres, "field_count"))
                continue
            s = (f[0] or "").strip(" ")
            ok = s.lstrip("+-").isdigit() and s.lstrip("+-").isascii() and -2**31 <= int(s) < 2**31
            out.append((batch, first_line, int(s) if ok else None, title, genres, None if ok else "bad_id"))
    return sorted(out, key=lambda r: (r[0], r[1]))


# Made-up delivery lines with the awkward cases of real feeds.
LINES = {
    1: ["movieId,title,genres", '1,"Comma, The (1999)",Drama', '2,"Quote ""q"" (2000)",""',
        '3,"Two', 'lines (2001)",Comedy', "", " 0004 ,Spaces (2002),", "x5,Bad id (2003),Drama",
        "6,Too,many,fields", "7,Too few", '8,back\\"slash (2004),War', '9,mid"dle q"uote (2005),Horror'],
    2: ["movie_id,title,genre_list", "10,New (2010),Action", '11,"Unclosed (2011),Drama', "12,Eaten,Too"],
}


@pytest.mark.parametrize("chunk_lines", [100_000, 3, 1])
def test_parse_matches_whole_document_parser(spark, chunk_lines):
    rows = [(b, i + 1, line) for b, ls in LINES.items() for i, line in enumerate(ls)]
    df = spark.createDataFrame(rows, "batch long, line_no long, line string")
    got = sorted(tuple(r) for r in parse_catalog_feed(df, chunk_lines).collect())
    want = _reference({b: [(i + 1, line) for i, line in enumerate(ls)] for b, ls in LINES.items()})
    assert got == want


def test_split_csv_record():
    assert split_csv_record('1,"a ""b"", c",') == ["1", 'a "b", c', None]
    assert split_csv_record('"",x') == ["", "x"]
    assert split_csv_record("") == [None]
    assert split_csv_record('a"b,c"d') == ["ab,cd"]


def test_merge_replaces_and_adds(spark):
    movies = spark.createDataFrame([(1, "Old", "Drama"), (1, "Old", "Drama"), (2, "Keep", None)],
                                   "movieId long, title string, genres string")
    valid = spark.createDataFrame([(1, 2, 1, "Newer", "Comedy"), (1, 5, 1, "Newest", ""), (1, 3, 7, "Added", None)],
                                  "batch long, line_no long, movieId int, title string, genres string")
    got = sorted(tuple(r) for r in merge_movies(movies, valid).collect())
    assert got == [(1, "Newest", ""), (2, "Keep", None), (7, "Added", None)]


@pytest.fixture
def listed(spark, tmp_path):
    """A registered movies table with repeated rows, its location and the feed's lines."""
    table, location = f"movies_{uuid.uuid4().hex[:8]}", str(tmp_path / "movies")
    spark.createDataFrame([(1, "Old", "Drama"), (1, "Old", "Drama"), (30, "Keep", None), (30, "Keep", None)],
                          "movieId long, title string, genres string").write.parquet(location)
    spark.catalog.createTable(table, path=location, source="parquet")
    rows = [(b, i + 1, line) for b, ls in LINES.items() for i, line in enumerate(ls)]
    yield table, location, spark.createDataFrame(rows, "batch long, line_no long, line string")
    spark.sql(f"DROP TABLE {table}")


def test_upsert_is_idempotent(listed):
    first = sorted(tuple(r) for r in upsert_movies_from_feed(*listed).collect())
    second = sorted(tuple(r) for r in upsert_movies_from_feed(*listed).collect())
    assert first == second
    assert first.count((30, "Keep", None)) == 2
    assert (1, "Comma, The (1999)", "Drama") in first
    assert (2, 'Quote "q" (2000)', "") in first
    assert sum(1 for r in first if r[0] == 1) == 1


def test_failed_upsert_leaves_the_table(spark, listed):
    table, location, lines = listed
    before = sorted(map(tuple, spark.table(table).collect()))
    broken = lines.withColumn("line", F.when(F.col("line_no") > 1, F.raise_error(F.lit("lost file"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost file"):
        upsert_movies_from_feed(table, location, broken)
    assert sorted(map(tuple, spark.table(table).collect())) == before
