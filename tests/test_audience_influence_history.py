"""Shared audiences within their stated error, influence against a dense solution, and catalogue versions against a loop."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from reelcraft.operators import history
from reelcraft.operators.catalog import MOVIE_GENRES_SQL
from reelcraft.plans import batch, feeds

EXACT_AUDIENCES = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT DISTINCT CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER), genre, userId
FROM ratings r JOIN g ON r.movieId = g.movieId WHERE timestamp BETWEEN 0 AND 2147483647
"""


def _solution(pairs):
    movies = sorted({m for a, b, _ in pairs for m in (a, b)})
    place = {m: i for i, m in enumerate(movies)}
    w = np.zeros((len(movies), len(movies)))
    for a, b, n in pairs:
        w[place[a], place[b]] = w[place[b], place[a]] = n
    left = np.eye(len(movies)) - 0.85 * w / w.sum(axis=0)
    return dict(zip(movies, np.linalg.solve(left, np.full(len(movies), 0.15 / len(movies))), strict=True))


def test_influence_of_rated_movies(spark, sf01):
    want = _solution([tuple(r) for r in batch.co_rated_movie_pairs(spark, sf01).collect()])
    got = dict(batch.movie_influence(spark, sf01).collect())
    assert set(got) == set(want) and all(abs(got[m] / want[m] - 1) < 1e-4 for m in want)


def _versions(records):
    newest = {}
    for b, line, m, title, genres in records:
        newest[m, b] = max(newest.get((m, b), (-1,)), (line, title, genres), key=lambda r: r[0])
    out = defaultdict(list)
    for (m, b), (_, title, genres) in sorted(newest.items()):
        if out[m] and out[m][-1][:2] == [title, genres]:
            out[m][-1][3] = b
        else:
            out[m].append([title, genres, b, b])
    return {(m, i + 1, *v, i + 1 == len(vs)) for m, vs in out.items() for i, v in enumerate(vs)}


RECORDS = "batch long, line_no long, movieId int, title string, genres string"


def test_versions_equal_a_loop_and_repeats_change_nothing(spark):
    rows = [(1, 2, 7, "A", None), (1, 3, 7, "B", None), (2, 2, 7, "B", ""), (3, 2, 7, "B", ""), (4, 2, 7, "B", None), (4, 3, 8, None, None),
            (5, 2, 8, None, None), (5, 3, 7, "b", None)]
    records = spark.createDataFrame(rows, RECORDS)
    kept = history.apply_deliveries(records, tempfile.mkdtemp() + "/h")
    assert {tuple(r) for r in kept.collect()} == _versions(rows)
    for batch_no in (5, 2):
        again = history.apply_delivery(kept, records.where(f"batch = {batch_no}"))
        assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))


def test_no_side_of_a_delivery_is_copied_to_all_tasks(spark):
    records = spark.createDataFrame([(1, 2, 7, "A", None)], RECORDS)
    again = history.apply_delivery(history.apply_delivery(history.empty_history(spark), records), records)
    again.collect()  # Spark decides on copies when it has seen how large the sides are
    assert "BroadcastHashJoin" not in again._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_history_of_the_feed(spark, tables, request):
    folder = request.getfixturevalue(tables)
    valid = [(r.batch, r.line_no, r.movieId, r.title, r.genres) for r in feeds.parse_catalog_feed(spark, folder).where("error IS NULL").collect()]
    got = feeds.catalog_history(spark, folder)
    assert got.columns == ["movieId", "version", "title", "genres", "first_batch", "last_batch", "is_current"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _versions(valid)))
