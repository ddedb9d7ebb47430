"""Values over time on small made-up histories, against plain loops."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from reelcraft.operators import timeline

RATINGS = "userId long, movieId long, rating double, timestamp long"
DAY = 86400


def _history(users: int, rows: int, seed: int):
    """One user holds half of all rows; times cluster around midnight."""
    chance = random.Random(seed)
    when = lambda: chance.randrange(6) * DAY + chance.choice([0, 1, 1799, 1800, 1801, 3600, DAY - 1800, DAY - 1])
    return [(0 if chance.random() < 0.5 else chance.randrange(users), chance.randrange(9), chance.choice([1.0, 3.5, 5.0]), when())
            for _ in range(rows)]


def test_sessions_equal_a_plain_loop(spark):
    rows = _history(20, 600, 1) + [(77, 1, 2.0, 1000), (77, 2, 2.0, 2800), (77, 3, 2.0, 4601), (77, None, None, 4601)]
    by_user = defaultdict(set)
    for r in rows:
        by_user[r[0]].add(r)
    want = set()
    for user, own in by_user.items():
        run = []
        for r in [*sorted(own, key=lambda r: r[3]), None]:
            if run and (r is None or r[3] - run[-1][3] > 1800):
                want.add((user, run[0][3], run[-1][3], len(run), len({x[1] for x in run} - {None})))
                run = []
            run.append(r)
    got = [tuple(r) for r in timeline.rating_sessions(spark.createDataFrame(rows, RATINGS)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert (77, 1000, 2800, 2, 2) in want and (77, 4601, 4601, 2, 1) in want


def test_prior_rating_equals_a_search(spark):
    ratings = _history(20, 400, 2)
    tags = [(u, m, f"tag {i % 3}", t) for i, (u, m, _, t) in enumerate(_history(25, 300, 3))] * 2 + [(0, 1, "x", None), (99, 1, None, 5)]
    want = []
    for user, movie, tag, at in tags:
        earlier = [(t, m, r) for u, m, r, t in ratings if u == user and at is not None and t <= at]
        t, m, r = max(earlier, default=(None, None, None))
        want.append((user, movie, tag, at, m, r, t))
    got = timeline.tags_with_prior_rating(spark.createDataFrame(tags, "userId long, movieId long, tag string, timestamp long"),
                                          spark.createDataFrame(ratings, RATINGS))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def _final_plan(rows) -> str:
    """The plan that Spark ended with, having seen how many rows each part has."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_short_histories_are_dealt_once(spark):
    plan = _final_plan(timeline.rating_sessions(spark.createDataFrame(_history(20, 100, 1), RATINGS)))
    assert "hashpartitioning(userId" in plan and "started_at" not in "".join(re.findall(r"hashpartitioning\(.*", plan))


def test_sittings_in_histories_cut_into_days(spark, monkeypatch):
    ratings = spark.createDataFrame(_history(20, 600, 1), RATINGS)
    whole = sorted(map(tuple, timeline.rating_sessions(ratings).collect()))
    monkeypatch.setattr(timeline, "LONG_HISTORY", 100)
    assert sorted(map(tuple, timeline.rating_sessions(ratings).collect())) == whole


def test_only_ratings_by_taggers_are_dealt(spark):
    ratings = spark.range(2000).selectExpr("id AS userId", "id AS movieId", "3.0D AS rating", "id AS timestamp")
    tags = spark.createDataFrame([(5, 1, "x", 9)], "userId long, movieId long, tag string, timestamp long")
    got = timeline.tags_with_prior_rating(tags, ratings)
    assert [tuple(r) for r in got.collect()] == [(5, 1, "x", 9, 5, 3.0, 5)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("RepartitionByExpression"):]


def test_planted_shifts_are_found(spark):
    chance = random.Random(5)
    rows = [(u, 1, 2.0 if t < 300 else 4.5, t * 5000) for u, t in enumerate(range(600))]         # a lasting shift
    rows += [(u, 2, chance.choice([2.0, 3.0, 4.0]), u * 5000) for u in range(600)]               # no shift
    rows += [(u, 3, 3.0, u * 5000) for u in range(50)] + [(u, 4, u % 2 + 1.0, 7) for u in range(9)]  # constant; one moment
    got = {r.movieId: r for r in timeline.rating_shift_points(spark.createDataFrame(rows, RATINGS)).collect()}
    assert set(got) == {1, 2}
    assert got[1].is_shift and got[1].shift_at == 300 * 5000 and (got[1].n_before, got[1].n_after) == (300, 300)
    assert not got[2].is_shift


@pytest.mark.parametrize("longest", [1, 40, 10**6])
def test_long_histories_are_cut_into_days_without_a_trace(spark, monkeypatch, longest):
    monkeypatch.setattr(timeline, "LONG_HISTORY", longest)
    test_sessions_equal_a_plain_loop(spark)
    test_prior_rating_equals_a_search(spark)
    test_planted_shifts_are_found(spark)


@pytest.mark.parametrize("job", ["sessions", "prior ratings", "shifts"])
def test_rows_are_not_dealt_again_by_their_time(spark, job):
    ratings = spark.createDataFrame(_history(20, 400, 4), RATINGS)
    tags = ratings.selectExpr("userId", "movieId", "'x' AS tag", "timestamp")
    result = {"sessions": lambda: timeline.rating_sessions(ratings), "shifts": lambda: timeline.rating_shift_points(ratings),
              "prior ratings": lambda: timeline.tags_with_prior_rating(tags, ratings)}[job]()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "timestamp" in line]
