"""Vectors for new ids against an exhaustive solver, taste segments, and tuning."""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pytest
from reelcraft.operators.fold_in import extend_factors, nonnegative_solutions
from reelcraft.operators.segments import user_taste_segments


def exhaustive(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The best non-negative answer among those of every set of free coordinates."""
    best, least = np.zeros(len(target)), 0.0
    for free in map(list, chain.from_iterable(combinations(range(len(target)), n) for n in range(1, len(target) + 1))):
        x = np.zeros(len(target))
        x[free] = np.linalg.solve(gram[np.ix_(free, free)], target[free])
        cost = x @ gram @ x / 2 - target @ x
        if (x >= 0).all() and cost < least:
            best, least = x, cost
    return best


def test_solver_equals_exhaustive_search():
    chance = np.random.default_rng(3)
    y = chance.random((40, 7, 4))
    gram = np.einsum("nij,nik->njk", y, y) + 0.7 * np.eye(4)
    target = np.einsum("nij,ni->nj", y, chance.normal(1, 3, (40, 7)))
    found = nonnegative_solutions(gram, target)
    np.testing.assert_allclose(found, [exhaustive(g, t) for g, t in zip(gram, target, strict=True)], atol=1e-7)


def test_new_ids_get_vectors_and_saved_ones_stay(spark):
    users = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.25, 2.0])], "id long, features array<float>")
    items = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.5, 1.5])], "id long, features array<float>")
    rows = [(1, 10, 4.0), (3, 10, 4.0), (3, 11, 5.0), (3, 11, 5.0), (3, 12, 1.0), (4, 12, 3.0), (2, 12, 2.0), (None, 10, 1.0),
            (5, 10, None)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    new_users, new_items = (dict(t.collect()) for t in extend_factors(ratings, users, items))
    assert set(new_users) == {1, 2, 3} and set(new_items) == {10, 11, 12}  # user 4 rated only a new movie
    assert new_users[1] == [1.0, 0.5] and new_items[11] == [0.5, 1.5]
    y, r = np.array([[1, 0], [0.5, 1.5], [0.5, 1.5]]), np.array([4, 5, 5])
    np.testing.assert_allclose(new_users[3], exhaustive(y.T @ y + 0.3 * np.eye(2), y.T @ r), rtol=1e-5)


def test_segments_find_separate_groups(spark):
    chance = np.random.default_rng(1)
    rows = [(g * 100 + i, [float(x) for x in 5 * g + chance.random(2) / 10]) for g in range(4) for i in range(30)]
    got = user_taste_segments(spark.createDataFrame(rows, "id int, features array<float>"), k=4).collect()
    assert len(got) == 120 and max(r.distance for r in got) < 0.15
    assert len({(r.userId // 100, r.segment) for r in got}) == 4 == len({r.segment for r in got})


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [[1.0, 2.0], [3.0, 1.0], [1.0, 2.0]]])
def test_few_distinct_vectors_are_segments_of_their_own(spark, vectors):
    got = user_taste_segments(spark.createDataFrame(list(enumerate(vectors)), "id int, features array<float>")).collect()
    assert len({r.segment for r in got}) == len({tuple(v) for v in vectors})
    assert all(r.distance < 1e-6 for r in got)
