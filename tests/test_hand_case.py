"""A factor model small enough to check by hand."""

from __future__ import annotations

import math

import pytest

from reelcraft.operators import interactions

USERS = [(1, [1.0, 0.0]), (2, [0.5, 2.0])]
ITEMS = [(10, [4.0, 0.5]), (20, [2.0, 2.0]), (30, [1.0, 0.25])]
# (user, item, rating); user 3 and item 40 have no vector.
ROWS = [(1, 10, 5.0), (1, 20, 2.0), (2, 10, 1.0), (2, 30, 2.0), (3, 10, 4.0), (1, 40, 3.0)]


@pytest.fixture(scope="module")
def model(spark):
    uf = spark.createDataFrame(USERS, "id int, features array<float>")
    itf = spark.createDataFrame(ITEMS, "id int, features array<float>")
    rows = spark.createDataFrame(ROWS, "userId int, movieId int, rating float")
    return uf, itf, rows


def test_known_interactions(model):
    uf, itf, rows = model
    assert interactions.known_interactions(rows, uf, itf).count() == 4
    assert interactions.known_interactions(rows, uf, itf).columns == ["userId", "movieId", "rating"]
