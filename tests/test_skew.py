"""Results stay exact when one movie and one user each hold a third of the
rows.  The rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelcraft.operators import quality, stats


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(9)
    n = 30_000
    users = np.where(rng.random(n) < 1 / 3, 7, rng.integers(1, 500, n))
    movies = np.where(rng.random(n) < 1 / 3, 1, rng.integers(1, 200, n))
    ratings = rng.integers(1, 11, n) / 2.0
    ts = rng.integers(800_000_000, 1_600_000_000, n)
    pdf = pd.DataFrame({"userId": users, "movieId": movies, "rating": ratings, "timestamp": ts})
    df = spark.createDataFrame(pdf, "userId long, movieId long, rating double, timestamp long").repartition(6)
    return pdf, df


def test_movie_stats_with_a_hot_movie(skewed):
    pdf, df = skewed
    got = {r.movieId: (r.n_ratings, r.n_users) for r in stats.movie_rating_stats(df).collect()}
    want = pdf.groupby("movieId").agg(n=("rating", "size"), u=("userId", "nunique"))
    assert got == {m: (int(r.n), int(r.u)) for m, r in want.iterrows()}


def test_latest_rating_with_a_hot_pair(skewed):
    pdf, df = skewed
    got = {(r.userId, r.movieId): (r.timestamp, r.rating) for r in quality.dedupe_ratings(df).collect()}
    best = pdf.sort_values(["timestamp", "rating"]).groupby(["userId", "movieId"]).tail(1)
    assert got == {(r.userId, r.movieId): (r.timestamp, r.rating) for r in best.itertuples()}


def test_user_stats_with_a_hot_user(skewed):
    pdf, df = skewed
    got = {r.userId: (r.n_ratings, r.n_movies) for r in stats.user_activity_stats(df).collect()}
    want = pdf.groupby("userId").agg(n=("rating", "size"), m=("movieId", "nunique"))
    assert got == {u: (int(r.n), int(r.m)) for u, r in want.iterrows()}
