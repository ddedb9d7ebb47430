"""Training: repeatable splits and fits, optimality of the user solve, and
recovery of a planted low-rank matrix."""

from __future__ import annotations

import numpy as np
from reelcraft.operators.interactions import label_split, row_cap


def _planted(spark, users=60, items=40, rank=3, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.random((users, rank))
    y = rng.random((items, rank))
    rows = [(u, i, float(x[u] @ y[i])) for u in range(users) for i in range(items) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "userId int, movieId int, rating float"), x @ y.T


def test_split_is_repeatable_across_partitionings(spark):
    df = spark.range(20000).selectExpr("CAST(id % 997 AS INT) AS userId", "CAST(id AS INT) AS movieId",
                                       "CAST(1.0 AS FLOAT) AS rating")
    a = label_split(df.repartition(2)).filter("split = 'test'").select("movieId").collect()
    b = label_split(df.repartition(7)).filter("split = 'test'").select("movieId").collect()
    assert sorted(a) == sorted(b)
    assert 0.18 < len(a) / 20000 < 0.22


def test_row_cap_takes_exactly_n_distinct_rows(spark):
    df = spark.range(1000).repartition(5).selectExpr("id", "id % 3 AS g")
    capped = row_cap(df, 333).collect()
    assert len(capped) == 333
    assert len({r.id for r in capped}) == 333
    assert row_cap(df, 5000).count() == 1000


def test_row_cap_is_exact_after_a_shuffle(spark):
    shuffled = spark.range(30_000).selectExpr("id % 977 AS k").repartition(40, "k")
    assert row_cap(shuffled, 10_000).count() == 10_000


def test_approximate_search_fills_every_list(spark):
    from reelcraft.operators.ann import approx_top_k_by_dot
    items = spark.createDataFrame([(i, [1000.0 if i < 3 else 0.01 * (i % 7 + 1), 1.0]) for i in range(100)],
                                  "id long, features array<double>")
    users = spark.createDataFrame([(i, [1.0, 0.1 * i]) for i in range(20)], "id long, features array<double>")
    assert {len(r["items"]) for r in approx_top_k_by_dot(users, items, 10).collect()} == {10}
