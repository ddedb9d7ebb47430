"""Vectors for users and movies that a saved factor model does not know yet.

A new vector is the non-negative least-squares answer to its ratings with the
other side's vectors held fixed, which is one step of the model's own training.
The sums that define it are built by one aggregation, so a new movie with very
many ratings is reduced before the shuffle; only those few sums reach Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.vectors import vector_size
from reelcraft.session import ship_package


def nonnegative_solutions(gram: np.ndarray, target: np.ndarray, tolerance: float = 1e-10,
                          max_sweeps: int = 20_000) -> np.ndarray:
    """For each row, the x >= 0 that minimises ``x.gram.x / 2 - target.x``, by coordinate descent.

    Every ``gram`` must be positive definite."""
    x = np.zeros_like(target)
    for _ in range(max_sweeps):
        before = x.copy()
        for j in range(x.shape[1]):
            slope = np.einsum("ij,ij->i", gram[:, j], x) - target[:, j]
            x[:, j] = np.maximum(0, x[:, j] - slope / gram[:, j, j])
        if (np.abs(x - before).max(axis=1) <= tolerance * x.max(axis=1)).all():
            break
    return x


def fold_in(ratings: DataFrame, known: DataFrame, fixed: DataFrame, key: str, other: str,
            reg_param: float = 0.1) -> DataFrame:
    """``id, features`` of every ``key`` without a vector in ``known`` that has a rating of a row of ``fixed``.

    ``known`` and ``fixed`` are the saved vectors (``id, features``) of the two sides."""
    rank = vector_size(fixed)
    if not rank:
        return known.where("false").select(F.col("id").cast("int"), "features")
    new = (ratings.select(F.col(key).cast("int"), F.col(other).cast("int"), F.col("rating").cast("double")).na.drop()
           .join(known.select(F.col("id").cast("int").alias(key)), key, "left_anti")
           .join(fixed.select(F.col("id").cast("int").alias(other), "features"), other))
    y = [F.col("features")[j].cast("double") for j in range(rank)]
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = new.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(y[i] * y[j]) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col("rating") * v) for v in y]).alias("target"))
    rows, columns = np.array(upper).T

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            gram = np.zeros((len(batch), rank, rank))
            gram[:, rows, columns] = gram[:, columns, rows] = np.stack(batch["products"])
            gram[:, range(rank), range(rank)] += reg_param * batch["n"].to_numpy()[:, None]
            found = nonnegative_solutions(gram, np.stack(batch["target"]))
            yield pd.DataFrame({"id": batch["id"], "features": list(found.astype(np.float32))})

    ship_package(ratings.sparkSession)
    return sums.mapInPandas(solve, "id int, features array<float>")


def extend_factors(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   reg_param: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Both factor tables with vectors added for new ids; saved vectors stay as they are.

    Vectors added here never help to find each other."""
    saved = lambda t: t.select(F.col("id").cast("int"), "features")
    users = fold_in(ratings, user_factors, item_factors, "userId", "movieId", reg_param)
    items = fold_in(ratings, item_factors, user_factors, "movieId", "userId", reg_param)
    return saved(user_factors).union(users), saved(item_factors).union(items)
