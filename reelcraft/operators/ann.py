"""Approximate top-k by dot product with cluster pruning.

Items are grouped by MLlib k-means.  For every cluster we keep the
element-wise maximum of its vectors.  When queries and items are
non-negative - true for non-negative factor models and for relevance
profiles - the dot product of a query with that maximum bounds the score of
every item in the cluster from above.

Each query is scored only against the clusters with the highest bounds, and
among those only where the bound beats its current k-th best score.  Returned
scores are always exact dot products.  The items stay on the executors (see
``operators.topk``); only one vector and one size per cluster are shared, and
the number of clusters grows with the square root of the items.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.operators.topk import CHUNK_ENTRIES, item_rows, query_rows, search_groups
from reelcraft.session import materialize


def cluster_items(items: DataFrame, n_clusters: int, normalize: bool, seed: int = 42) -> DataFrame:
    """``iid, vec, v, cluster`` with k-means clusters of the (normalised) vectors; ``v`` is the vector in MLlib's type."""
    vec = F.col("vec")
    if normalize:
        norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
        items = items.filter(norm > 0).withColumn("vec", F.transform(vec, lambda x: x / norm))
    data = items.withColumn("v", array_to_vector(F.col("vec").cast("array<double>")))
    model = KMeans(k=n_clusters, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=10,
                   initSteps=2).fit(data)
    return model.transform(data).select("iid", "vec", "v", "cluster")


def cluster_visits(vecs: np.ndarray, maxima: np.ndarray, sizes: np.ndarray, share: float, enough: int):
    """Tells for a cluster which queries visit it.

    A query visits ``share`` of the clusters, by falling upper bound of its scores there, and more until they
    hold ``enough`` items.  Only the lowest bound that it visits is kept of each query."""
    lowest = np.empty(len(vecs))
    for rows in np.array_split(np.arange(len(vecs)), len(vecs) * len(sizes) // CHUNK_ENTRIES + 1):
        bounds = vecs[rows] @ maxima.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        visited = (np.arange(len(sizes)) < share * len(sizes)) | (before < enough)
        last = np.take_along_axis(order, visited.sum(axis=1, keepdims=True) - 1, 1)
        lowest[rows] = np.take_along_axis(bounds, last, 1)[:, 0] * (1 - 1e-12)
    return lambda cluster: vecs @ maxima[cluster] >= lowest


def approx_top_k_by_dot(queries: DataFrame, items: DataFrame, k: int, *, query_id: str = "id",
                        item_id: str = "id", query_vec: str = "features", item_vec: str = "features",
                        exclude_self: bool = False, normalize: bool = False, n_clusters: int | None = None,
                        probe_share: float = 0.5, seed: int = 42) -> DataFrame:
    """Cluster-pruned top-k with the nested layout of ``topk.top_k_by_dot``.

    ``probe_share`` is the share of clusters a query may visit; it visits more
    where those hold fewer than 4k items, so every query gets k items if there
    are k.  Vectors must be non-negative for the pruning bound to hold.
    """
    asked, offered = query_rows(queries, query_id, query_vec), item_rows(items, item_id, item_vec)
    n_items = offered.count()
    found = dict(normalize=normalize, exclude_self=exclude_self, nested=True)
    if n_items == 0:
        return search_groups(asked, offered.withColumn("cluster", F.lit(0)), k, **found)
    clustered = materialize(cluster_items(offered, n_clusters or math.ceil(math.sqrt(n_items)), normalize, seed))
    summary = (clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), Summarizer.max(F.col("v")).alias("top"))
               .orderBy("cluster").collect())  # one row per cluster
    n = summary[-1]["cluster"] + 1 if summary else 0
    sizes, maxima = np.zeros(n, dtype=np.int64), np.zeros((n, len(summary[0]["top"]) if summary else 0))
    for row in summary:
        sizes[row["cluster"]], maxima[row["cluster"]] = row["n"], row["top"].toArray()
    # Clusters with long vectors are searched first: after them, most queries can leave out most items of the others.
    first = np.argsort(-np.linalg.norm(maxima, axis=1), kind="stable")
    sizes, maxima = sizes[first], maxima[first]
    place = F.array(*[F.lit(int(i)) for i in np.argsort(first)])
    clustered = clustered.withColumn("cluster", place[F.col("cluster")])
    shared = queries.sparkSession.sparkContext.broadcast((maxima, sizes))
    return search_groups(asked, clustered, k, visits=lambda vecs: cluster_visits(vecs, *shared.value, probe_share, 4 * k + 1), **found)
