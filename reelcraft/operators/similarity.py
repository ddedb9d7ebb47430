"""Movie-to-movie similarity by cosine of tag-genome relevance profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.operators.genome import genome_vectors
from reelcraft.operators.topk import flatten_top_k, top_k_by_dot
from reelcraft.session import materialize


def similar_movies_by_genome(genome_scores: DataFrame, genome_tags: DataFrame, k: int = 10) -> DataFrame:
    """Each genome movie's k most similar movies (missing cells count as 0).

    Movies with a zero profile take part in no pair.  Ties go to the smaller
    movieId.  The profiles are both the queries and the items of the
    top-k operator, with the movie itself excluded.
    """
    # The profiles are read several times (as queries and as items),
    # so they are built once.
    vectors = materialize(genome_vectors(genome_scores, genome_tags, fill=0.0).select("movieId", "relevance"))
    flat = top_k_by_dot(vectors, vectors, k, query_id="movieId", item_id="movieId",
                        query_vec="relevance", item_vec="relevance", exclude_self=True,
                        normalize=True)
    return flat.select(F.col("qid").alias("movieId"), "rank",
                                        F.col("item").alias("similar_movieId"),
                                        F.col("score").alias("similarity"))


SIMILAR_MOVIES_BY_GENOME_SQL = """
WITH cells AS (SELECT s.movieId, s.tagId, s.relevance FROM genome_scores s
               WHERE s.tagId IN (SELECT tagId FROM genome_tags)),
norms AS (SELECT m.movieId, sqrt(coalesce(sum(c.relevance * c.relevance), 0)) AS norm
          FROM (SELECT DISTINCT movieId FROM genome_scores) m LEFT JOIN cells c ON c.movieId = m.movieId
          GROUP BY m.movieId),
dots AS (SELECT a.movieId AS a, b.movieId AS b, sum(a.relevance * b.relevance) AS d
         FROM cells a JOIN cells b ON a.tagId = b.tagId AND a.movieId <> b.movieId GROUP BY a.movieId, b.movieId),
pairs AS (SELECT na.movieId AS a, nb.movieId AS b, coalesce(d.d, 0) / (na.norm * nb.norm) AS sim
          FROM norms na JOIN norms nb ON na.movieId <> nb.movieId AND na.norm > 0 AND nb.norm > 0
          LEFT JOIN dots d ON d.a = na.movieId AND d.b = nb.movieId)
SELECT a AS movieId, CAST(rank AS INTEGER) AS rank, b AS similar_movieId, sim AS similarity FROM (
  SELECT a, b, sim, row_number() OVER (PARTITION BY a ORDER BY sim DESC, b ASC) AS rank FROM pairs)
WHERE rank <= 10
"""


def approx_similar_movies(genome_scores: DataFrame, genome_tags: DataFrame, k: int = 10,
                          probe_share: float = 0.5) -> DataFrame:
    """Like ``similar_movies_by_genome`` with cluster pruning: each movie is
    compared only with movies of the clusters that can still place in its top k."""
    from reelcraft.operators.ann import approx_top_k_by_dot
    vectors = materialize(genome_vectors(genome_scores, genome_tags, fill=0.0).select("movieId", "relevance"))
    nested = approx_top_k_by_dot(vectors, vectors, k, query_id="movieId", item_id="movieId",
                                 query_vec="relevance", item_vec="relevance", exclude_self=True,
                                 normalize=True, probe_share=probe_share)
    return flatten_top_k(nested).select(F.col("qid").alias("movieId"), "rank",
                                        F.col("item").alias("similar_movieId"),
                                        F.col("score").alias("similarity"))
