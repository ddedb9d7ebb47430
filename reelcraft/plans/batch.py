"""Batch jobs over a folder of tables: cleaning, statistics, catalogue, tags,
genome, scoring and recommendation.

Every job reads whole tables lazily, so Spark prunes columns and pushes
filters into the Parquet scans.  Most jobs return a DataFrame without running
it; those that need a small, bounded figure first (rows per input partition,
the bytes of all query vectors, a row count) compute that eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import (approx, audience, catalog, cube, factors, fold_in, genome, influence, interactions, item_item,
                                 pairs, quality, recommend, segments, similarity, stats, tags, timeline)
from reelcraft.session import materialize, run_folder
from reelcraft.sources.tables import read_table, table_path

ROW_CAP = 1_500_000


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- model input -----------------------------------------------------------

def prepare_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings as (userId INT, movieId INT, rating FLOAT), every row kept."""
    return interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings labelled 'train' (about 80%) or 'test', repeatably."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    return interactions.label_split(prepared, (0.8, 0.2), ("train", "test"), seed=42)


def row_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 1,500,000 ratings rows, to bound a training run."""
    return interactions.cap_stored_rows(_t(spark, tables_dir, "ratings"), ROW_CAP)


def known_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings whose user and movie both have a saved vector."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    return interactions.known_interactions(prepared, _t(spark, tables_dir, "user_factors"),
                                           _t(spark, tables_dir, "item_factors"))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings with title and genres, unlisted movies kept."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    return interactions.ratings_with_titles(prepared, _t(spark, tables_dir, "movies"))


# --- quality ---------------------------------------------------------------

def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rating per user and movie."""
    return quality.dedupe_ratings(_t(spark, tables_dir, "ratings"))


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the first rule it breaks, or NULL.  Valid rows are
    written to a clean table and the others to a quarantine table; the result
    is both tables read back."""
    flagged = quality.validate_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))
    folder = run_folder(spark, "validated-ratings")
    quality.write_validated(flagged, folder)
    return quality.read_validated(spark, folder, flagged.schema)


def training_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid rating per pair, typed for training."""
    validated = quality.validate_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))
    return quality.training_interactions(validated)


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose rating changed, with first and last version."""
    return quality.rating_changes(_t(spark, tables_dir, "ratings"))


def dataset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the dataset's rules, one row per rule."""
    t = {n: _t(spark, tables_dir, n) for n in
         ("ratings", "movies", "tags", "links", "genome_scores", "genome_tags")}
    return quality.dataset_audit(t["ratings"], t["movies"], t["tags"], t["links"],
                                 t["genome_scores"], t["genome_tags"])


# --- statistics ------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct users, mean, minimum and maximum rating per movie."""
    return stats.movie_rating_stats(_t(spark, tables_dir, "ratings"))


def user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct movies, mean rating and first and last time per user."""
    return stats.user_activity_stats(_t(spark, tables_dir, "ratings"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ratings at each rating value, NULL and off-scale values included."""
    return stats.rating_histogram(_t(spark, tables_dir, "ratings"))


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, active users and mean rating per UTC calendar month."""
    return stats.monthly_rating_volume(_t(spark, tables_dir, "ratings"))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, rated movies and mean rating per genre."""
    return stats.genre_rating_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-rated movies among those with at least 50 ratings."""
    return stats.top_rated_movies(stats.movie_rating_stats(_t(spark, tables_dir, "ratings")))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, the 10 best-rated movies with at least 20 ratings."""
    return stats.top_movies_per_genre(stats.movie_rating_stats(_t(spark, tables_dir, "ratings")),
                                      _t(spark, tables_dir, "movies"))


def genre_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, ratings and mean rating per genre and release year."""
    return stats.genre_year_trends(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings and mean rating per genre, from their latest ratings."""
    latest = quality.dedupe_ratings(_t(spark, tables_dir, "ratings"))
    return stats.user_genre_preferences(latest, _t(spark, tables_dir, "movies"))


def co_rated_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie pairs rated by at least 20 common users, with that count."""
    return pairs.co_rated_movie_pairs(_t(spark, tables_dir, "ratings"), min_users=20)


# --- approximate statistics ------------------------------------------------

def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog sketches)."""
    return approx.approx_distinct_raters(_t(spark, tables_dir, "ratings"))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count with approximate median and 90th percentile per movie."""
    return approx.approx_rating_quantiles(_t(spark, tables_dir, "ratings"))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies holding at least 1% of all ratings, with their counts."""
    return approx.approx_heavy_hitter_movies(_t(spark, tables_dir, "ratings"))


# --- catalogue -------------------------------------------------------------

def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with the UTC instant of their epoch-second time."""
    from reelcraft.functions.time import event_time as to_instant
    r = _t(spark, tables_dir, "ratings")
    return r.select("userId", "movieId", "rating", "timestamp", to_instant("timestamp").alias("event_time"))


def title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with the release year at the end of their title."""
    return catalog.with_title_year(_t(spark, tables_dir, "movies"))


def external_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating-site, IMDb and TMDB page addresses of every links row."""
    return catalog.external_urls(_t(spark, tables_dir, "links"))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie and genre element, as written."""
    return catalog.explode_genres(_t(spark, tables_dir, "movies"))


def movie_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per movie: title, year, genre list and external addresses."""
    return catalog.movie_dimension(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "links"))


# --- tags and genome -------------------------------------------------------

def normalized_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tags, one row per user, movie and cleaned tag, with the first time."""
    return tags.normalized_tags(_t(spark, tables_dir, "tags"))


def tag_counts_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per movie and cleaned tag."""
    return tags.tag_counts_per_movie(tags.normalized_tags(_t(spark, tables_dir, "tags")))


def popular_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 cleaned tags applied by the most users."""
    return tags.popular_tags(tags.normalized_tags(_t(spark, tables_dir, "tags")))


def tag_genome_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who applied a genome tag to a movie, beside the genome relevance."""
    norm = tags.normalized_tags(_t(spark, tables_dir, "tags"))
    return tags.tag_genome_agreement(norm, _t(spark, tables_dir, "genome_scores"),
                                     _t(spark, tables_dir, "genome_tags"))


def genome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genome relevance rows with their tag names."""
    return genome.genome_labels(_t(spark, tables_dir, "genome_scores"), _t(spark, tables_dir, "genome_tags"))


def genome_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One relevance vector per genome movie in tag order, with missing cells counted."""
    return genome.genome_vectors(_t(spark, tables_dir, "genome_scores"), _t(spark, tables_dir, "genome_tags"))


def movie_genome_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genome movie's five most relevant tags."""
    return genome.movie_genome_top_tags(_t(spark, tables_dir, "genome_scores"),
                                        _t(spark, tables_dir, "genome_tags"))


def similar_movies_by_genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genome movie's ten nearest movies by cosine of relevance profiles."""
    return similarity.similar_movies_by_genome(_t(spark, tables_dir, "genome_scores"),
                                               _t(spark, tables_dir, "genome_tags"))


# --- saved factor model ----------------------------------------------------

def model_factors_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's vectors, one value per row."""
    return factors.factors_long(_t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "item_factors"))


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of each rating row whose user and movie have vectors."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    return factors.score_pairs(prepared, _t(spark, tables_dir, "user_factors"),
                               _t(spark, tables_dir, "item_factors"))


def score_pairs_keep_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every rating row, NaN where a vector is missing."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    return factors.score_pairs(prepared, _t(spark, tables_dir, "user_factors"),
                               _t(spark, tables_dir, "item_factors"), keep_cold=True)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R squared of the saved model on the ratings it can score."""
    return factors.regression_metrics(score_pairs(spark, tables_dir))


def recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten best movies as one ranked list."""
    return recommend.recommend_top_k(_t(spark, tables_dir, "user_factors"),
                                     _t(spark, tables_dir, "item_factors"), k=10)


def recommendations_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten recommendations with rank and title."""
    flat = recommend.recommend_flat(_t(spark, tables_dir, "user_factors"),
                                    _t(spark, tables_dir, "item_factors"), k=10, with_rank=True)
    return recommend.recommendations_with_titles(flat, _t(spark, tables_dir, "movies"))


def recommendations_excluding_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten best movies among those the user has not rated."""
    return recommend.recommendations_excluding_seen(
        _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "item_factors"),
        _t(spark, tables_dir, "ratings"), k=10)


def recommendation_item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the serving rows over movies.  The rows are checkpointed once,
    so the per-movie counts and the user total do not rank twice."""
    flat = materialize(recommend.recommend_flat(_t(spark, tables_dir, "user_factors"),
                                                _t(spark, tables_dir, "item_factors"), k=10))
    return recommend.recommendation_item_coverage(flat)


def approx_recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies per user from the saved vectors, with cluster pruning."""
    return recommend.approx_recommend_flat(_t(spark, tables_dir, "user_factors"),
                                           _t(spark, tables_dir, "item_factors"), k=10)


def approx_similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten near neighbours per genome movie, with cluster pruning."""
    return similarity.approx_similar_movies(_t(spark, tables_dir, "genome_scores"),
                                            _t(spark, tables_dir, "genome_tags"), k=10)


# --- steps of the original training and serving scripts --------------------

def rename_factor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings that the saved model can score, with the ids under which it holds their user and movie."""
    known = interactions.known_interactions(interactions.prepare_interactions(_t(spark, tables_dir, "ratings")),
                                            _t(spark, tables_dir, "user_factors"), _t(spark, tables_dir, "item_factors"))
    return known.select("*", F.col("userId").alias("userId_model"), F.col("movieId").alias("movieId_model"))


def join_known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings whose user has a vector."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    users = _t(spark, tables_dir, "user_factors").select(F.col("id").cast("int").alias("userId"))
    return prepared.join(users, "userId", "left_semi").select("userId", "movieId", "rating")


def join_known_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared ratings whose movie has a vector."""
    prepared = interactions.prepare_interactions(_t(spark, tables_dir, "ratings"))
    items = _t(spark, tables_dir, "item_factors").select(F.col("id").cast("int").alias("movieId"))
    return prepared.join(items, "movieId", "left_semi").select("userId", "movieId", "rating")


def explode_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and list element (``userId, rec``), the rank dropped."""
    nested = recommend.recommend_top_k(_t(spark, tables_dir, "user_factors"),
                                       _t(spark, tables_dir, "item_factors"), k=10)
    return nested.select("userId", F.explode("recommendations").alias("rec"))


def project_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploded lists projected to ``userId, movieId_recommended, score``."""
    return explode_recommendations(spark, tables_dir).select(
        "userId", F.col("rec.movieId").alias("movieId_recommended"), F.col("rec.rating").alias("score"))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users and ratings per UTC week."""
    return stats.weekly_active_users(_t(spark, tables_dir, "ratings"))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new users that still rates in every later month."""
    return stats.user_retention_cohorts(_t(spark, tables_dir, "ratings"))


# --- users and movies outside the saved model ------------------------------

def item_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for each user without a saved vector, from co-rated movies."""
    return item_item.item_item_recommendations(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "user_factors"))


def extend_model_with_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add vectors for new users and movies, save both factor tables and return their rows.

    The folder they are saved in can serve as the tables folder of the scoring jobs."""
    extended = fold_in.extend_factors(*[_t(spark, tables_dir, t) for t in ("ratings", "user_factors", "item_factors")])
    folder = run_folder(spark, "extended-model")
    for name, vectors in zip(("user_factors", "item_factors"), extended, strict=True):
        vectors.write.parquet(table_path(folder, name))
    sides = [_t(spark, folder, f"{side}_factors").select(F.lit(side).alias("side"), "id", "features")
             for side in ("user", "item")]
    return sides[0].union(sides[1])


def user_taste_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's users in ten segments of similar taste."""
    return segments.user_taste_segments(_t(spark, tables_dir, "user_factors"))


# --- events in time --------------------------------------------------------

def tags_with_prior_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag with the rating its user had given last at that moment."""
    return timeline.tags_with_prior_rating(_t(spark, tables_dir, "tags"), _t(spark, tables_dir, "ratings"))


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sittings: ratings at most half an hour apart."""
    return timeline.rating_sessions(_t(spark, tables_dir, "ratings"))


def rating_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each movie's ratings moved up or down the most, and whether the move is a lasting shift."""
    checked = quality.validate_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))
    return timeline.rating_shift_points(checked.where("error IS NULL"))


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings by genre, year and month with every subtotal, as one table for dashboards."""
    return cube.rating_cube(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


# --- audiences and influence -----------------------------------------------

def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users each two genres share in each year, from stored monthly summaries."""
    folder = run_folder(spark, "audiences")
    audience.monthly_audiences(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies")).write.parquet(folder)
    return audience.audience_overlap(spark.read.parquet(folder), F.year("month"), "year")


def movie_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each movie is among movies with at least 20 common raters."""
    return influence.movie_influence(co_rated_movie_pairs(spark, tables_dir), run_folder(spark, "influence"))
