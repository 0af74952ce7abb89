"""Film jobs over the ``movies``, ``ratings`` and ``taste_lists`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from quintet.operators.factorization import fit_factor_model
from quintet.operators.profiling import approx_profile_table
from quintet.operators.ranking import top_k
from quintet.plans.films.genres import top_genres_by_rating_count, rank_genres
from quintet.plans.films.recommend import (
    find_nearest_neighbours,
    match_titles,
    recommend,
    recommend_for_profiles,
    build_taste_profiles,
)
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder, ensure_parallelism

# Title substrings of one user's favourite films, each treated as a five-star rating.
FAVOURITE_TITLES = (
    "velmora",
    "quorrin",
    "drovask",
    "tarnwyck",
    "oskelle",
    "pellumbra",
    "7319",
    "zintari",
    "hallimor",
    "ulvenna",
    "captain orrek (2009)",
)


def _load_recommender_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name) for name in ("taste_lists", "movies", "ratings")
    ]


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen films for ``FAVOURITE_TITLES``, based on the ten users with the most similar ratings."""
    title_ratings = [(substring, 5.0) for substring in FAVOURITE_TITLES]
    return recommend(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings"), title_ratings
    )


def title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each taste list's title substrings to films and ratings."""
    return match_titles(
        load(spark, data_dir, "taste_lists"), load(spark, data_dir, "movies")
    )


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-genre statistics with ranks by film count, rating count and mean rating."""
    return rank_genres(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )


def most_rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated genres, with counts formatted in millions for chart labels."""
    return top_genres_by_rating_count(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings log cheaply, using approximate distinct counts and quartiles."""
    return approx_profile_table(ensure_parallelism(load(spark, data_dir, "ratings")))


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the ratings log, in a deterministic order independent of storage layout."""
    ratings = load(spark, data_dir, "ratings")
    sort_keys = ["user_id", "movie_id", "rated_at", asc_nulls_last("rating")]
    return top_k(ratings, 5, sort_keys).select("place", *ratings.columns)
