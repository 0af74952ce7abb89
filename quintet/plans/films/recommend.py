"""Film recommendations from lists of rated titles, using user-based collaborative filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, min_by, when

from quintet.operators.collaborative import (
    MSE,
    Similarity,
    best_films,
    current_ratings,
    film_statistics,
    nearest_users,
)
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.substring import contains_join
from quintet.plans.films.inputs import as_movies, as_ratings

FILM_COLUMNS = [
    "movie_id",
    "place",
    "rating",
    "users_seen",
    "f_score",
    "title",
    "genres",
]


def match_titles(taste_lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Resolve each taste list's title substrings to films.

    A substring matches every film whose lower-cased title contains it. A film takes the rating of the list's first
    matching entry, and is excluded from the list if that rating is 0.
    """
    titles = movies.select("movie_id", "title", lower("title").alias("lowered"))
    return (
        contains_join(titles, "lowered", taste_lists, "needle")
        .groupBy("list_id", "movie_id", "title")
        .agg(
            F.min("entry_no").alias("entry_no"),
            min_by("rating", "entry_no").alias("rating"),
        )
        .filter(col("rating") != 0)
        .select("list_id", "movie_id", "entry_no", "rating", "title")
    )


def build_taste_profiles(taste_lists: DataFrame, movies: DataFrame) -> Lookup:
    """Build a lookup of each list's films and ratings for joining with the ratings log."""
    return Lookup.of(
        match_titles(taste_lists, movies).select(
            "list_id", "movie_id", col("rating").alias("profile_rating")
        )
    )


def find_nearest_neighbours(
    taste_lists: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    similarity: Similarity = MSE,
    n_neighbours: int = 10,
) -> DataFrame:
    """Find each list's nearest users by ``similarity``, which may define a custom scorer and sort direction."""
    return nearest_users(
        build_taste_profiles(taste_lists, movies), ratings, [similarity], n_neighbours
    ).select(
        "list_id", "user_id", "place", "shared_films", *similarity.details, "score"
    )


def recommend_for_profiles(
    profiles: Lookup,
    movies: DataFrame,
    ratings: DataFrame,
    measures: Sequence[Similarity] = (MSE,),
    n_neighbours: int = 10,
    n_films: int = 10,
) -> DataFrame:
    """Recommend unseen films per profile and measure, ranked by rating count and mean among the nearest users.

    Regardless of the number of profiles and measures, the log's film ids are counted once and its rows are scanned
    twice: for the profiles' films and for the neighbours. Only the rows that pass those filters are shuffled. A
    recommended film missing from ``movies`` is dropped, leaving a gap in ``place``.
    """
    group_keys = ["list_id", "measure"]
    nearest = nearest_users(profiles, ratings, measures, n_neighbours).select(
        *group_keys, "user_id"
    )
    neighbours = Lookup.of(
        nearest, most_rows=profiles.n_rows * len(measures) * n_neighbours
    )
    neighbour_ratings = current_ratings(
        join_lookup(ratings, neighbours, "user_id", "left_semi")
    )
    candidates = join_lookup(neighbour_ratings, neighbours, "user_id")
    unseen = join_lookup(candidates, profiles, ["list_id", "movie_id"], "left_anti")
    top_films = best_films(film_statistics(unseen, group_keys), group_keys, n_films)
    return top_films.join(movies, "movie_id").select(*group_keys, *FILM_COLUMNS)


def recommend(
    movies: DataFrame | str,
    ratings: DataFrame | str,
    title_ratings: Sequence[tuple[str, float]],
    n_neighbours: int = 10,
    n_films: int = 10,
    similarity: Similarity = MSE,
) -> DataFrame:
    """Recommend films, best first, for a list of ``(title substring, rating)`` pairs, matched as in ``match_titles``."""
    movies = as_movies(movies)
    matches = (
        when(lower("title").contains(substring), float(rating))
        for substring, rating in title_ratings
    )
    first_match = coalesce(*matches, lit(0.0))
    rated = movies.select(
        lit(0).alias("list_id"), "movie_id", first_match.alias("profile_rating")
    )
    profile = Lookup.of(rated.filter(col("profile_rating") != 0))
    films = recommend_for_profiles(
        profile, movies, as_ratings(ratings), [similarity], n_neighbours, n_films
    )
    return films.select(*FILM_COLUMNS).orderBy("place").limit(n_films)
