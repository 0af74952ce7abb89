"""Tests for all-user neighbours, recommendations and latent factors against a brute-force pairwise reference."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64
from quintet.operators.factorization import fit_factor_model
from quintet.sources.store import VersionedTable
from tests.compare import assert_rows_equal

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEIGHBOURS_SCHEMA = "user_id bigint, place int, neighbour_id bigint, mse double"


def compute_user_mse(user: int, ratings: pd.DataFrame) -> pd.Series:
    """Return the user's mean squared error against every other user with a rated movie in common."""
    user_ratings = ratings[ratings.user_id == user].set_index("movie_id").rating
    other_ratings = ratings[
        ratings.movie_id.isin(user_ratings.index) & (ratings.user_id != user)
    ]
    dense = (
        other_ratings.pivot(index="user_id", columns="movie_id", values="rating")
        .reindex(columns=user_ratings.index)
        .fillna(0)
    )
    return ((dense - user_ratings) ** 2).mean(axis=1)


def check_neighbour_recall(
    neighbours: pd.DataFrame, ratings: pd.DataFrame, users, k: int = 10
) -> float:
    """Check each user's neighbour count, ranking and MSE; return the fraction within the true k-th smallest MSE."""
    hits = []
    for user in users:
        errors = compute_user_mse(user, ratings)
        rows = neighbours[neighbours.user_id == user].sort_values(
            ["mse", "neighbour_id"]
        )
        assert list(rows.place) == list(range(1, min(k, len(errors)) + 1))
        assert rows.neighbour_id.is_unique
        assert list(rows.mse) == pytest.approx(list(errors[rows.neighbour_id]))
        hits += list(rows.mse <= errors.nsmallest(k).max() + 1e-12)
    return np.mean(hits)


def expected_suggestions(
    neighbours: pd.DataFrame, ratings: pd.DataFrame, k: int = 10
) -> list[tuple]:
    ratings_by_user = defaultdict(dict)
    for user, movie, rating in zip(ratings.user_id, ratings.movie_id, ratings.rating):
        ratings_by_user[user][movie] = rating
    expected = []
    for user, neighbour_ids in neighbours.groupby("user_id").neighbour_id:
        candidates = defaultdict(list)
        for neighbour in neighbour_ids:
            for movie in (
                ratings_by_user[neighbour].keys() - ratings_by_user[user].keys()
            ):
                candidates[movie].append(ratings_by_user[neighbour][movie])
        scored = [
            (movie, sum(s) / len(s), len(s), 2 / (len(s) / sum(s) + 1 / len(s)))
            for movie, s in candidates.items()
        ]
        top_k = sorted(scored, key=lambda row: (-round(row[3], 9), row[0]))[:k]
        expected += [(user, rank, *row) for rank, row in enumerate(top_k, 1)]
    return expected


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Skewed ratings where movie 0 and user 0 are hot keys and user -1 has no movies in common with anyone."""
    rng = np.random.default_rng(3)
    pairs = {
        (user, movie)
        for user in range(1, 300)
        for movie in [0, *rng.zipf(1.3, rng.integers(0, 12)) % 150]
    }
    pairs |= {(0, movie) for movie in range(150)} | {(-1, 999)}
    return pd.DataFrame(
        [
            (int(user), int(movie), rng.integers(1, 11) / 2)
            for user, movie in sorted(pairs)
        ],
        columns=["user_id", "movie_id", "rating"],
    )


def make_heavy_user_ratings() -> np.ndarray:
    """Build a rating matrix where 40 users agree on 1,000 movies and differ only on less popular ones."""
    ratings = np.full((40, 1100), 4.0)
    ratings[::2, 1050:1099] = ratings[1::2, 1000:1050] = 0
    return ratings


def make_divergent_ratings() -> np.ndarray:
    """Build a rating matrix so polarized that a co-rated movie often lowers two users' similarity."""
    rng = np.random.default_rng(0)
    return (rng.random((300, 40)) < 0.5) * rng.choice([0.5, 1, 1.5, 5], (300, 40))


def test_factors_capture_preferences_beyond_biases_when_movies_are_sharded(table):
    rows = [
        (2**40 + user, movie, 4.5 if user % 2 == movie % 2 else 1.5)
        for user in range(120)
        for movie in range(30)
    ]
    ratings = table(rows, RATINGS_SCHEMA)
    is_holdout = pmod(xxhash64("user_id", "movie_id"), lit(5)) == 0
    model = fit_factor_model(
        ratings.where(~is_holdout), penalty=0.02, ratings_per_slot=40
    )
    predictions = model.predict(ratings.where(is_holdout)).toPandas()
    assert (predictions.rating - predictions.predicted).abs().mean() < 0.2
    assert model.film_factors.count() == 30
    assert_rows_equal(
        model.predict(table([(-1, -1, 1.0)], RATINGS_SCHEMA)).select("predicted"),
        [(model.mean,)],
    )
