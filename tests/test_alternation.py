"""Tests for the ALS variant that scales to many users by not shuffling user factors."""

import numpy as np
from pyspark.sql.functions import avg, expr, lit, pmod, xxhash64

from quintet.operators import alternation, factorization


def test_als_iterations_match_dense_least_squares(table, monkeypatch):
    def solve_factors(ratings: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        observed = [(fixed_factors[row != 0], row[row != 0]) for row in ratings]
        return np.array(
            [
                np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(3), y @ x)
                for x, y in observed
            ]
        )

    monkeypatch.setattr(alternation, "RATINGS_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    ratings = rng.normal(size=(40, 12)) * (rng.random((40, 12)) < 0.7)
    rows = [
        (int(user), int(item), ratings[user, item])
        for user, item in np.argwhere(ratings)
    ]
    actual = alternation.fit_als(
        table(rows, "user int, item int, rating double"), 12, 3, 3, 0.1, 2, seed=1
    )
    item_factors = np.random.default_rng(1).normal(0, 3**-0.5, (12, 3))
    for _ in range(2):
        item_factors = solve_factors(ratings.T, solve_factors(ratings, item_factors))
    for factors, expected in zip(
        actual, (item_factors, solve_factors(ratings, item_factors))
    ):
        np.testing.assert_allclose(
            [row.features for row in sorted(factors.collect())], expected, atol=1e-4
        )


def test_popular_movies_are_fitted_from_aggregates_without_mllib_als(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.delattr(factorization, "ALS")
    pairs = spark.range(18_000).selectExpr(
        "id div 30 AS user_id", "id % 30 AS movie_id"
    )
    ratings = pairs.withColumn(
        "rating", expr("if(user_id % 2 = movie_id % 2, 4.5D, 1.5D)")
    )
    is_holdout = pmod(xxhash64("user_id", "movie_id"), lit(5)) == 0
    model = factorization.fit_factor_model(
        ratings.filter(~is_holdout), penalty=0.02, ratings_per_slot=200
    )
    assert (
        model.predict(ratings.filter(is_holdout))
        .agg(avg(expr("abs(rating - predicted)")))
        .first()[0]
        < 0.2
    )
