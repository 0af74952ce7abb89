"""Biased matrix factorization of ratings: global mean + movie bias + user bias + dot product of latent factors."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quintet.operators.alternation import fit_als
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.ranking import with_running_totals

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
OFFSET_DAMPING = 3.0
RATINGS_PER_BLOCK = 5_000_000


@dataclass(frozen=True)
class EntityIndex:
    """The bias (``offset``) and slot range of each user or movie.

    Slots are the dense 32-bit ids that ALS requires. ALS processes all ratings for an id in one task, so an entity with
    very many ratings is salted across several slots, whose factors are averaged into one vector afterwards. Each entity
    hashes its ratings differently, which keeps all slots connected so that they learn in the same latent space.
    """

    key: str
    other_key: str
    members: Lookup

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Add ``<key>_offset`` and ``<key>_slot``, which are null for ids not seen in training."""
        slot = (
            col("first_slot") + pmod(xxhash64(self.key, self.other_key), "n_slots")
        ).cast("int")
        return join_lookup(ratings, self.members, self.key, "left").select(
            *ratings.columns,
            col("offset").alias(f"{self.key}_offset"),
            slot.alias(f"{self.key}_slot"),
        )

    def merged(self, slot_factors: DataFrame) -> DataFrame:
        """Average the slot factors into one ``factors`` row per user or movie."""
        slots = sequence("first_slot", col("first_slot") + col("n_slots") - 1).cast(
            "array<int>"
        )
        joined = self.members.rows.select(self.key, explode(slots).alias("id")).join(
            slot_factors, "id"
        )
        mean = vector_to_array(Summarizer.mean(array_to_vector(col("features"))))
        return joined.groupBy(self.key).agg(mean.alias("factors"))


@dataclass(frozen=True)
class FactorModel:
    """A fitted matrix factorization model. The factors are None if the training data was empty."""

    mean: float
    films: EntityIndex
    users: EntityIndex
    film_factors: DataFrame | None
    user_factors: DataFrame | None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``(user_id, movie_id)`` rows. Missing biases and factors contribute 0."""
        df = self.users.attach(self.films.attach(pairs))
        estimate = (
            self.mean + zeroifnull("movie_id_offset") + zeroifnull("user_id_offset")
        )
        if self.film_factors is not None:
            df = join_lookup(
                df, self.film_factors.toDF("movie_id", "traits"), "movie_id", "left"
            )
            df = join_lookup(
                df, self.user_factors.toDF("user_id", "tastes"), "user_id", "left"
            )
            products = zip_with(
                "traits",
                "tastes",
                lambda item_factor, user_factor: item_factor * user_factor,
            )
            estimate += zeroifnull(
                aggregate(products, lit(0.0), lambda total, product: total + product)
            )
        predicted = least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return df.select(*pairs.columns, predicted.alias("predicted"))


def fit_factor_model(
    ratings: DataFrame,
    rank: int = 10,
    penalty: float = 0.15,
    iterations: int = 6,
    ratings_per_slot: int = 20_000,
    seed: int = 42,
) -> FactorModel:
    """Fit damped biases by aggregation, then fit latent factors to the residuals with ALS.

    ``ratings`` has one row per user and movie and is read several times. Each iteration shuffles either the user
    factors or the movies' normal equations. The latter do not grow with the number of users, so they are used when
    movies have many ratings.
    """
    n_ratings, mean = ratings.agg(count("*"), avg("rating")).first()
    mean = (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
    centred = col("rating") - mean
    movies = _fit_entity_index(
        ratings, "movie_id", "user_id", centred, ratings_per_slot
    )
    with_movies = movies.attach(ratings)
    users = _fit_entity_index(
        with_movies,
        "user_id",
        "movie_id",
        centred - col("movie_id_offset"),
        ratings_per_slot,
    )
    if n_ratings == 0:
        return FactorModel(mean, movies, users, None, None)

    residuals = users.attach(with_movies).select(
        col("user_id_slot").alias("user"),
        col("movie_id_slot").alias("item"),
        (centred - col("movie_id_offset") - col("user_id_offset")).alias("rating"),
    )
    n_blocks = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        n_ratings // RATINGS_PER_BLOCK,
    )
    n_items = movies.members.rows.agg(F.sum("n_slots")).first()[0]
    # A movie's normal equations take as much space as rank + 3 factor vectors, once per block.
    if n_ratings > n_items * n_blocks * (rank + 3):
        item_factors, user_factors = fit_als(
            residuals, n_items, n_blocks, rank, penalty, iterations, seed
        )
    else:
        model = (
            ALS(rank=rank, regParam=penalty, maxIter=iterations, seed=seed)
            .setNumBlocks(n_blocks)
            .fit(residuals)
        )
        item_factors = model.itemFactors
        user_factors = model.userFactors
    return FactorModel(
        mean, movies, users, movies.merged(item_factors), users.merged(user_factors)
    )


def _fit_entity_index(
    ratings: DataFrame,
    key: str,
    other_key: str,
    residual: Column,
    ratings_per_slot: int,
) -> EntityIndex:
    entities = ratings.groupBy(key).agg(
        (F.sum(residual) / (count("*") + OFFSET_DAMPING)).alias("offset"),
        ceil(count("*") / ratings_per_slot).alias("n_slots"),
    )
    with_slots = with_running_totals(entities, ["n_slots"], [key]).select(
        *entities.columns, (col("n_slots_running") - col("n_slots")).alias("first_slot")
    )
    return EntityIndex(key, other_key, Lookup.of(with_slots))
