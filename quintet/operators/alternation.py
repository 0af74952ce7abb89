"""Alternating least squares (ALS) for many users and comparatively few items.

Spark's ALS shuffles each user's factors to the blocks of all that user's items on every iteration. This implementation
broadcasts the item factors instead. Each task solves for its users' factors locally and shuffles only one set of
normal equations per item, regardless of the number of users in its partition. The loss is the same: squared error plus
L2 regularization, with each factor vector's squared norm weighted by ``penalty`` and its number of ratings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from quintet.workspace import materialize_as_table, register_pickle_by_value

register_pickle_by_value(__name__)

FACTORS = "id int, features array<float>"
RATINGS_AT_ONCE = 1 << 18


def fit_als(
    ratings: DataFrame,
    n_items: int,
    n_blocks: int,
    rank: int,
    penalty: float,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the item factors and user factors, each with ``id`` and ``features`` columns.

    ``ratings`` must have the columns ``user``, ``item`` (a zero-based index) and ``rating``.
    """
    spark = ratings.sparkSession
    by_user = ratings.repartition(n_blocks, "user").groupBy("user")
    user_ratings_df = by_user.agg(
        sort_array(collect_list(struct("item", "rating"))).alias("rated")
    )
    array_cols = col("rated.item").alias("items"), col("rated.rating").cast(
        "array<float>"
    ).alias("ratings")
    materialized_df = materialize_as_table(
        user_ratings_df.select("user", *array_cols)
    ).coalesce(n_blocks)
    item_factors = (
        np.random.default_rng(seed)
        .normal(0, rank**-0.5, (n_items, rank))
        .astype(np.float32)
    )
    for _ in range(iterations):
        item_factors_bc = spark.sparkContext.broadcast(item_factors)
        updated_factors = (
            materialized_df.mapInArrow(
                partial(_item_partial_sums, item_factors_bc, penalty),
                "id int, sums array<double>",
            )
            .groupBy(col("id") % n_blocks)
            .applyInArrow(
                lambda partial_sums: _solve_item_factors(partial_sums, rank, penalty),
                FACTORS,
            )
            .toArrow()
        )
        item_factors_bc.destroy()
        item_factors[updated_factors["id"].to_numpy()] = _to_matrix(
            updated_factors["features"]
        )
    item_factors_df = spark.createDataFrame(
        pa.table(_rows(np.arange(n_items), "features", item_factors)), FACTORS
    )
    return item_factors_df, materialized_df.mapInArrow(
        partial(_user_factors, spark.sparkContext.broadcast(item_factors), penalty),
        FACTORS,
    )


def _solve_user_batches(
    item_factors: np.ndarray, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Solve for user factors in chunks of bounded size.

    For each chunk, yield the user IDs, their factors, and each rating's chunk-local user index, item ID and value.
    """
    item_factors_t = np.ascontiguousarray(item_factors.T, np.float64)
    for batch in filter(len, batches):
        rating_counts = batch["items"].value_lengths().to_numpy()
        split_indices = 1 + np.flatnonzero(
            np.diff(rating_counts.cumsum() // RATINGS_AT_ONCE)
        )
        for row_indices in np.split(np.arange(len(batch)), split_indices):
            chunk = batch.slice(row_indices[0], len(row_indices))
            item_ids, values = (
                chunk["items"].flatten().to_numpy().astype(np.intp),
                chunk["ratings"].flatten().to_numpy(),
            )
            user_indices = np.arange(len(row_indices)).repeat(
                rating_counts[row_indices]
            )
            sums = np.array(
                [
                    np.bincount(user_indices, term)
                    for term in _normal_equation_terms(
                        item_factors_t.take(item_ids, axis=1), values
                    )
                ]
            )
            yield chunk["user"].to_numpy(), _solve_normal_equations(
                sums.T, len(item_factors_t), penalty
            ), user_indices, item_ids, values


def _item_partial_sums(
    known: Broadcast, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_items, rank = known.value.shape
    sums = np.zeros(((rank + 1) * (rank + 2) // 2, n_items))
    for _, user_factors, user_indices, item_ids, values in _solve_user_batches(
        known.value, penalty, batches
    ):
        for term_sums, term in zip(
            sums,
            _normal_equation_terms(user_factors.T.take(user_indices, axis=1), values),
        ):
            np.add.at(term_sums, item_ids, term)
    rated_item_ids = np.flatnonzero(sums[0])
    yield _rows(rated_item_ids, "sums", sums.T[rated_item_ids])


def _solve_item_factors(partial_sums: pa.Table, rank: int, penalty: float) -> pa.Table:
    partial_sums = partial_sums.sort_by("id")
    item_ids, group_starts = np.unique(partial_sums["id"].to_numpy(), return_index=True)
    item_factors = _solve_normal_equations(
        np.add.reduceat(_to_matrix(partial_sums["sums"]), group_starts), rank, penalty
    )
    return pa.table(_rows(item_ids, "features", item_factors.astype(np.float32)))


def _user_factors(
    known: Broadcast, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for user_ids, user_factors, *_ in _solve_user_batches(
        known.value, penalty, batches
    ):
        yield _rows(user_ids, "features", user_factors.astype(np.float32))


def _normal_equation_terms(
    fixed_factors: np.ndarray, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the per-rating normal equation terms: count, right-hand side, and upper triangle of the Gram matrix."""
    yield np.ones(len(values))
    yield from fixed_factors * values
    for row, column in zip(*np.triu_indices(len(fixed_factors))):
        yield fixed_factors[row] * fixed_factors[column]


def _solve_normal_equations(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    (rows, columns), packed_indices = np.triu_indices(rank), np.zeros((rank, rank), int)
    packed_indices[rows, columns] = packed_indices[columns, rows] = (
        1 + rank + np.arange(len(rows))
    )
    regularized_gram = sums[:, packed_indices] + penalty * sums[
        :, 0, None, None
    ] * np.eye(rank)
    return np.linalg.solve(regularized_gram, sums[:, 1 : 1 + rank, None])[:, :, 0]


def _rows(ids: np.ndarray, column_name: str, matrix: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.record_batch(
        {
            "id": ids.astype(np.int32),
            column_name: pa.ListArray.from_arrays(offsets, matrix.ravel()),
        }
    )


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
