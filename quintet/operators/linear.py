"""Linear models fitted from Gram matrices.

The Gram matrix (sums of column cross-products) is a sufficient statistic for least squares and chi-square scores. Spark
computes its non-zero entries in one pass, optionally per fold. Any feature subset, penalty or union of folds can then
be solved from those entries, so a search over thousands of models scans the data twice: once to fit and once to score.

Rows use the sparse format produced by ``Encoding``: the ``numbers`` array holds the leading numeric features, and
``levels`` holds the active one-hot index of each categorical column, or ``MISSING_LEVEL_INDEX``. The cost per row does
not grow with the number of encoded features. Each solve takes one dense factorisation over the features it uses.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, try_divide, zeroifnull

from quintet.functions.numbers import double_array
from quintet.operators.encoding import MISSING_LEVEL_INDEX, Encoding
from quintet.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerances below which a variance or an eigenvalue is treated as floating-point noise.
CONSTANT_BELOW, COLLINEAR_BELOW = 1e-12, 1e-10
SMALLEST_P_VALUE = 1e-12
SCORE_DECIMALS = 9
SCORES_AT_ONCE = 1 << 22
ROWS_PER_RANGE = 1_000_000
SAMPLED_PER_RANGE = 100
RUN = "run int, range int, label boolean, scores array<double>, counts array<int>"
WINS = "run int, range int, positives bigint, negatives bigint, wins double"


def chi_square_p_value(score: float) -> float:
    """Return the upper-tail chi-square p-value for one degree of freedom, or 0 if it is negligible."""
    p_value = math.erfc(math.sqrt(score / 2))
    return 0.0 if p_value < SMALLEST_P_VALUE else p_value


@dataclass(frozen=True)
class Moments:
    """Sparse Gram matrix of the columns ``(1, features..., label)`` over a set of rows.

    ``cells`` holds flat indices of upper-triangle entries. ``products`` that share an index are summed.
    """

    width: int
    cells: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.width,
            np.append(self.cells, other.cells),
            np.append(self.products, other.products),
        )

    def matrix(self, features: Sequence[int] | None = None) -> np.ndarray:
        """Return the dense Gram matrix of the intercept, ``features`` in the given order (default: all) and label."""
        selected = [
            0,
            *(
                feature + 1
                for feature in (range(self.width) if features is None else features)
            ),
            self.width + 1,
        ]
        index_map = np.full(self.width + 2, len(selected))
        dim = len(selected) + 1
        index_map[selected] = range(len(selected))
        rows, columns = (
            index_map[index] for index in np.divmod(self.cells, self.width + 2)
        )
        triangle = np.bincount(rows * dim + columns, self.products, dim * dim).reshape(
            dim, dim
        )[:-1, :-1]
        return triangle + triangle.T - np.diag(np.diag(triangle))

    def chi_square(self) -> np.ndarray:
        """Return each feature's chi-square score against a 0/1 label, treating values as counts; NaN if undefined."""
        dim = self.width + 2
        rows, columns = np.divmod(self.cells, dim)
        totals = np.bincount(columns, self.products * (rows == 0), dim)
        positive_totals = np.bincount(rows, self.products * (columns == dim - 1), dim)
        with np.errstate(divide="ignore", invalid="ignore"):
            positive_rate = totals[-1] / totals[0]
            variance = totals * positive_rate * (1 - positive_rate)
            return np.where(
                variance != 0,
                (positive_totals - positive_rate * totals) ** 2 / variance,
                np.nan,
            )[1:-1]

    def ridge(
        self, alphas: Sequence[float], features: Sequence[int] | None = None
    ) -> np.ndarray:
        """Fit a ridge regression for each L2 penalty in ``alphas`` and return its intercept and weights.

        Features that are constant or not in ``features`` get weight 0. If the solution is not unique, the minimum-norm
        one is returned. A single eigendecomposition is reused for all penalties.
        """
        active, means, xtx, xty = self._centred(
            range(self.width) if features is None else features
        )
        norms = np.sqrt(np.diag(xtx))
        n_collinear = (
            np.linalg.eigvalsh(xtx / np.outer(norms, norms)) < COLLINEAR_BELOW
        ).sum()
        eigvals, eigvecs = (part[..., n_collinear:] for part in np.linalg.eigh(xtx))
        return self._models(
            active, means, (xty @ eigvecs / np.add.outer(alphas, eigvals)) @ eigvecs.T
        )

    def nested_ridges(self, alpha: float, order: Sequence[int]) -> np.ndarray:
        """Fit ``ridge`` with one positive penalty on each prefix of the features in ``order``.

        The Cholesky factor of a leading block is the leading block of the full factor, so one factorisation is enough.
        """
        active, means, xtx, xty = self._centred(order)
        cholesky_inv = np.tril(
            np.linalg.inv(np.linalg.cholesky(xtx + alpha * np.eye(len(active))))
        )
        weights = np.cumsum(
            np.vstack(
                [np.zeros(len(active)), (cholesky_inv @ xty)[:, None] * cholesky_inv]
            ),
            axis=0,
        )
        return self._models(active, means, weights[np.cumsum(np.isin(order, active))])

    def mean_squared_error(self, model: np.ndarray) -> float:
        """Return the mean squared error of ``model`` (an intercept followed by weights) on these rows."""
        residual_coefs, (rows, columns) = np.append(model, -1), np.divmod(
            self.cells, self.width + 2
        )
        squared_error = (
            residual_coefs[rows]
            * residual_coefs[columns]
            * np.where(rows == columns, 1, 2)
            @ self.products
        )
        return float(squared_error / max(self.products[self.cells == 0].sum(), 1))

    def _centred(self, features: Sequence[int]) -> tuple[np.ndarray, ...]:
        """Return the non-constant features, their means followed by the label mean, and the centred X'X and X'y."""
        gram = self.matrix(features)
        means = gram[0, 1:] / max(gram[0, 0], 1)
        centred = gram[1:, 1:] - np.outer(gram[0, 1:], means)
        non_constant = np.flatnonzero(
            np.diag(centred)[:-1] > CONSTANT_BELOW * np.diag(gram)[1:-1]
        )
        active = np.array(features, int)[non_constant]
        return (
            active,
            means[[*non_constant, -1]],
            centred[np.ix_(non_constant, non_constant)],
            centred[non_constant, -1],
        )

    def _models(
        self, active: np.ndarray, means: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        models = np.zeros((len(weights), 1 + self.width))
        models[:, 0], models[:, 1 + active] = means[-1] - weights @ means[:-1], weights
        return models


def moments_by_group(
    rows: DataFrame,
    width: int,
    group: Column,
    n_groups: int,
    logistic_model: np.ndarray | None = None,
) -> list[Moments]:
    """Compute the moments of each zero-indexed group from rows with ``width`` features and a ``label``.

    Each task computes partial cross-products, and Spark sums the non-zero entries. If ``logistic_model`` is given, rows
    are weighted so that the moments hold the Hessian of its log loss, with the negative gradient in the last column.
    """
    totals_df = (
        _select_with_group(rows, group)
        .mapInArrow(
            partial(_partition_cross_products, width + 2, logistic_model),
            "group bigint, cell bigint, product double",
        )
        .groupBy("group", "cell")
        .agg(F.sum("product"))
    )
    groups, cells, products = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    return [
        Moments(width, cells[groups == group_id], products[groups == group_id])
        for group_id in range(n_groups)
    ]


def compute_moments(
    rows: DataFrame, width: int, logistic_model: np.ndarray | None = None
) -> Moments:
    """Compute the moments over all rows."""
    return moments_by_group(rows, width, lit(0), 1, logistic_model)[0]


def fit_logistic(
    rows: DataFrame, width: int, alpha: float = 1.0, most_passes: int = 50
) -> np.ndarray:
    """Return the intercept and weights that minimise the total log loss plus ``alpha / 2`` times the squared weights.

    Newton's method converges in about seven passes, whereas gradient methods need hundreds on rare one-hot features.
    With a single class the loss has no minimum, so iteration stops once the gradient is near zero.
    """
    model = np.zeros(width + 1)
    penalty = np.append(0, np.full(width, alpha))
    for _ in range(most_passes):
        gram = compute_moments(rows, width, model).matrix()
        neg_gradient = gram[:-1, -1] - penalty * model
        if np.abs(neg_gradient).max() < 1e-6:
            return model
        step = np.linalg.solve(gram[:-1, :-1] + np.diag(penalty), neg_gradient)
        model = model + step
        if np.abs(step).max() < 1e-3:
            return model
    raise RuntimeError(
        f"The logistic regression did not converge in {most_passes} passes."
    )


def linear_score(model: np.ndarray, encoding: Encoding) -> Column:
    """Build a native Spark expression for the intercept plus the weighted sum of an encoded row's features."""
    intercept, *weights = model.tolist()
    numeric_terms = [
        col("numbers")[i] * weight
        for i, weight in enumerate(weights[: len(encoding.numeric)])
        if weight
    ]
    categorical_terms = [
        zeroifnull(get(double_array(weights), col("levels")[i]))
        for i in range(len(encoding.levels))
    ]
    return sum(numeric_terms + categorical_terms, lit(intercept))


def compute_fold_aucs(
    rows: DataFrame,
    fold: Column,
    models: Sequence[np.ndarray],
    with_training: bool = False,
) -> DataFrame:
    """Compute the exact ROC AUC of each ``models[fold][model_no]`` on its held-out fold, flagged by ``is_test``.

    ``with_training`` also returns each model's AUC on the remaining folds combined.

    Emitting one row per score would multiply the row count by the number of models, so tasks emit sorted score arrays,
    bucketed into ranges of bounded size. Concordant pairs are counted within each range and then across ranges.
    """
    n_models = len(models[0])
    rows = _select_with_group(rows, fold)
    coef_matrices = [np.ascontiguousarray(fold_models.T) for fold_models in models]
    scores_df = rows.mapInArrow(
        partial(
            _score_partition,
            coef_matrices,
            _sample_range_boundaries(rows, coef_matrices),
            with_training,
        ),
        RUN,
    )
    preceding_window = (
        Window.partitionBy("run")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    auc_df = (
        scores_df.groupBy("run", "range")
        .applyInArrow(_count_concordant_pairs, WINS)
        .withColumn(
            "wins",
            col("wins")
            + col("positives")
            * zeroifnull(F.sum("negatives").over(preceding_window) * 1.0),
        )
        .groupBy("run")
        .agg(
            try_divide(
                F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc")
        )
    )
    return auc_df.select(
        (col("run") % n_models).alias("model_no"),
        (floor(col("run") / n_models) % 2 == 1).alias("is_test"),
        floor(col("run") / (2 * n_models)).alias("fold"),
        "auc",
    )


def _select_with_group(rows: DataFrame, group: Column) -> DataFrame:
    return rows.select(
        "numbers",
        "levels",
        col("label").cast("double"),
        group.cast("bigint").alias("group"),
    )


def _unpack_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return numeric features with a leading 1, each level's coefficient index (0 if missing), labels and groups."""
    numeric, levels = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("numbers", "levels")
    )
    level_indices = np.where(levels == MISSING_LEVEL_INDEX, 0, levels + 1).astype(
        np.int64
    )
    return [
        np.insert(numeric, 0, 1, axis=1),
        level_indices,
        batch["label"].to_numpy(),
        batch["group"].to_numpy(),
    ]


def _compute_scores(
    numeric: np.ndarray, level_indices: np.ndarray, models: np.ndarray
) -> np.ndarray:
    """Return scores of shape ``(n_rows, n_models)``, given one model per column of ``models``."""
    categorical_terms = (
        models[indices] * (indices > 0)[:, None] for indices in level_indices.T
    )
    return reduce(np.add, categorical_terms, numeric @ models[: numeric.shape[1]])


def _partition_cross_products(
    side: int, model: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        (numeric, level_indices, labels, groups), weights = _unpack_batch(
            batch
        ), np.ones(len(batch))
        if model is not None:
            probability = 0.5 + 0.5 * np.tanh(
                _compute_scores(numeric, level_indices, model[:, None])[:, 0] / 2
            )
            weights = np.maximum(probability * (1 - probability), 1e-12)
            labels = (labels - probability) / weights
        for group in np.unique(groups):
            mask = groups == group
            blocks = _cross_product_blocks(
                np.column_stack([numeric[mask], labels[mask]]),
                level_indices[mask],
                weights[mask],
                side,
            )
            cells, products = map(np.concatenate, zip(*blocks))
            yield pa.record_batch(
                {
                    "group": np.full(len(cells), group),
                    "cell": cells,
                    "product": products,
                }
            )


def _cross_product_blocks(
    dense: np.ndarray, level_indices: np.ndarray, weights: np.ndarray, side: int
) -> Iterator[tuple]:
    """Yield flat indices and sums for the dense-dense, level-dense, level diagonal and level-level Gram blocks."""
    columns = np.append(np.arange(dense.shape[1] - 1), side - 1)
    weighted = dense * weights[:, None]
    row_idx, col_idx = np.triu_indices(len(columns))
    yield columns[row_idx] * side + columns[col_idx], (dense.T @ weighted)[
        row_idx, col_idx
    ]
    for indices in level_indices.T:
        levels, level_inverse = np.unique(indices[indices > 0], return_inverse=True)
        for column, values in zip(
            [*columns, levels], [*weighted[indices > 0].T, weights[indices > 0]]
        ):
            yield np.minimum(levels, column) * side + np.maximum(
                levels, column
            ), np.bincount(level_inverse, values)
    for left, right in combinations(level_indices.T, 2):
        both_present = (left > 0) & (right > 0)
        cells, cell_inverse = np.unique(
            left[both_present] * side + right[both_present], return_inverse=True
        )
        yield cells, np.bincount(cell_inverse, weights[both_present])


def _sample_range_boundaries(
    rows: DataFrame, models: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Sample boundaries of evenly sized score ranges per fold and model. They affect partitioning, not the result."""
    n_rows = rows.count()
    n_ranges = n_rows // ROWS_PER_RANGE + 1
    sample = (
        rows.sample(min(1.0, SAMPLED_PER_RANGE * n_ranges / n_rows), seed=0).toArrow()
        if n_ranges > 1
        else ()
    )
    if not len(sample):
        return [np.empty((fold_models.shape[1], 0)) for fold_models in models]
    numeric, level_indices, *_ = _unpack_batch(sample.combine_chunks().to_batches()[0])
    ranks = np.arange(1, n_ranges) * len(sample) // n_ranges
    return [
        np.sort(_compute_scores(numeric, level_indices, fold_models), axis=0)[ranks].T
        for fold_models in models
    ]


def _score_partition(
    models: Sequence[np.ndarray],
    cuts: Sequence[np.ndarray],
    with_training: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each model's evaluation rows. ``run`` encodes the (fold, is_test, model) combination."""
    n_models = models[0].shape[1]
    batch_size = SCORES_AT_ONCE // n_models + 1
    for batch in (
        input_batch.slice(start, batch_size)
        for input_batch in batches
        for start in range(0, len(input_batch), batch_size)
    ):
        numeric, level_indices, labels, folds = _unpack_batch(batch)
        for fold, fold_models in enumerate(models):
            for is_test in (False, True) if with_training else (True,):
                for label in (False, True):
                    if (
                        mask := ((folds == fold) == is_test) & ((labels == 1) == label)
                    ).any():
                        scores = _compute_scores(
                            numeric[mask], level_indices[mask], fold_models
                        ).round(SCORE_DECIMALS)
                        yield _bucket_scores_by_range(
                            scores, cuts[fold], (2 * fold + is_test) * n_models, label
                        )


def _bucket_scores_by_range(
    scores: np.ndarray, cuts: np.ndarray, first_run: int, label: bool
) -> pa.RecordBatch:
    """Return one row per model and range, holding the distinct scores and their counts."""
    rows = []
    for run, (model_scores, boundaries) in enumerate(zip(scores.T, cuts), first_run):
        values, counts = np.unique(model_scores, return_counts=True)
        offsets = enumerate(
            pairwise([0, *np.searchsorted(values, boundaries), len(values)])
        )
        rows += [
            (run, range_id, label, values[a:b], counts[a:b].astype(np.int32))
            for range_id, (a, b) in offsets
            if a < b
        ]
    arrow_types = (
        pa.int32(),
        pa.int32(),
        pa.bool_(),
        pa.list_(pa.float64()),
        pa.list_(pa.int32()),
    )
    return pa.record_batch(
        list(map(pa.array, zip(*rows), arrow_types)),
        ["run", "range", "label", "scores", "counts"],
    )


def _count_concordant_pairs(parts: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in one range of one run. Ties count as half a pair."""
    scores, counts = (parts[name].combine_chunks() for name in ("scores", "counts"))
    is_positive = parts["label"].to_numpy().repeat(counts.value_lengths().to_numpy())
    rank = np.unique(scores.flatten().to_numpy(), return_inverse=True)[1]
    counts = counts.flatten().to_numpy()
    positives = np.bincount(rank, counts * is_positive)
    negatives = np.bincount(rank, counts * ~is_positive)
    concordant = positives @ (negatives.cumsum() - negatives / 2)
    totals = {
        "positives": [int(positives.sum())],
        "negatives": [int(negatives.sum())],
        "wins": [concordant],
    }
    return pa.table({"run": parts["run"][:1], "range": parts["range"][:1], **totals})
