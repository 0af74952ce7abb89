"""Tune the survival model's feature count and ridge penalty by cross-validation, and apply the tuned model."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, get, isnotnull, isnull, lit, when

from quintet.functions.numbers import quantize_score, double_array, binarize
from quintet.operators.encoding import Encoding
from quintet.operators.linear import (
    Moments,
    chi_square_p_value,
    compute_fold_aucs,
    linear_score,
    compute_moments,
    moments_by_group,
)
from quintet.operators.ranking import top_k
from quintet.plans.passengers.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Preparation,
    load_passengers,
    fold_from_id,
    is_holdout,
    split_and_scale_prepared,
)
from quintet.sources.csv_files import csv_export_table
from quintet.sources.store import VersionedTable
from quintet.sources.tables import create_inline_table
from quintet.workspace import materialize, ensure_parallelism

SWEEP_FOLDS, GRID_FOLDS = 3, 5
FOLD_RATIO_COL_TEMPLATE = "ratio_without_{}_of_{}"
# Candidate ridge penalties for the grid search.
ALPHAS = (0.0, 1e-20, 1e-15, 1e-10, 1e-8, 1e-4, 1e-3, 1e-2, 1.0, 5.0, 10.0, 20.0)
SIGNIFICANCE_LEVEL = 0.05
# AUCs, scores and weights are compared at this many decimals so that floating-point error cannot break a tie.
ROUND_DECIMALS = 6

# Takes a training set's moments and its feature indices ranked best to worst, and returns one model per row.
Solver = Callable[[Moments, list[int]], np.ndarray]


def rank_feature_indices(scores: np.ndarray, names: Sequence[str]) -> list[int]:
    """Return feature indices by descending chi-square score, with NaN scores last and ties broken by name."""
    scores = np.nan_to_num(scores.round(ROUND_DECIMALS), nan=-np.inf)
    return sorted(range(len(names)), key=lambda i: (-scores[i], names[i]))


class RidgeTuner:
    """Ridge hyperparameter tuner that preprocesses passengers once for both cross-validations and the final fit.

    To prevent target leakage, each fold has its own ticket ratio and feature ranking, computed without that fold's
    labels. The per-fold ratios are stored as extra features. A single pass computes the moments for each combination
    of 3-fold and 5-fold assignments, and these are summed to get the moments of any training set.
    """

    def __init__(self, passengers: DataFrame | Sequence[str]):
        folds = [
            (fold, n_folds)
            for n_folds in (SWEEP_FOLDS, GRID_FOLDS)
            for fold in range(n_folds)
        ]
        fold_filters = {
            FOLD_RATIO_COL_TEMPLATE.format(fold, n_folds): fold_from_id(n_folds) != fold
            for fold, n_folds in folds
        }
        ratio_filters = {
            "ticket_ratio": lit(True),
            "ratio_without_holdout": ~is_holdout(),
            **fold_filters,
        }
        passengers = load_passengers(passengers)
        self.preparation = Preparation.fit(passengers, ratio_filters)
        self.prepared = materialize(
            self.preparation.apply(passengers, "passenger_id", "survived")
        )
        self._encoding = Encoding.fit(
            self.prepared, [*NUMERIC_FEATURES, *fold_filters], CATEGORICAL_FEATURES
        )
        self._positions = {
            name: position for position, name in enumerate(self._encoding.names)
        }
        self.names = [name for name in self._positions if name not in fold_filters]
        self._rows = self._encoding.encode(
            ensure_parallelism(self.prepared),
            "passenger_id",
            col("survived").alias("label"),
        )
        self._labelled = self._rows.filter(isnotnull("label"))
        n_groups = SWEEP_FOLDS * GRID_FOLDS
        self._cells = moments_by_group(
            self._labelled, len(self._positions), fold_from_id(n_groups), n_groups
        )

    def sweep(self) -> DataFrame:
        """Return the cross-validated ``mean_auc`` of the top ``k`` features for every k. Ties go to the largest k."""
        aucs = self._cross_validate(
            SWEEP_FOLDS, lambda moments, ranking: moments.nested_ridges(1.0, ranking)
        )
        ranked = top_k(
            aucs,
            len(self.names),
            [quantize_score("test_auc", ROUND_DECIMALS).desc(), desc("model_no")],
        )
        return ranked.select(
            (col("model_no") + 1).alias("k"),
            col("test_auc").alias("mean_auc"),
            (col("place") == 1).alias("is_best"),
        )

    def best_count(self) -> int:
        """Return the feature count with the highest cross-validated AUC."""
        return self.sweep().filter("is_best").first().k

    def grid(
        self, k: int, alphas: Sequence[float] = ALPHAS, with_training: bool = True
    ) -> DataFrame:
        """Return each penalty's mean train and test AUC and its rank (``place``). Ties go to the smallest penalty."""
        aucs = self._cross_validate(
            GRID_FOLDS,
            lambda moments, ranking: moments.ridge(alphas, ranking[:k]),
            with_training,
        )
        aucs = aucs.select(
            (col("model_no") + 1).alias("alpha_no"),
            get(double_array(alphas), "model_no").alias("alpha"),
            "train_auc",
            "test_auc",
        )
        return top_k(
            aucs,
            len(alphas),
            [quantize_score("test_auc", ROUND_DECIMALS).desc(), "alpha"],
        )

    def best_settings(self) -> tuple[int, float]:
        """Return the best feature count and the best penalty for that count."""
        k = self.best_count()
        return (
            k,
            self.grid(k, with_training=False).filter(col("place") == 1).first().alpha,
        )

    def refit(self, k: int, alpha: float) -> np.ndarray:
        """Fit on all labelled rows with the given hyperparameters and return the intercept and weights."""
        return self._fit(
            self._cells,
            "ticket_ratio",
            lambda moments, ranking: moments.ridge([alpha], ranking[:k]),
        )[0]

    def named_weights(self, model: np.ndarray) -> list[tuple[str, float]]:
        """Return a refitted model's intercept and weights as ``(name, value)`` pairs."""
        return [
            ("(intercept)", model[0]),
            *((name, model[1 + self._positions[name]]) for name in self.names),
        ]

    def score_unlabelled(self, model: np.ndarray) -> DataFrame:
        """Return the ``score`` of every unlabelled passenger."""
        score = linear_score(model, self._encoding)
        return self._rows.filter(isnull("label")).select(
            "passenger_id", score.alias("score")
        )

    def _fit(
        self, group_moments: list[Moments], ratio_col: str, solver: Solver
    ) -> np.ndarray:
        moments = reduce(add, group_moments)
        positions = [
            self._positions[ratio_col if name == "ticket_ratio" else name]
            for name in self.names
        ]
        return solver(
            moments,
            [
                positions[i]
                for i in rank_feature_indices(
                    moments.chi_square()[positions], self.names
                )
            ],
        )

    def _cross_validate(
        self, n_folds: int, solver: Solver, with_training: bool = False
    ) -> DataFrame:
        models = []
        for fold in range(n_folds):
            train_moments = [
                moments
                for group, moments in enumerate(self._cells)
                if group % n_folds != fold
            ]
            models.append(
                self._fit(
                    train_moments, FOLD_RATIO_COL_TEMPLATE.format(fold, n_folds), solver
                )
            )
        model_ids = self._rows.sparkSession.range(len(models[0])).select(
            col("id").cast("int").alias("model_no")
        )
        return (
            compute_fold_aucs(
                self._labelled, fold_from_id(n_folds), models, with_training
            )
            .unionByName(model_ids, allowMissingColumns=True)
            .groupBy("model_no")
            .agg(
                avg(when(~col("is_test"), col("auc"))).alias("train_auc"),
                avg(when(col("is_test"), col("auc"))).alias("test_auc"),
            )
        )


def tune_penalty(
    passengers: DataFrame, out_dir: str, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Cross-validate the penalties at the best feature count, refit the best model and write its ``coefficients``."""
    tuner = RidgeTuner(passengers)
    k = tuner.best_count()
    cv_results = materialize(tuner.grid(k, alphas))
    alpha = cv_results.filter(col("place") == 1).first().alpha
    weights = [(k, alpha, *pair) for pair in tuner.named_weights(tuner.refit(k, alpha))]
    coefficients = create_inline_table(
        cv_results.sparkSession,
        weights,
        "k int, alpha double, feature string, weight double",
    )
    VersionedTable(cv_results.sparkSession, f"{out_dir}/coefficients").replace(
        coefficients
    )
    return cv_results


def predict_survival(passengers: DataFrame | Sequence[str], out_dir: str) -> DataFrame:
    """Predict survival for unlabelled passengers, write the ``predictions`` CSV table and return it as read back.

    Cross-validation chooses the number of features and the penalty; the model is then refitted on all labelled rows.
    """
    tuner = RidgeTuner(passengers)
    scores = tuner.score_unlabelled(tuner.refit(*tuner.best_settings()))
    predictions = scores.select(
        col("passenger_id").alias("PassengerId"),
        binarize(col("score"), inclusive=True).alias("Survived"),
    )
    exported = csv_export_table(scores.sparkSession, f"{out_dir}/predictions").replace(
        predictions
    )
    return exported.toDF("passenger_id", "predicted")


def explain_model(passengers: DataFrame) -> DataFrame:
    """Rank the tuned model's significant features by absolute weight, fitting on scaled features for comparability."""
    tuner = RidgeTuner(passengers)
    k, alpha = tuner.best_settings()
    split = split_and_scale_prepared(
        tuner.prepared.withColumn("ticket_ratio", col("ratio_without_holdout"))
    )
    moments = compute_moments(split.training, len(split.names))
    top_indices = rank_feature_indices(moments.chi_square(), split.names)[:k]
    weights = moments.ridge([alpha], top_indices)[0, 1:]
    p_values = [chi_square_p_value(score) for score in moments.chi_square()]
    feature_stats = list(zip(split.names, weights, p_values))
    significant = [
        feature_stats[i] for i in top_indices if p_values[i] <= SIGNIFICANCE_LEVEL
    ]
    report = create_inline_table(
        passengers.sparkSession,
        significant,
        "feature string, weight double, p_value double",
    )
    effect = when(col("weight") < 0, "negative").otherwise("positive")
    return top_k(
        report.withColumn("effect", effect),
        k,
        [quantize_score(F.abs("weight"), ROUND_DECIMALS).desc(), "feature"],
    )
