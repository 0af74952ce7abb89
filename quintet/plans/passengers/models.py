"""Seven survival models, fitted on the same training set and evaluated on the same holdout set.

Each model is a function that takes the scaled split and returns the holdout rows with a ``score``. A higher score means
the passenger is more likely to survive.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, zeroifnull

from quintet.functions.numbers import logistic
from quintet.operators.linear import fit_logistic, linear_score, compute_moments
from quintet.operators.metrics import binary_metrics, roc_points
from quintet.operators.ranking import top_k
from quintet.plans.passengers.features import ScaledSplit
from quintet.sources.store import VersionedTable
from quintet.sources.tables import create_inline_table
from quintet.workspace import run_concurrently, materialize

ModelScorer = Callable[[ScaledSplit], DataFrame]
SEED = 42


def score_least_squares(split: ScaledSplit, alphas: Mapping[str, float]) -> DataFrame:
    """Score the holdout set with one column per named ridge penalty; a penalty of 0 is ordinary least squares."""
    models = compute_moments(split.training, len(split.names)).ridge(
        list(alphas.values())
    )
    return _select_scores(
        split.holdout,
        **{
            name: linear_score(model, split.encoding)
            for name, model in zip(alphas, models)
        },
    )


def fit_lasso(split: ScaledSplit, alpha: float) -> np.ndarray:
    """Return the intercept and weights that minimize half the MSE plus ``alpha`` times the L1 norm of the weights."""
    estimator = LinearRegression(
        regParam=alpha,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=2000,
        tol=1e-12,
    )
    model = estimator.fit(_with_feature_vectors(split).training)
    return np.append(model.intercept, model.coefficients.toArray())


def lasso(split: ScaledSplit, alpha: float = 1.0) -> DataFrame:
    """Score the holdout set with lasso regression."""
    return _select_scores(
        split.holdout, score=linear_score(fit_lasso(split, alpha), split.encoding)
    )


def lasso_path(
    split: ScaledSplit, alphas: Sequence[float] = (1.0, 0.01, 0.001)
) -> DataFrame:
    """Return each feature's ``weight`` at each penalty, showing the order in which features enter the model."""
    spark = split.rows.sparkSession
    moments = compute_moments(split.training, len(split.names))
    rows = []
    for alpha, model in zip(
        alphas,
        run_concurrently(spark, [partial(fit_lasso, split, alpha) for alpha in alphas]),
    ):
        objective = (
            moments.mean_squared_error(model) / 2 + alpha * np.abs(model[1:]).sum()
        )
        rows += [
            (alpha, name, weight, objective)
            for name, weight in zip(["(intercept)", *split.names], model)
        ]
    return create_inline_table(
        spark, rows, "alpha double, feature string, weight double, objective double"
    )


def score_logistic_regression(split: ScaledSplit) -> DataFrame:
    """Predict survival probabilities for the holdout set with L2-regularized logistic regression."""
    model = fit_logistic(split.training, len(split.names))
    return _select_scores(
        split.holdout, score=logistic(linear_score(model, split.encoding))
    )


def random_forest(split: ScaledSplit) -> DataFrame:
    """Score the holdout set with a random forest regressor."""
    estimator = RandomForestRegressor(
        numTrees=20, maxDepth=8, minInstancesPerNode=5, seed=SEED
    )
    return _fit_and_score(estimator, split, col("prediction"))


def boosted_trees(split: ScaledSplit) -> DataFrame:
    """Score the holdout set with gradient-boosted regression trees trained with squared error loss."""
    return _fit_and_score(
        GBTRegressor(maxIter=15, maxDepth=3, stepSize=0.15, seed=SEED),
        split,
        col("prediction"),
    )


def score_linear_svm(split: ScaledSplit) -> DataFrame:
    """Score the holdout set with the signed margin of a linear support vector machine."""
    return _fit_and_score(
        LinearSVC(regParam=1.0, maxIter=15),
        split,
        vector_to_array(col("rawPrediction"))[1],
    )


MODELS: Mapping[str, ModelScorer] = {
    "linear": partial(score_least_squares, alphas={"score": 0.0}),
    "ridge": partial(score_least_squares, alphas={"score": 1.0}),
    "lasso": lasso,
    "logistic": score_logistic_regression,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "svm": score_linear_svm,
}


def compare_models(
    split: ScaledSplit, out_dir: str, models: Mapping[str, ModelScorer] = MODELS
) -> DataFrame:
    """Fit the models concurrently, write their ``roc_points``, and rank them by holdout ROC AUC."""
    spark = split.rows.sparkSession
    score_dfs = run_concurrently(
        spark, [partial(model, split) for model in models.values()]
    )
    tagged_dfs = (
        df.withColumn("model", lit(name)) for name, df in zip(models, score_dfs)
    )
    scores = materialize(reduce(DataFrame.unionByName, tagged_dfs))
    VersionedTable(spark, f"{out_dir}/roc_points").replace(
        roc_points(scores, "survived", "score", ["model"])
    )

    n_holdout = zeroifnull(
        col("true_pos") + col("false_pos") + col("false_neg") + col("true_neg")
    )
    aucs = (
        create_inline_table(spark, [(name,) for name in models], "model string")
        .join(binary_metrics(scores, "survived", "score", ["model"]), "model", "left")
        .select("model", n_holdout.alias("n_holdout"), "auc")
    )
    return top_k(aucs, len(models), [desc("auc"), "model"])


def _fit_and_score(
    estimator: Estimator, split: ScaledSplit, score: Column
) -> DataFrame:
    split = _with_feature_vectors(split)
    return _select_scores(
        estimator.fit(split.training).transform(split.holdout), score=score
    )


def _with_feature_vectors(split: ScaledSplit) -> ScaledSplit:
    return split._replace(
        rows=split.rows.withColumn("features", split.encoding.vector())
    )


def _select_scores(rows: DataFrame, **scores: Column) -> DataFrame:
    return rows.select(
        "passenger_id",
        col("label").alias("survived"),
        *(s.alias(name) for name, s in scores.items()),
    )
