"""Tests that compare the survival models with NumPy reference solutions on the dense feature matrix."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from quintet.operators.linear import fit_logistic, compute_moments
from quintet.plans.passengers import queries
from quintet.plans.passengers.features import (
    is_holdout,
    prepare_passengers,
    split_and_scale,
)
from quintet.plans.passengers.models import random_forest
from quintet.plans.passengers.sql import (
    CHI_SQUARE_SCORES_SQL,
    PASSENGER_FEATURE_MATRIX_SQL,
    PASSENGER_SCALED_SPLIT_SQL,
)
from quintet.plans.passengers.tuning import ALPHAS, RidgeTuner
from quintet.sources.store import VersionedTable
from quintet.sources.tables import load
from tests.brute_force import area_under_curve
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.files import write_table, write_tree
from tests.odd_rows import PASSENGERS

ENCODED_SCHEMA = "numbers array<double>, levels array<int>, label double"


def ridge(x: pd.DataFrame, y: pd.Series, alpha: float) -> tuple[pd.Series, float]:
    """Fit ridge regression by SVD of the centered feature matrix and return the weights and intercept."""
    u, s, vt = np.linalg.svd(x - x.mean(), full_matrices=False)
    factors = np.divide(s, s * s + alpha, out=np.zeros_like(s), where=s > 1e-8)
    weights = pd.Series(vt.T @ (factors * (u.T @ (y - y.mean()))), x.columns)
    return weights, y.mean() - x.mean() @ weights


def chi_square(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    """Return the chi-square score of each feature, in descending order."""
    expected = {label: x.sum() * (y == label).mean() for label in (0, 1)}
    scores = sum(
        (x[y == label].sum() - expected[label]) ** 2 / expected[label]
        for label in (0, 1)
    )
    return scores[
        scores.sort_index().round(6).sort_values(ascending=False, kind="stable").index
    ]


class DenseReference:
    """Reference implementation of the tuning pipeline, refitted from scratch for each fold and hyperparameter set."""

    def __init__(self, data_dir: str, tuned: bool = True):
        self.raw = (
            run_sql("SELECT * FROM passengers", data_dir)
            .to_pandas()
            .set_index("passenger_id")
            .sort_index()
        )
        features_pdf = run_sql(PASSENGER_FEATURE_MATRIX_SQL, data_dir).to_pandas()
        self.matrix = features_pdf.pivot(
            index="passenger_id", columns="feature", values="value"
        ).fillna(0)
        self.y = self.raw.survived.dropna()

        train_mask = self.y.index % 10 >= 3
        x = self.features(train_mask)
        x_scaled = (x - x[train_mask].min()) / (
            x[train_mask].max() - x[train_mask].min()
        ).replace(0, 1)
        self.training, self.holdout = (x_scaled[train_mask], self.y[train_mask]), (
            x_scaled[~train_mask],
            self.y[~train_mask],
        )
        if not tuned:
            return
        self.sweep = self.cross_validate(
            3, [(k, 1.0) for k in range(1, x.shape[1] + 1)]
        )[:, 1]
        self.k = (
            int(np.flatnonzero(self.sweep.round(6) == self.sweep.round(6).max())[-1])
            + 1
        )
        self.grid = self.cross_validate(5, [(self.k, alpha) for alpha in ALPHAS])
        self.alpha = ALPHAS[self.grid[:, 1].round(6).argmax()]

    def features(self, train_mask: np.ndarray) -> pd.DataFrame:
        labels_by_ticket = self.y[train_mask].groupby(self.raw.ticket)
        ratio = self.raw.ticket.map(
            labels_by_ticket.mean()[labels_by_ticket.size() >= 2]
        ).fillna(0.5)
        return self.matrix.assign(ticket_ratio=ratio).loc[self.y.index]

    def cross_validate(self, n_folds: int, param_grid: list[tuple]) -> np.ndarray:
        aucs = np.zeros((n_folds, len(param_grid), 2))
        for fold in range(n_folds):
            train_mask = self.y.index % n_folds != fold
            x = self.features(train_mask)
            ranked_features = chi_square(x[train_mask], self.y[train_mask]).index
            for param_index, (k, alpha) in enumerate(param_grid):
                weights, intercept = ridge(
                    x.loc[train_mask, ranked_features[:k]], self.y[train_mask], alpha
                )
                scores = (x[ranked_features[:k]] @ weights + intercept).round(9)
                aucs[fold, param_index] = [
                    area_under_curve(self.y[mask], scores[mask])
                    for mask in (train_mask, ~train_mask)
                ]
        return np.nanmean(aucs, axis=0)


@pytest.fixture(scope="module")
def dense(data_dir) -> DenseReference:
    return DenseReference(data_dir)


def flip_holdout_labels(passengers_df):
    return passengers_df.withColumn(
        "survived", F.abs(col("survived") - is_holdout().cast("int"))
    )


def to_pandas_by_passenger(df) -> pd.DataFrame:
    return df.toPandas().set_index("passenger_id").sort_index()


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_chi_square_ranking(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ranking_df = queries.chi2_feature_ranking(spark, folder)
    assert_matches_sql(ranking_df.drop("p_value"), CHI_SQUARE_SCORES_SQL, folder)
    for row in ranking_df.collect():
        assert (
            row.p_value is None
            if row.score is None
            else (row.p_value <= 0.05) == (row.score >= 3.841459)
        )


def test_least_squares(spark, data_dir, dense):
    scores_pdf = to_pandas_by_passenger(queries.survival_least_squares(spark, data_dir))
    assert scores_pdf.survived.tolist() == dense.holdout[1].tolist()
    for column, alpha in (("linear_score", 0.0), ("ridge_score", 1.0)):
        weights, intercept = ridge(*dense.training, alpha)
        np.testing.assert_allclose(
            scores_pdf[column], dense.holdout[0] @ weights + intercept, atol=1e-8
        )


def test_duplicate_features_share_weight_and_constant_features_get_zero(table):
    encoded_df = table(
        [([x, x, 0.1], [], 1 + 2 * x) for x in (0.0, 1.0, 3.0)], ENCODED_SCHEMA
    )
    np.testing.assert_allclose(
        compute_moments(encoded_df, 3).ridge([0.0])[0], [1, 1, 1, 0], atol=1e-12
    )


def test_lasso_objective_matches_coordinate_descent(spark, data_dir, dense):
    x, y = dense.training
    x_centered = (x - x.mean()).to_numpy()
    y_centered = (y - y.mean()).to_numpy()
    cov_xx = x_centered.T @ x_centered / len(y)
    cov_xy = x_centered.T @ y_centered / len(y)
    for alpha, coefficients_pdf in (
        queries.survival_lasso(spark, data_dir).toPandas().groupby("alpha")
    ):
        ref_weights = np.zeros(x.shape[1])
        for j in np.tile(np.flatnonzero(np.diag(cov_xx)), 500):
            residual_cov = (
                cov_xy[j] - cov_xx[j] @ ref_weights + cov_xx[j, j] * ref_weights[j]
            )
            ref_weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0) / cov_xx[j, j]
            )
        ref_objective = (
            np.mean((y_centered - x_centered @ ref_weights) ** 2) / 2
            + alpha * np.abs(ref_weights).sum()
        )

        weights = coefficients_pdf.set_index("feature").weight
        intercept = weights.pop("(intercept)")
        objective = (
            np.mean((y - x @ weights - intercept) ** 2) / 2
            + alpha * weights.abs().sum()
        )
        np.testing.assert_allclose(coefficients_pdf.objective, objective, rtol=1e-9)
        assert objective == pytest.approx(ref_objective, rel=1e-4)
        assert (weights == 0).all() == (alpha == 1)


def test_logistic_regression_matches_newton_solution(spark, data_dir, dense):
    x = np.column_stack([np.ones(len(dense.training[1])), dense.training[0]])
    y = dense.training[1].to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    assert np.abs(gradient).max() < 1e-8
    expected = 1 / (1 + np.exp(-weights[0] - dense.holdout[0] @ weights[1:]))
    scores_pdf = to_pandas_by_passenger(queries.survival_logistic(spark, data_dir))
    np.testing.assert_allclose(scores_pdf.probability, expected, rtol=1e-4)


def test_model_comparison_ranks_seven_models_on_same_holdout(
    spark, data_dir, dense, tmp_path
):
    ranked_df = queries.survival_model_comparison(spark, data_dir, str(tmp_path))
    leaderboard_pdf = ranked_df.toPandas().sort_values("place").set_index("model")
    x, y = dense.holdout
    weights, _ = ridge(*dense.training, 1.0)
    assert (
        list(leaderboard_pdf.place) == list(range(1, 8))
        and leaderboard_pdf.auc.is_monotonic_decreasing
    )
    assert (leaderboard_pdf.n_holdout == len(y)).all()
    assert leaderboard_pdf.auc["lasso"] == 0.5
    assert leaderboard_pdf.auc["ridge"] == pytest.approx(
        area_under_curve(y, x @ weights), abs=1e-4
    )
    assert (
        leaderboard_pdf.auc.drop("lasso").min()
        > area_under_curve(y, -x["sex=male"]) + 0.03
    ), leaderboard_pdf
    roc_endpoints_df = (
        VersionedTable(spark, f"{tmp_path}/roc_points")
        .read()
        .where("tpr = 1 AND fpr = 1")
    )
    assert_rows_equal(
        roc_endpoints_df.select("model"), [(name,) for name in leaderboard_pdf.index]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.survival_random_forest,
        queries.survival_boosted_trees,
        queries.survival_svm,
    ],
)
def test_model_learns_synthetic_rule_despite_edge_case_rows(spark, tmp_path, query):
    sex_by_id = {
        passenger_id: "female" if passenger_id % 7 < 3 else "male"
        for passenger_id in range(100, 300)
    }
    synthetic_rows = [
        (n, int(sex == "female"), 3, "", sex, None, 0, 0, f"T-{n}", 8.0, None, "S")
        for n, sex in sex_by_id.items()
    ]
    write_table(
        tmp_path / "passengers.parquet", "passengers", PASSENGERS + synthetic_rows
    )
    scores_pdf = to_pandas_by_passenger(query(spark, str(tmp_path)))
    assert list(scores_pdf.index) == [
        1,
        2,
        10,
        *(passenger_id for passenger_id in sex_by_id if passenger_id % 10 < 3),
    ]
    assert np.isfinite(scores_pdf.score).all()
    non_survivor_scores, survivor_scores = (
        scores_pdf.loc[100:].groupby("survived").score.unique()
    )
    assert (
        len(non_survivor_scores) == len(survivor_scores) == 1
        and non_survivor_scores < survivor_scores
    )


def test_holdout_labels_do_not_leak_into_features(spark, odd_dir):
    passengers_df = load(spark, odd_dir, "passengers")
    flipped_df = flip_holdout_labels(passengers_df)
    assert_rows_equal(
        split_and_scale(flipped_df).cells(),
        to_sorted_rows(split_and_scale(passengers_df).cells()),
    )


def test_random_forest_is_independent_of_holdout_labels_and_row_order(spark, data_dir):
    passengers_df = load(spark, data_dir, "passengers")
    flipped_df = flip_holdout_labels(passengers_df).repartition(3)
    expected_df, actual_df = (
        random_forest(split_and_scale(df)).drop("survived")
        for df in (passengers_df, flipped_df)
    )
    assert_rows_equal(actual_df, to_sorted_rows(expected_df))


def test_feature_count_sweep(spark, data_dir, dense):
    expected = [(k, float(auc), k == dense.k) for k, auc in enumerate(dense.sweep, 1)]
    assert_rows_equal(queries.feature_count_sweep(spark, data_dir), expected, 1e-7)


def test_ridge_grid_search_ranks_alphas_and_refits_best_model(
    spark, data_dir, dense, tmp_path
):
    grid_pdf = (
        queries.ridge_grid_search(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("alpha_no")
    )
    assert tuple(grid_pdf.alpha) == ALPHAS
    np.testing.assert_allclose(
        grid_pdf[["train_auc", "test_auc"]], dense.grid, atol=1e-7
    )
    assert list(np.argsort(grid_pdf.place)) == list(
        np.argsort(-dense.grid[:, 1].round(6), kind="stable")
    )
    coefficients_df = VersionedTable(spark, f"{tmp_path}/coefficients").read()
    assert_rows_equal(
        coefficients_df.select("k", "alpha").distinct(), [(dense.k, dense.alpha)]
    )


def test_coefficient_report(spark, data_dir, dense):
    x, y = dense.training
    scores = chi_square(x, y)[: dense.k]
    weights, _ = ridge(x[scores.index], y, dense.alpha)
    significant = sorted(
        scores[scores >= 3.841459].index,
        key=lambda name: (-round(abs(weights[name]), 6), name),
    )
    expected = [
        (
            name,
            float(weights[name]),
            math.erfc(math.sqrt(scores[name] / 2)),
            "negative" if weights[name] < 0 else "positive",
            rank,
        )
        for rank, name in enumerate(significant, 1)
    ]
    assert_rows_equal(
        queries.survival_coefficient_report(spark, data_dir), expected, 1e-7
    )


def test_predictions_match_reference_and_are_exported_to_csv(
    spark, data_dir, dense, tmp_path
):
    x_labeled = dense.matrix.loc[dense.y.index]
    selected_features = chi_square(x_labeled, dense.y).index[: dense.k]
    weights, intercept = ridge(x_labeled[selected_features], dense.y, dense.alpha)
    scores = dense.matrix.drop(dense.y.index)[selected_features] @ weights + intercept
    assert_rows_equal(
        queries.survival_predict(spark, data_dir, str(tmp_path)),
        (scores >= 0.5).astype(int).items(),
    )
    (folder,) = VersionedTable(spark, f"{tmp_path}/predictions").folders()
    assert {
        file.read_text().splitlines()[0] for file in Path(folder).glob("*.csv")
    } == {"PassengerId,Survived"}


def test_prepare_passengers_accepts_train_and_test_csv_files(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "train.csv": "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
            '1,1,2,"Doe, Mrs. ""A""",female,30,0,4,007,1,B5,Q\n',
            "test.csv": "Name,PassengerId,Pclass,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
            "Roe,2,3,male,,1,0,007,,,\n",
        },
    )
    expected = [
        (1, 1, 2, "female", 30.0, 0, 3, "00", math.log(10), "B5", "Q", 0.5, "Mrs", 1),
        (2, None, 3, "male", 30.0, 1, 0, "00", math.log(10), "N", "Q", 0.5, "Other", 0),
    ]
    assert_rows_equal(
        prepare_passengers(
            [f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"], port=None
        ),
        expected,
    )


def test_fit_logistic_raises_on_non_convergence_but_accepts_single_class(table):
    with pytest.raises(RuntimeError, match="converge"):
        fit_logistic(
            table([([1.0], [], 1.0), ([0.0], [], 0.0)], ENCODED_SCHEMA),
            1,
            most_passes=1,
        )
    assert fit_logistic(table([([1.0], [], 1.0)], ENCODED_SCHEMA), 1)[0] > 10


def test_category_shared_by_all_training_rows_is_scaled_as_constant(spark, tmp_path):
    rows = [
        (
            n,
            n % 2,
            3,
            "",
            "female" if n == 1 else "male",
            30.0,
            0,
            0,
            "T",
            8.0,
            None,
            "S",
        )
        for n in range(10)
    ]
    write_table(tmp_path / "passengers.parquet", "passengers", rows)
    scaled_df = queries.passenger_scaled_split(spark, str(tmp_path)).where(
        "feature = 'sex=male'"
    )
    assert_rows_equal(scaled_df, [(1, "sex=male", True, -1.0)])


def test_models_match_dense_reference_with_high_cardinality_feature(
    spark, data_dir, tmp_path
):
    folder = str(tmp_path)
    full_name_col = concat(lit("Doe, T"), col("passenger_id") % 2100, lit(". Jo"))
    passengers_df = load(spark, data_dir, "passengers").withColumn(
        "passenger_id", monotonically_increasing_id()
    )
    masked_label_col = when(col("passenger_id") % 2100 < 300, col("survived"))
    passengers_df.withColumns(
        {"full_name": full_name_col, "survived": masked_label_col}
    ).write.parquet(f"{folder}/passengers.parquet")
    dense = DenseReference(folder, tuned=False)
    assert dense.matrix.shape[1] > 2100
    assert_matches_sql(
        queries.passenger_scaled_split(spark, folder),
        PASSENGER_SCALED_SPLIT_SQL,
        folder,
    )
    test_least_squares(spark, folder, dense)
    assert (
        queries.survival_model_comparison(spark, folder).where("auc >= 0.5").count()
        == 7
    )

    tuner = RidgeTuner(load(spark, folder, "passengers"))
    feature_counts = [1, 40, dense.matrix.shape[1]]
    auc_by_k = dict(tuner.sweep().select("k", "mean_auc").collect())
    np.testing.assert_allclose(
        [auc_by_k[k] for k in feature_counts],
        dense.cross_validate(3, [(k, 1.0) for k in feature_counts])[:, 1],
        atol=1e-7,
    )
    grid_pdf = (
        tuner.grid(feature_counts[-1], [1.0, 5.0])
        .toPandas()
        .sort_values("alpha")[["train_auc", "test_auc"]]
    )
    np.testing.assert_allclose(
        grid_pdf,
        dense.cross_validate(5, [(feature_counts[-1], 1.0), (feature_counts[-1], 5.0)]),
        atol=1e-7,
    )
