"""Tests for per-fold AUCs of multiple models, computed from scores shuffled as sorted arrays."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from quintet.operators import linear
from tests.brute_force import area_under_curve
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("rows_per_range", [40, 1000])
def test_fold_aucs_are_exact_regardless_of_range_count(
    table, monkeypatch, rows_per_range
):
    monkeypatch.setattr(linear, "ROWS_PER_RANGE", rows_per_range)
    rng = np.random.default_rng(0)
    x = rng.integers(-5, 5, (300, 2)).astype(float)
    folds = np.arange(300) % 3
    labels = (x[:, 0] + rng.normal(0, 3, 300) > 0) | (folds == 2)
    rows = [
        (features, [], float(label), int(fold))
        for features, label, fold in zip(x.tolist(), labels, folds)
    ]
    encoded_df = table(
        rows, "numbers array<double>, levels array<int>, label double, fold int"
    ).repartition(3)
    models = [
        np.array([[1, 0, 0], [0, 1, 0], [0, 1, (fold + 1) / 8]]) for fold in range(3)
    ]
    expected = [
        (
            model_index,
            is_test,
            fold,
            area_under_curve(labels[mask], x[mask] @ model[1:]),
        )
        for fold in range(3)
        for is_test, mask in ((True, folds == fold), (False, folds != fold))
        for model_index, model in enumerate(models[fold])
    ]
    assert_rows_equal(
        linear.compute_fold_aucs(encoded_df, col("fold"), models, with_training=True),
        expected,
    )
