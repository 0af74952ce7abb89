"""Tests that the training partitions of the survival models stay bounded in size as the table grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from quintet.plans.passengers.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ScaledSplit,
    split_and_scale_prepared,
)
from quintet.plans.passengers.models import compare_models


@pytest.fixture(scope="module")
def large_split(spark) -> ScaledSplit:
    columns = [
        *(f"id % 7 AS {name}" for name in NUMERIC_FEATURES),
        *(f"'x' AS {name}" for name in CATEGORICAL_FEATURES),
    ]
    return split_and_scale_prepared(
        spark.range(400_000).selectExpr(
            "id AS passenger_id", "int(id % 2) AS survived", *columns
        )
    )


def count_training_rows_per_partition(split: ScaledSplit) -> list[int]:
    return [
        row["count"]
        for row in split.training.groupBy(spark_partition_id()).count().collect()
    ]


def test_large_training_set_has_bounded_partition_sizes(large_split):
    partition_sizes = count_training_rows_per_partition(large_split)
    assert sum(partition_sizes) == 280_000 and max(partition_sizes) <= 50_000


def test_compare_models_trains_on_bounded_partitions(large_split, tmp_path):
    def score_with_true_labels(split: ScaledSplit):
        assert max(count_training_rows_per_partition(split)) <= 50_000
        return split.holdout.selectExpr(
            "passenger_id", "label AS survived", "double(label) AS score"
        )

    assert compare_models(
        large_split, str(tmp_path), {"oracle": score_with_true_labels}
    ).collect() == [("oracle", 120_000, 1.0, 1)]
