"""Tests that the saved survival model scores delivered files using only its fitted parameters. The data is synthetic."""

import math

import pytest

from quintet.plans.deliveries.sql import PASSENGER_CSV_UNION_SQL
from quintet.plans.passengers.features import Preparation
from quintet.plans.passengers.queries import survival_score_deliveries
from quintet.plans.passengers.serving import SurvivalModel, score_delivered_files
from quintet.plans.passengers.tuning import RidgeTuner
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS, load
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows

PASSENGERS = [
    (1, 1, 1, "Doe, Mrs. A", "female", 20.0, 0, 0, "AB 1", 1.0, None, "S"),
    (2, 1, 1, "Doe, Mrs. B", "female", 30.0, 0, 0, "AB 1", 11.0, None, None),
    (3, 0, 3, "Roe, Mr. C", "male", 70.0, 0, 0, "7", 91.0, None, "Q"),
]
WEIGHTS = {
    "age": 0.01,
    "sex=male": -2.0,
    "fare": 0.1,
    "ticket_ratio": 1.0,
    "ticket=AB": 4.0,
    "title=a=b": 8.0,
}
PASSENGERS_CSV = """PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
10,0,1,"Poe, Mrs. D",female,,0,0,AB 1,,,
10,0,1,"Poe, Mrs. D",female,,0,0,AB 1,,,
11,1,3,"Poe, Sir. E",male,,0,0,7,0,Z9,Q
12,1,3,"Poe, a=b. F",other,5,0,0,7,1,,C
13,1,3,"Poe, Mr. G",male,5,0,0,7,-0.5,,C
14,1,,"Poe, Mr. H",male,5,0,0,7,1,,C
15,1,3,"Poe, Mr. I",male,5,0,0,,1,,C
16,too few fields
"""


def test_scoring_uses_saved_imputation_values_and_ticket_ratios(spark, table, tmp_path):
    preparation = Preparation.fit(table(PASSENGERS, SCHEMAS["passengers"]))
    SurvivalModel(preparation, 0, 1.0, 9.0, {}).save(f"{tmp_path}/model")
    SurvivalModel(preparation, 6, 1.0, 0.25, WEIGHTS).save(f"{tmp_path}/model")
    files_df = table([("passengers/new.csv", PASSENGERS_CSV)], SCHEMAS["csv_files"])
    expected = [
        *[(10, 0.25 + 0.01 * 25 + 0.1 * math.log(20) + 1.0 + 4, 1)] * 2,
        (11, 0.25 + 0.01 * 30 + 0.1 * math.log(9) + 0.5 - 2, 0),
        (12, 0.25 + 0.01 * 5 + 0.1 * math.log(10) + 0.5 + 8, 1),
        *((passenger_id, None, None) for passenger_id in (13, 14, 15)),
    ]
    assert_rows_equal(
        score_delivered_files(files_df, f"{tmp_path}/model", str(tmp_path)).drop(
            "file_path"
        ),
        expected,
    )
    assert VersionedTable(spark, f"{tmp_path}/quarantine").read().count() == 1


def test_reloaded_model_matches_tuned_model(spark, data_dir, tmp_path):
    scores_df = survival_score_deliveries(spark, data_dir, str(tmp_path)).select(
        "file_path", "passenger_id"
    )
    assert_matches_sql(
        scores_df,
        f"SELECT file_path, passenger_id FROM ({PASSENGER_CSV_UNION_SQL})",
        data_dir,
    )
    passengers_df = load(spark, data_dir, "passengers")
    model = SurvivalModel.load(spark, f"{tmp_path}/model")
    tuner = RidgeTuner(passengers_df)
    assert (model.k, model.alpha) == tuner.best_settings()
    expected = to_sorted_rows(tuner.score_unlabelled(tuner.refit(model.k, model.alpha)))
    assert_rows_equal(
        model.score(passengers_df.filter("survived IS NULL"), "passenger_id").drop(
            "predicted"
        ),
        expected,
        1e-6,
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SurvivalModel.load(spark, str(tmp_path))
