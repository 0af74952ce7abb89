"""Save the tuned survival model with its fitted preprocessing, and score delivered files using only that artifact."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when, zeroifnull

from quintet.functions.numbers import binarize
from quintet.operators.encoding import Encoding
from quintet.operators.imputation import GroupMedians
from quintet.operators.joins import Lookup
from quintet.operators.linear import linear_score
from quintet.plans.deliveries.loads import parse_passengers, write_parsed_lines
from quintet.plans.passengers.features import AGE_IMPUTATION_KEYS, Preparation
from quintet.plans.passengers.tuning import RidgeTuner
from quintet.sources.csv_files import ParsedLines
from quintet.sources.models import ModelStore
from quintet.sources.tables import create_inline_table

SETTINGS_SCHEMA = "k int, alpha double, intercept double, port string, median_age double, median_fare double"
# Columns that preprocessing cannot impute.
REQUIRED_COLUMNS = ("pclass", "full_name", "sex", "sibsp", "parch", "ticket")


@dataclass(frozen=True)
class SurvivalModel:
    """Ridge model on the top ``k`` features.

    ``weights`` is keyed by column name, or by ``column=level`` for one-hot encoded features.
    """

    preparation: Preparation
    k: int
    alpha: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, passengers: DataFrame | Sequence[str]) -> "SurvivalModel":
        """Choose ``k`` and ``alpha`` by cross-validation, and refit on all labelled rows."""
        tuner = RidgeTuner(passengers)
        k, alpha = tuner.best_settings()
        (_, intercept), *weights = tuner.named_weights(tuner.refit(k, alpha))
        return cls(
            tuner.preparation,
            k,
            alpha,
            intercept,
            {name: weight for name, weight in weights if weight},
        )

    def score(self, passengers: DataFrame, *keep_cols: str) -> DataFrame:
        """Score raw passengers, returning ``keep_cols``, the unclipped ``score`` and the ``predicted`` label.

        Both outputs are null if any of ``REQUIRED_COLUMNS`` is null or the fare is negative. Unseen category levels
        contribute nothing to the score. Input labels are ignored, and each row is scored independently.
        """
        numeric_cols = [name for name in self.weights if "=" not in name]
        levels = {}
        for column, level in (
            name.split("=", 1) for name in self.weights if "=" in name
        ):
            levels.setdefault(column, []).append(level)
        encoding = Encoding({name: col(name) for name in numeric_cols}, levels)
        model = np.array(
            [self.intercept, *(self.weights[name] for name in encoding.names)]
        )

        is_valid = zeroifnull("fare") >= 0
        for column in REQUIRED_COLUMNS:
            is_valid &= isnotnull(column)
        prepared = self.preparation.apply(
            passengers.withColumn("_valid", is_valid), *keep_cols, "_valid"
        )
        score = when(col("_valid"), linear_score(model, encoding))
        scored = encoding.encode(prepared, *keep_cols, "_valid").select(
            *keep_cols, score.alias("score")
        )
        return scored.withColumn("predicted", binarize(col("score"), inclusive=True))

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, replacing any existing model."""
        prep = self.preparation
        spark = prep.ticket_ratios.rows.sparkSession
        settings = (
            self.k,
            self.alpha,
            self.intercept,
            prep.port,
            *map(prep.medians.get, ("age", "fare")),
        )
        ModelStore(spark, model_dir).save(
            create_inline_table(spark, [settings], SETTINGS_SCHEMA),
            weights=create_inline_table(
                spark, self.weights.items(), "feature string, weight double"
            ),
            typical_ages=prep.typical_ages.medians.rows,
            ticket_ratios=prep.ticket_ratios.rows.select("ticket", "ticket_ratio"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SurvivalModel":
        """Load the latest fully saved model from ``model_dir``. The age and ticket ratio lookups remain DataFrames."""
        settings, weights, ages, ratios = ModelStore(spark, model_dir).load(
            "weights", "typical_ages", "ticket_ratios"
        )
        medians = {"age": settings.median_age, "fare": settings.median_fare}
        preparation = Preparation(
            settings.port,
            {
                column: median
                for column, median in medians.items()
                if median is not None
            },
            GroupMedians("age", AGE_IMPUTATION_KEYS, Lookup.measured(ages)),
            Lookup.measured(ratios),
        )
        return cls(
            preparation,
            settings.k,
            settings.alpha,
            settings.intercept,
            dict(sorted(weights.collect())),
        )


def score_delivered_files(files: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Score passenger CSV files with the saved model; write scores to ``rows`` and invalid lines to ``quarantine``."""
    valid_rows, invalid_rows = parse_passengers(files)
    scores = SurvivalModel.load(files.sparkSession, model_dir).score(
        valid_rows, "file_path", "passenger_id"
    )
    return write_parsed_lines(ParsedLines(scores, invalid_rows), out_dir)
